"""Format conversations as training examples, one per assistant turn.

Each example contains the full conversation up to a reply, and only that reply is trainable. Turns
are shuffled once, and short conversations are expanded within their partition. Output size is
quadratic in conversation length, so long conversations are first split into blocks and
repartitioned. Each conversation must fit in a single row, as its last example does.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.documents import text_or_empty
from ledgerfold.runtime import get_shuffle_partitions

#: Maximum number of examples in one block of a conversation. Each block is built by a single task.
EXAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These three markers and the ``reserved`` strings of other templates are control strings.
    Within a role or text, they are escaped by inserting a backslash after the first character,
    even if backslashes are already there. Escaping is reversible and leaves other text unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r}: a control string needs two characters or more, no backslash,"
                    " and after its first character none that starts a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._first_characters()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._first_characters()})\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), self.escape(text), F.lit(self.turn_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` turns."""
        start, middle, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){middle}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted, turn_pattern, 1),
            F.regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def _first_characters(self) -> str:
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (in the example), ``is_last`` (in its conversation), ``text``
    and the loss mask ``[loss_start, loss_end)``. The mask uses zero-based code point offsets and
    covers the reply without its markers. With ``keep_unanswered``, a conversation that does not end
    in a reply gets a final example with all its turns and an empty mask, so no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is
    treated as empty, duplicate rows count as separate turns, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no examples.
    """
    short_df, long_df = expand_replies_by_length(
        turns, template, trained_role, keep_unanswered
    )
    return short_df.union(long_df)


def expand_replies_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`expand_replies` rows split into single-block and multi-block conversations.

    The first DataFrame is still partitioned by ``conv_id``, so grouping on it needs no shuffle.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turn = F.struct(
        F.isnull("turn"), "turn", role.alias("role"), text_or_empty().alias("text")
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        is_last = F.lit(keep_unanswered) & (index + 1 == F.size("turns"))
        return F.when((turn["role"] == trained_role) | is_last, index + 1)

    conversations = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", lambda t: template.render(t["role"], t["text"])).alias(
                "rendered"
            ),
            F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
        )
        .withColumn("last_end", F.array_max("ends"))
    )
    is_single_block = F.size("ends") <= EXAMPLES_PER_BLOCK
    blocks = (
        conversations.filter(~is_single_block)
        .selectExpr(
            "*", f"explode(sequence(1, size(ends), {EXAMPLES_PER_BLOCK})) AS block"
        )
        .withColumn("ends", F.slice("ends", F.col("block"), EXAMPLES_PER_BLOCK))
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("ends")))
        .repartition(get_shuffle_partitions(turns), "conv_id", "block")
    )
    return (
        _build_examples(conversations.filter(is_single_block), template, trained_role),
        _build_examples(blocks, template, trained_role),
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )


def compute_control_totals(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute control totals per conversation using only the formatted examples.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) describe the
    last example. ``loss_chars`` and ``loss_sha256`` cover all trainable text in order, and
    ``formatted_chars`` is the total length of the conversation's examples.
    """
    reply = F.struct("n_turns", trainable_text(template).alias("reply"))
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return (
        examples.withColumn(
            "turns", F.when(F.col("is_last"), template.parse(F.col("text")))
        )
        .select(
            "conv_id",
            reply.alias("reply"),
            F.length("text").alias("chars"),
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.array_join(F.sort_array(F.collect_list("reply"))["reply"], "").alias(
                "loss"
            ),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _build_examples(
    blocks: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Build one example from the first n ``rendered`` turns for each n in a row's ``ends``."""
    last_turn = F.element_at("rendered", F.col("n_turns"))
    header = template.header(F.lit(trained_role))
    reply_length = F.length(last_turn) - F.length(header) - len(template.turn_end)
    loss_length = F.when(last_turn.startswith(header), reply_length).otherwise(0)
    return (
        blocks.select(
            "conv_id", "rendered", "last_end", F.explode("ends").alias("n_turns")
        )
        .withColumn("text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), ""))
        .withColumn("loss_end", F.length("text") - len(template.turn_end))
        .select(
            "conv_id",
            "n_turns",
            F.expr("n_turns = last_end AS is_last"),
            "text",
            (F.col("loss_end") - loss_length).alias("loss_start"),
            "loss_end",
        )
    )
