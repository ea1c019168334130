"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget, which is first filled with complete epochs that include every
document once. The remainder is sampled as in Efraimidis and Spirakis, "Weighted random sampling
with a reservoir" (2006): documents are sorted by an exponential key divided by their quality, and
selected until their cumulative size reaches the budget. Only keys and sizes are shuffled. Sampling
reduces to one cutoff key per source, which is then applied without shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.documents import (
    DOC_KEY,
    WHITE_SPACE,
    WrappedDocuments,
    text_or_empty,
)
from ledgerfold.llm.shuffles import materialize
from ledgerfold.operators.ordering import with_running_totals
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

#: Maximum number of sources for which the plan (five numbers per source) is broadcast.
BROADCAST_SOURCES = 100_000

#: The sampling weight of a document whose quality is null, NaN, zero or negative.
MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much of each source is sampled into the mix.

    ``weights`` maps sources (None for the null source) to weights; unlisted sources get weight 0.
    A sequence is instead assigned round-robin to the sources in code point order, nulls last. The
    total budget is ``total_share`` times the corpus word count. Each target is capped at
    ``max_epochs`` times its source's size; the excess is redistributed to other sources by weight.
    """

    weights: Weights
    total_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a share of 0 or more, and one epoch"
            )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of a text that is letters or whitespace, as a simple quality score."""
    non_prose_length = F.length(
        F.regexp_replace(text, rf"[\p{{L}}\p{{M}}{WHITE_SPACE}]+", "")
    )
    return 1 - F.try_divide(non_prose_length, F.length(text))


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return every row of ``docs`` with the number of times it appears in the mix.

    Adds ``size`` (word count), ``source_size``, ``target`` (the source's word budget) and
    ``copies``. Documents are never split, so each source's total is within half a document of its
    target. ``quality`` defaults to :func:`prose_ratio`. A null ``source`` is treated as a separate
    source. Duplicate rows each count towards the budget and are sampled together, unless the budget
    runs out partway through them. Sources with no words are not sampled.
    """
    wrapped_docs, planned_docs = _plan(docs, config, quality)
    result_cols = ("size", "source_size", "target", "copies")
    return wrapped_docs.restore(
        planned_docs, {name: F.col(name) for name in result_cols}
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    wrapped_docs, planned_docs = _plan(docs, config, quality)
    return wrapped_docs.restore(
        planned_docs.withColumn("copy", F.expr("explode(array_repeat(0, copies))"))
    )


def with_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``target`` word budget, given one row per ``source`` with its ``source_size``.

    Sources are never collected to the driver, so there can be as many sources as documents.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * config.max_epochs
    ).otherwise(0)
    sources = materialize(
        _with_weight(source_sizes, config.weights).withColumn("ceiling", cap), "sources"
    )
    target = F.least(
        "ceiling",
        F.col("weight") * _solve_words_per_weight(sources, config.total_share),
    )
    return sources.select(*source_sizes.columns, target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Return the words per unit of weight after redistributing the excess from capped sources.

    Each iteration divides the budget left by capped sources among the others. This is a Newton step
    on a concave function, so it converges in a few iterations for any number of sources.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_estimate = (
            (total_words * total_share - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _plan(
    docs: DataFrame, config: MixConfig, quality: Column | None
) -> tuple[WrappedDocuments, DataFrame]:
    source = F.col("source").cast("string")
    wrapped_docs = WrappedDocuments(
        docs,
        source=source,
        source_no=F.xxhash64(source),
        size=word_count(text_or_empty()),
        draw=_sampling_key(
            prose_ratio(text_or_empty()) if quality is None else quality, config.seed
        ),
    )
    sampling_keys = wrapped_docs.rows.groupBy("source_no", "source", "draw").agg(
        F.sum("size").alias("size"), F.count("*").alias("tied")
    )
    sampling_keys = materialize(sampling_keys, "draws")
    source_sizes = sampling_keys.groupBy("source_no", "source").agg(
        F.sum("size").alias("source_size")
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    budgets = (
        with_source_targets(source_sizes, config)
        .drop("source")
        .withColumn("epochs", epochs)
    )
    use_broadcast = budgets.count() <= BROADCAST_SOURCES

    def join_on_source(
        df: DataFrame, source_df: DataFrame, salt_cols: list[str]
    ) -> DataFrame:
        if use_broadcast:
            return df.join(F.broadcast(source_df), "source_no")
        return salted_join(df, source_df, ["source_no"], salt_cols)

    ranked = with_running_totals(
        sampling_keys.drop("source"), ["source_no"], ["draw"], "size"
    )
    rows_in_budget = "ceil(try_divide(left_over * tied, size) - 0.5)"
    cutoffs = (
        join_on_source(ranked, budgets, ["draw"])
        .withColumn(
            "left_over",
            F.expr("target - epochs * source_size - (running_total - size)"),
        )
        .filter("size / tied / 2 < left_over")
        .groupBy("source_no")
        .agg(
            F.max("draw").alias("cut_off"),
            F.expr(
                f"max(if({rows_in_budget} < tied, {rows_in_budget}, NULL)) AS tied_taken"
            ),
        )
    )
    plan = materialize(budgets.join(cutoffs, "source_no", "left"), "mix-plan")
    copies = F.expr("epochs + if(draw <= cut_off, 1, 0)")
    planned_docs = join_on_source(wrapped_docs.rows, plan, DOC_KEY).withColumn(
        "copies", copies
    )
    if plan.filter("tied_taken IS NOT NULL").isEmpty():
        return wrapped_docs, planned_docs
    return wrapped_docs, _break_ties(planned_docs)


def _break_ties(planned_docs: DataFrame) -> DataFrame:
    """Sample only the first ``tied_taken`` of the duplicate rows tied at a source's cutoff."""
    is_tied = F.expr("tied_taken IS NOT NULL AND draw = cut_off")
    # Identical rows differ only by position, so checkpoint it to keep it stable across retries.
    position = F.struct(
        F.xxhash64(F.struct("*").cast("string")), F.monotonically_increasing_id()
    )
    tied_rows = checkpoint(
        planned_docs.filter(is_tied).withColumn("position", position)
    )
    ranked = with_running_totals(tied_rows, ["source_no"], ["position"], "size")
    resolved = ranked.withColumn(
        "copies", F.expr("epochs + if(place <= tied_taken, 1, 0)")
    )
    return planned_docs.filter(~is_tied).union(resolved.select(*planned_docs.columns))


def _sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential key with rate ``quality``, deterministic per document and seed."""
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text_or_empty())
    uniform = (F.shiftrightunsigned(doc_hash, 12) + 0.5) / 2.0**52
    rate = F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY))
    return -F.log(uniform) / rate


def _with_weight(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())).cast("array<double>"),
        )
        null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
        weight = F.coalesce(
            null_source_weight,
            F.try_element_at(weight_map, F.col("source")),
            F.lit(0.0),
        )
        return source_sizes.withColumn("weight", weight)
    ranked = with_running_totals(
        source_sizes, [], [F.asc_nulls_last("source")], "source_size"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return ranked.select(*source_sizes.columns, weight.alias("weight"))
