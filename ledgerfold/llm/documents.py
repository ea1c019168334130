"""Derive document keys and join per-document results back to the original rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.shuffles import materialize
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import checkpoint, get_shuffle_partitions

#: Two non-null bigint columns that identify and order documents. Duplicate rows share a key.
DOC_KEY = ["doc_no", "doc_hash"]

#: Sentinel ``doc_no`` for documents with a null id.
NULL_DOC_NO = 2**63 - 1

#: An id is skewed if its row count exceeds both this threshold and the average partition size.
CROWDED_ID = 1_000

#: Word separator characters, for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

Step = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the :data:`DOC_KEY` columns and the text of every row."""
    return docs.select(*_key_and_text_columns())


def to_doc_id(doc_no_col: str) -> Column:
    """Convert a column of document numbers back to ``doc_id``, restoring nulls."""
    return F.nullif(F.col(doc_no_col), F.lit(NULL_DOC_NO))


class WrappedDocuments:
    """Wraps ``docs``, aliasing the original columns to avoid name collisions.

    ``rows`` exposes :data:`DOC_KEY`, ``text`` and any ``inputs``. Join, filter or explode it as
    needed, then call :meth:`restore`.
    """

    def __init__(self, docs: DataFrame, **inputs: Column) -> None:
        self._names = {
            f"carried_{index}": name for index, name in enumerate(docs.columns)
        }
        self.rows = docs.select(
            *_key_and_text_columns(),
            *(column.alias(name) for name, column in inputs.items()),
            *(_quoted_column(name).alias(alias) for alias, name in self._names.items()),
        )

    def texts(self) -> DataFrame:
        """Return every key with its text, in a form that is safe to shuffle by key.

        Duplicate rows of a skewed id are aggregated map-side and capped at two copies, so they
        can still be detected as duplicates.
        """

        def cap_duplicates(df: DataFrame) -> DataFrame:
            counts = df.groupBy(*df.columns).count()
            copy_no = F.expr("explode(sequence(1, least(count, 2)))")
            return counts.withColumn("copy", copy_no).select(*df.columns)

        return self._by_crowding(
            self.rows.select(*DOC_KEY, "text"), lambda df: df, cap_duplicates
        )

    def with_findings(
        self, results: DataFrame, subset: DataFrame | None = None
    ) -> DataFrame:
        """Left-join ``rows``, or ``subset``, to ``results``, which has at most one row per key.

        Also adds ``is_first_copy``, true for exactly one of the rows that share both id and text.
        Rows of a skewed id stay distributed across tasks, even if they are all identical.
        """
        non_text_cols = [
            alias for alias, name in self._names.items() if name.lower() != "text"
        ]
        sort_key = F.xxhash64(F.struct(*non_text_cols).cast("string"))
        if self._crowded_ids:
            results = materialize(results, "findings")

        def join_regular(df: DataFrame) -> DataFrame:
            copy_no = F.row_number().over(
                Window.partitionBy(*DOC_KEY).orderBy(sort_key)
            )
            return df.join(results, DOC_KEY, "left").withColumn(
                "is_first_copy", copy_no == 1
            )

        def join_skewed(df: DataFrame) -> DataFrame:
            # Identical rows differ only by position. Checkpoint it so it is stable across retries.
            position = F.struct(sort_key, F.monotonically_increasing_id())
            df = checkpoint(df.withColumn("position", position))
            min_positions = df.groupBy(*DOC_KEY).agg(
                F.min("position").alias("first_position")
            )
            return (
                salted_join(
                    df,
                    min_positions.join(results, DOC_KEY, "left"),
                    DOC_KEY,
                    ["position"],
                )
                .withColumn("is_first_copy", F.expr("position = first_position"))
                .drop("position", "first_position")
            )

        return self._by_crowding(
            self.rows if subset is None else subset, join_regular, join_skewed
        )

    def restore(
        self, df: DataFrame, new_cols: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the original columns in order; ``new_cols`` replace them or are appended."""
        pending = {
            name.lower(): column.alias(name)
            for name, column in (new_cols or {}).items()
        }
        restored_cols = [
            pending.pop(name.lower(), F.col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return df.select(*restored_cols, *pending.values())

    @cached_property
    def _crowded_ids(self) -> list[int]:
        """Skewed ids, found from the id column alone. Always fewer than the shuffle partitions."""
        threshold = max(
            CROWDED_ID, self.rows.count() // get_shuffle_partitions(self.rows)
        )
        skewed_ids = (
            self.rows.groupBy("doc_no").count().filter(F.col("count") > threshold)
        )
        return [row.doc_no for row in skewed_ids.collect()]

    def _by_crowding(
        self, df: DataFrame, regular_step: Step, skewed_step: Step
    ) -> DataFrame:
        if not self._crowded_ids:
            return regular_step(df)
        is_skewed = F.col("doc_no").isin(self._crowded_ids)
        return regular_step(df.filter(~is_skewed)).unionByName(
            skewed_step(df.filter(is_skewed))
        )


def _key_and_text_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(NULL_DOC_NO)).alias("doc_no"),
        F.xxhash64(doc_id, text_or_empty()).alias("doc_hash"),
        text_or_empty().alias("text"),
    ]


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
