"""Look up each document's successor in id order without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.documents import DOC_KEY, NULL_DOC_NO
from ledgerfold.runtime import get_shuffle_partitions


def with_next_value(df: DataFrame, column: str) -> DataFrame:
    """Add ``next``, the next row's ``column`` in descending id order, wrapping around at the end.

    ``df`` must contain the document key. Null ids sort last, and ties are broken by hash. A single
    row is its own successor.
    """
    order = [_sort_key().desc(), DOC_KEY[1]]
    next_value = F.lead(column).over(
        Window.partitionBy("range").orderBy("is_guest", *order)
    )
    result_df = (
        _partition_by_id_range(df).withColumn("next", next_value).filter("NOT is_guest")
    )
    return result_df.select(*df.drop("next").columns, "next")


def _sort_key() -> Column:
    return F.when(F.col("doc_no") == NULL_DOC_NO, -NULL_DOC_NO - 1).otherwise(
        F.col("doc_no")
    )


def _partition_by_id_range(df: DataFrame) -> DataFrame:
    """Partition rows into evenly sized id ranges, copying boundary rows into the next range.

    Range r has the inclusive upper bound ``bounds[r]``, which is copied into range r + 1 and
    flagged ``is_guest`` so that its last row has a successor. Range 0 holds only the minimum id
    and a copy of the maximum.
    """
    n_ranges = get_shuffle_partitions(df)
    sort_key = _sort_key()
    quantiles = F.percentile_approx(
        sort_key, [i / n_ranges for i in range(n_ranges)], 10 * n_ranges
    )
    splits, min_id, max_id = df.agg(quantiles, F.min(sort_key), F.max(sort_key)).first()
    # Quantiles are computed as doubles, so very large values may not match an actual id.
    bounds = (
        sorted({*(n for n in splits if abs(n) < 2**53), min_id, max_id})
        if splits
        else [0]
    )
    bounds_array = F.lit(bounds).cast("array<bigint>")

    def bisect_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, low + step - 1) < sort_key, low + step
        ).otherwise(low)

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    is_boundary = F.get(bounds_array, F.col("home")) == sort_key
    return (
        df.withColumn("home", F.aggregate(F.lit(steps), F.lit(0), bisect_step))
        .withColumn(
            "is_guest", F.explode(F.array_distinct(F.array(F.lit(False), is_boundary)))
        )
        .withColumn("range", F.expr(f"(home + int(is_guest)) % {len(bounds)}"))
        .repartitionById(len(bounds), "range")
    )
