"""Exact row numbers and running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.runtime import checkpoint, get_shuffle_partitions


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], amount: str
) -> DataFrame:
    """Add ``place`` (1-based), ``running_total``, ``group_rows`` and ``group_total`` per group.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned on
    the sort key, and each partition is numbered independently, offset by the totals of preceding
    partitions. ``order`` must be unique within a group. If ``group`` is empty, all rows form a
    single group.
    """
    # Range boundaries are sampled, so checkpoint the partitioned data before reading it twice.
    num_partitions = get_shuffle_partitions(df)
    partitioned = df.repartitionByRange(num_partitions, *group, *order)
    checkpointed = checkpoint(
        partitioned.withColumn("range_id", F.spark_partition_id())
    )
    range_key = [*group, "range_id"]
    # These two windows run over one row per range, not over the full dataset.
    group_window = Window.partitionBy(*group)
    offset_window = group_window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    range_offsets = (
        checkpointed.groupBy(*range_key)
        .agg(F.count("*").alias("range_rows"), F.sum(amount).alias("range_total"))
        .select(
            *range_key,
            (F.sum("range_rows").over(offset_window) - F.col("range_rows")).alias(
                "rows_before"
            ),
            (F.sum("range_total").over(offset_window) - F.col("range_total")).alias(
                "total_before"
            ),
            F.sum("range_rows").over(group_window).alias("group_rows"),
            F.sum("range_total").over(group_window).alias("group_total"),
        )
    )
    local_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        checkpointed.repartitionById(num_partitions, "range_id")
        .withColumns(
            {
                "place": F.row_number().over(local_window),
                "running_total": F.sum(amount).over(local_window),
            }
        )
        .join(range_offsets, range_key)
        .withColumn("place", F.expr("rows_before + place"))
        .withColumn("running_total", F.expr("total_before + running_total"))
        .drop("range_id", "rows_before", "total_before")
    )
