"""Upserts implemented as a union followed by a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_additive(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each incoming row's values to the existing row with the same key, or insert it if new."""
    return sum_by(existing_df.union(incoming_df.selectExpr(*existing_df.columns)), key)


def sum_by(
    rows: DataFrame, key: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Group by ``key``, taking the maximum of the ``greatest`` columns and summing the rest."""
    agg_exprs = [
        F.expr(f"{'max' if name in greatest else 'sum'}({name}) AS {name}")
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs)


def keep_latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], tally: str
) -> DataFrame:
    """Return the greatest ``order`` tuple (nulls sort lowest) and the sum of ``tally`` per key.

    The aggregation is associative and commutative, so more rows can be merged in later in any order.
    """
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*order)).alias("latest"), F.sum(tally).alias(tally))
        .select(*key, "latest.*", tally)
    )
