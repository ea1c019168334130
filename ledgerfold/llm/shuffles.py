"""Helpers for materializing intermediate results and joining on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import (
    materialise_as_parquet,
    session_settings,
    temporary_tables,
)

#: Once a result is written to shared storage, its shuffle files can safely be cleaned up.
_MATERIALIZE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

TILE_ROWS = 1_000

Materializer = Callable[[DataFrame, str], DataFrame]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and persist it to shared storage, so that it survives executor loss."""
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialise_as_parquet(df, label)


@contextmanager
def stored_briefly(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    with temporary_tables(spark) as materializer, session_settings(
        spark, _MATERIALIZE_CONF
    ):
        yield materializer


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on ``key`` and ``condition``, handling keys that are skewed on both sides.

    Each key's rows are compared in tiles of about ``tile_rows`` by ``tile_rows``, which are
    distributed across tasks. The two sides must have no column names in common except the join key.
    """

    def count_buckets(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / tile_rows).alias(f"{axis}s"))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return salted_join(df, grid, [key], df.columns).select(
            *df.columns,
            F.pmod(F.hash(*df.columns), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )

    grid = materialize(
        count_buckets(left, "tile_row").join(count_buckets(right, "tile_column"), key),
        "tiles",
    )
    return (
        assign_tiles(left, "tile_row", "tile_column")
        .join(
            assign_tiles(right, "tile_column", "tile_row"),
            [key, "tile_row", "tile_column"],
        )
        .filter(condition)
        .drop("tile_row", "tile_column")
    )
