"""Salted join for skewed data, where a few hot keys may account for many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.runtime import get_shuffle_partitions


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join ``skewed_df`` to ``lookup_df``, which has few rows per key, on a salted key.

    Rows are salted with a hash of ``spread_by``, and lookup rows are replicated only for the salts
    that occur for their key. Rare keys thus avoid replication, and hot keys need not be known.
    """
    num_salts = 2 * get_shuffle_partitions(skewed_df)
    salted_df = skewed_df.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts))
    )
    replicated_df = salted_df.select(*key, "salt").distinct().join(lookup_df, list(key))
    return salted_df.join(replicated_df, [*key, "salt"]).drop("salt")
