"""Bloom filters that drop rows with no matching join key before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.runtime import get_shuffle_partitions

#: A block is four 64-bit words, and a key sets one bit in each. This many keys per block gives
#: a false positive rate of about 1%.
KEYS_PER_BLOCK = 22

#: The filter is broadcast, so its size is capped at about 110 MB. The false positive rate rises
#: above 44 million keys, and above 250 million the filter is not worth building.
MAX_BLOCKS = 2_000_000
MAX_KEYS = 250_000_000

_WORD_INDICES = range(4)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_keys: int
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, plus some false positives.

    Builds a blocked Bloom filter in one aggregation and applies it as ``df`` is scanned.
    ``num_keys`` is the row count of ``keys_df``.
    """
    return (
        df
        if num_keys > MAX_KEYS
        else _apply_bloom_filter(df, keys_df, key, num_keys, "left_semi")
    )


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_keys: int
) -> DataFrame:
    """Return exactly the rows of ``df`` that :func:`bloom_semi_join` drops."""
    return (
        df.limit(0)
        if num_keys > MAX_KEYS
        else _apply_bloom_filter(df, keys_df, key, num_keys, "left_anti")
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], num_keys: int, join_type: str
) -> DataFrame:
    # Use a multiple of the partition count so that already shuffled keys fill whole blocks in
    # each task, leaving few rows to shuffle.
    num_partitions = get_shuffle_partitions(keys_df)
    num_blocks = min(
        (num_keys // (KEYS_PER_BLOCK * num_partitions) + 1) * num_partitions, MAX_BLOCKS
    )
    block_id = f"pmod(hash({', '.join(key)}), {num_blocks})"
    key_hash = f"xxhash64({', '.join(key)})"
    masks = [
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * word}) & 63))"
        for word in _WORD_INDICES
    ]
    bloom_filter = keys_df.groupBy(F.expr(f"{block_id} AS bloom_block")).agg(
        *(F.expr(f"bit_or({masks[word]}) AS bloom_{word}") for word in _WORD_INDICES)
    )
    all_bits_set = " AND ".join(
        f"bloom_{word} & {masks[word]} != 0" for word in _WORD_INDICES
    )
    might_contain = F.expr(f"{block_id} = bloom_block AND {all_bits_set}")
    return df.join(F.broadcast(bloom_filter), might_contain, join_type)
