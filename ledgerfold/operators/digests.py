"""Compare two large tables by bucket digests, without joining their rows.

A bucket's digest is its row count and the sums of three parts of its row hashes. Sums are
order-independent and count duplicates. Each task can compute partial sums, and a stored digest
can be updated incrementally by addition. The collision probability is 1 in 2 ** 63.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.upsert import upsert_additive, sum_by

#: Parts of this width can be summed over 2 ** 42 rows without overflow.
_HASH_PART_BITS = 21
_SUM_COLUMNS = ("row_count", "part_0", "part_1", "part_2")

DIGEST_DDL = ", ".join(f"{name} bigint" for name in ("bucket", *_SUM_COLUMNS))


def compute_bucket_digests(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute a digest per ``bucket``, counting each row ``weight`` times (may be negative)."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    parts = [
        f"shiftright(row_hash, {n * _HASH_PART_BITS}) & {(1 << _HASH_PART_BITS) - 1}"
        for n in range(3)
    ]
    terms = (
        f"({term}) * bigint({weight}) AS {name}"
        for name, term in zip(_SUM_COLUMNS, ["1", *parts])
    )
    return sum_by(
        df.withColumn("row_hash", row_hash).selectExpr("bucket", *terms), ["bucket"]
    )


def merge_digests(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two sets of digests by bucket, dropping buckets whose sums are all zero."""
    return upsert_additive(left, right, ["bucket"]).filter(
        " OR ".join(f"{n} != 0" for n in _SUM_COLUMNS)
    )


def find_mismatched_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``bucket`` whose digests differ or that exists on only one side."""
    negated = right.selectExpr(
        "bucket", *(f"-{name} AS {name}" for name in _SUM_COLUMNS)
    )
    return merge_digests(left, negated).select("bucket")
