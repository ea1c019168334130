"""Near-duplicate detection using SimHash fingerprints with a Hamming distance of at most two.

Fingerprints are deduplicated first, so only distinct values are compared. Candidate pairs come from
a self-join on the fuzzy keys of :mod:`ledgerfold.llm.golay`. Each candidate is verified, and the
matches are grouped into connected components. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerfold.llm import golay
from ledgerfold.llm.classes import (
    assign_duplicate_classes,
    flag_class_representatives,
    deduplicate_by_class,
)
from ledgerfold.llm.documents import DOC_KEY, to_doc_id, select_key_and_text
from ledgerfold.llm.shuffles import materialize
from ledgerfold.runtime import ship_package

SEED = 42

#: Keys with more fingerprints than this are treated as skewed and split before the self-join.
KEY_SKEW_THRESHOLD = 64

_SHINGLES_PER_BATCH = 60_000
_FINGERPRINTS_PER_BATCH = 2_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text, lowercasing ASCII letters first.

    A bit is set if it is set in the XXH64 of over half the word shingles. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Flag near-duplicates by adding ``fingerprint`` (bigint), ``component_id`` and ``kept``.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for exactly
    one row with that id, even if the input has duplicate rows. Texts with no words have
    fingerprint 0 and are matched like any other text.
    """
    _, classes = _classify(docs, shingle_words, max_distance)
    wrapped_docs, flagged_df = flag_class_representatives(docs, classes)
    new_columns = {
        "fingerprint": F.col("node"),
        "component_id": to_doc_id("keep_no"),
        "kept": F.col("kept"),
    }
    return wrapped_docs.restore(flagged_df, new_columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` flags as ``kept``, without adding columns."""
    return deduplicate_by_class(docs, *_classify(docs, shingle_words, max_distance))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    skew_threshold: int = KEY_SKEW_THRESHOLD,
) -> DataFrame:
    """Return each pair ``node < other`` within ``max_distance`` bits exactly once.

    Fingerprints are read from the ``node`` column. A pair is emitted under a single key, determined
    by its first matching segment and its midpoint: the value one bit flip from ``node`` towards
    ``other``. Skewed keys use the midpoint as an additional join key, which limits each bucket to
    65 fingerprints.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("the Golay keys find fingerprints at most 2 bits apart")
    ship_package(fingerprints.sparkSession)
    distinct_nodes = fingerprints.select("node").distinct()
    keys = materialize(
        distinct_nodes.mapInArrow(
            _generate_fuzzy_keys, "node long, key long, flips long"
        ),
        "fuzzy-keys",
    )
    shared_keys = keys.groupBy("key").count().filter("count > 1")
    shared_keys = materialize(
        shared_keys.selectExpr("key", f"count > {skew_threshold} AS crowded"),
        "shared-keys",
    )
    midpoints_sql = """concat(array(node), transform(
        filter(sequence(0, 63), bit -> bit_get(flips, bit) = 1), bit -> node ^ shiftleft(1L, bit)
    ))"""
    buckets = F.expr(f"explode(if(crowded, {midpoints_sql}, array(0L)))")
    left_df = materialize(
        keys.join(shared_keys, "key").withColumn("cell", buckets), "key-cells"
    )
    right_df = left_df.select("key", "cell", F.col("node").alias("other"))
    diff_mask = F.col("node").bitwiseXOR(F.col("other"))
    lowest_diff_bit = _lowest_set_bit(diff_mask)
    return (
        left_df.join(right_df, ["key", "cell"])
        .filter(
            (F.col("node") < F.col("other")) & (F.bit_count(diff_mask) <= max_distance)
        )
        .filter(F.shiftright("key", golay.KEY_BITS) == _first_intact_segment(diff_mask))
        .filter(F.col("flips").bitwiseAND(lowest_diff_bit) != 0)
        .filter(
            ~F.col("crowded")
            | (F.col("cell") == F.col("node").bitwiseXOR(lowest_diff_bit))
        )
        .select("node", "other")
    )


def _classify(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    node = fingerprint(F.col("text").cast("binary")).alias("node")
    members = materialize(
        select_key_and_text(docs).select(*DOC_KEY, node), "fingerprints"
    )
    return members, assign_duplicate_classes(
        members, find_near_duplicate_pairs(members, max_distance)
    )


def _generate_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for start in range(0, len(nodes), _FINGERPRINTS_PER_BATCH):
            columns = golay.fuzzy_keys(nodes[start : start + _FINGERPRINTS_PER_BATCH])
            yield pa.record_batch(list(columns), ["node", "key", "flips"])


def _first_intact_segment(diff_mask: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                F.shiftright(diff_mask, offset).bitwiseAND((1 << width) - 1) == 0, index
            )
            for index, (offset, width) in enumerate(golay.SEGMENTS)
        )
    )


def _lowest_set_bit(value: Column) -> Column:
    """Isolate the lowest set bit. The minimum long overflows on negation and is returned as is."""
    return value.bitwiseAND(F.coalesce(F.try_subtract(F.lit(0), value), value))
