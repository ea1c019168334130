"""Cluster documents by the exact Jaccard similarity of their word shingles.

Similar documents are found by T-occurrence search (:mod:`ledgerfold.llm.divide_skip`). The inverted
index of a corpus does not fit in one task, so the sets are sharded to co-locate every similar pair:

1. Deduplicate identical sets, and prune those with too many unique shingles to reach the threshold.
   Counting shingles in a fixed quarter of the hash space is enough to prune most of them.
2. Apply a prefix filter: with shingles sorted by ascending frequency, similar sets share a prefix
   shingle. All sets with a given prefix shingle go to the shard of their leader, the most likely
   original. Near duplicates have the same leaders, so each set is shuffled about once.
3. Split shards too large for one task into parts, replicating the leader and a few other pivots to
   each. This connects most of a large near-duplicate cluster. Only the sets outside the largest
   component are then compared with all other parts, in tiles. Connectivity is preserved exactly.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerfold.llm.classes import components, flag_class_representatives
from ledgerfold.llm.divide_skip import find_component_roots
from ledgerfold.llm.documents import (
    DOC_KEY,
    WrappedDocuments,
    to_doc_id,
    select_key_and_text,
)
from ledgerfold.llm.shuffles import materialize
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import ship_package, get_shuffle_partitions

#: Approximate limits on the number of sets and shingles in each part of a shard.
PART_SETS = 256
SHINGLES_PER_PART = 500_000

#: Approximate number of sets replicated to every part of a shard, in addition to the leader.
NUM_PIVOTS = 8

_SUMMARY_TYPE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "quarter": pa.list_(pa.int64())}
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity at which two texts match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(f"unusable similarity: {self}")

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, so that 0.9 is exactly 9/10."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def spare(self) -> Column:
        """Return how many of a set's ``size`` shingles can be missing from a matching set."""
        max_distance = 1 - self.fraction
        return F.expr(f"size * {max_distance.numerator} div {max_distance.denominator}")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a UTF-8 text after lowercasing A-Z.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words yields one
    shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(shingle_words, len(word_hashes))):
        mixed = hashes[:-1] * _ODD_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint64(32)) + word_hashes[offset:]
    hashes = np.sort(hashes.view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component. ``kept`` flags exactly one row
    with that id, even if the input has duplicate rows. A null text or a text without words has no
    shingles and matches nothing. The similarity threshold is inclusive.
    """
    ship_package(docs.sparkSession)
    summaries = materialize(
        _summarize_texts(select_key_and_text(docs), similarity), "shingle-summaries"
    )
    summaries = summaries.filter("size > 0")
    sets = materialize(_deduplicate_sets(summaries, similarity), "different-sets")
    candidates = _with_shingles(
        sets.filter("may_link"), WrappedDocuments(docs).texts(), similarity
    )

    # A set's node is its smallest document key, so a component's minimum node is the one to keep.
    representatives = sets.join(
        components(find_similarity_edges(candidates, similarity)), "node", "left"
    ).selectExpr(
        "digest", "inline(array(nvl(component, node))) AS (keep_no, keep_hash)"
    )
    clusters = salted_join(
        summaries.drop("quarter"), representatives, ["digest"], ["row"]
    )
    wrapped_docs, flagged = flag_class_representatives(
        docs, clusters.drop("digest", "row").dropDuplicates(DOC_KEY)
    )
    output_columns = {
        "n_shingles": F.expr("nvl(size, 0)"),
        "component_id": F.when(F.isnull("size"), to_doc_id("doc_no")).otherwise(
            to_doc_id("keep_no")
        ),
        "kept": F.expr("nvl2(size, kept, is_first_copy)"),
    }
    return wrapped_docs.restore(flagged, output_columns)


def find_similarity_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, other)`` edges with the same components as the full similarity graph.

    ``sets`` is read several times. Each row must have distinct ``shingles``, a unique ``node`` of
    any orderable type, and a unique bigint ``row``.
    """
    ship_package(sets.sparkSession)
    members = materialize(_assign_shards(sets, similarity), "shards")
    required_parts = (
        f"ceil(greatest(count(*) / {PART_SETS}, sum(size) / {SHINGLES_PER_PART}))"
    )
    large_shards = members.groupBy("shard").agg(
        F.count("*").alias("members"),
        F.expr(f"least({required_parts}, count(*)) AS parts"),
    )
    large_shards = materialize(large_shards.filter("parts > 1"), "crowded-shards")
    edges = _search_tiles(_assign_parts(members, large_shards), sets, similarity)
    if not large_shards.isEmpty():
        edges = edges.union(
            _search_tiles(_assign_tiles(members, large_shards, edges), sets, similarity)
        )
    return edges.select("node", "other")


def _summarize_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @F.arrow_udf("digest binary, size bigint, quarter array<bigint>")
    def summarize_shingles(batch: pa.Array) -> pa.Array:
        sets = (shingle_set(text.as_py(), similarity.shingle_words) for text in batch)
        return pa.array(
            [(xxh3_128_digest(s), len(s), s[s & 3 == 0]) for s in sets], _SUMMARY_TYPE
        )

    summary = summarize_shingles(F.col("text").cast("binary")).alias("summary")
    row_id = F.monotonically_increasing_id().alias("row")
    return texts.select(*DOC_KEY, summary).select(*DOC_KEY, "summary.*", row_id)


def _deduplicate_sets(summaries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``digest`` with its first document as ``node`` and a ``may_link`` candidate flag."""
    unique_shingle_counts = (
        summaries.select("row", F.xxhash64("digest").alias("tag"), "quarter")
        .withColumn("shingle", F.explode("quarter"))
        .groupBy("shingle")
        .agg(F.expr("min(tag) = max(tag) AS is_own"), F.min("row").alias("row"))
        .filter("is_own")
        .groupBy("row")
        .count()
    )
    return (
        summaries.join(unique_shingle_counts, "row", "left")
        .groupBy("digest", "size")
        .agg(
            F.min(F.struct(*DOC_KEY)).alias("node"), F.expr("nvl(max(count), 0) AS own")
        )
        .select(
            "digest", "node", (F.col("own") <= similarity.spare()).alias("may_link")
        )
    )


def _with_shingles(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        hashes = [shingle_set(text.as_py(), similarity.shingle_words) for text in batch]
        return pa.array(hashes, pa.list_(pa.int64()))

    doc_keys = sets.select("node.*")
    candidate_texts = bloom_semi_join(
        texts, doc_keys, DOC_KEY, doc_keys.count()
    ).dropDuplicates(DOC_KEY)
    shingled = candidate_texts.join(doc_keys, DOC_KEY).select(
        F.struct(*DOC_KEY).alias("node"),
        compute_shingles(F.col("text").cast("binary")).alias("shingles"),
    )
    return materialize(
        shingled.withColumn("row", F.monotonically_increasing_id()), "shingle-sets"
    )


def _assign_shards(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(row, size, shard)`` assignments such that any two similar sets share a shard."""
    postings = sets.selectExpr(
        "row", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    # Materialize so that both join sides are plain shuffles and Spark can split skewed partitions.
    shared = materialize(
        postings.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("row").orderBy("count", "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_unique = F.col("size") - F.count("*").over(full_window)
    rank = F.row_number().over(frequency_window)
    prefixes = (
        postings.join(shared, "shingle")
        .withColumns({"own": n_unique, "place": rank})
        .filter(F.expr("own + place - 1") <= similarity.spare())
    )
    prefixes = materialize(
        prefixes.select("row", "size", "own", "shingle"), "beginnings"
    )
    leaders = (
        prefixes.groupBy("shingle")
        .agg(
            F.min(F.struct("own", "row"))["row"].alias("shard"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1")
    )
    assignments = salted_join(prefixes, leaders, ["shingle"], ["row"])
    return assignments.select("row", "size", "shard").distinct()


def _assign_parts(members: DataFrame, large_shards: DataFrame) -> DataFrame:
    """Assign each set a part as ``tile``, replicating the leader and other pivots to all parts."""
    is_sampled = (
        f"pmod(xxhash64(row), members) < least({NUM_PIVOTS}, members div parts)"
    )
    return (
        members.join(large_shards, "shard", "left")
        .withColumn(
            "is_pilot", F.expr(f"parts IS NOT NULL AND (row = shard OR {is_sampled})")
        )
        .withColumn("part", F.expr("pmod(hash(row), nvl(parts, 1))"))
        .withColumn(
            "tile", F.expr("explode(if(is_pilot, sequence(0, parts - 1), array(part)))")
        )
    )


def _assign_tiles(
    members: DataFrame, large_shards: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign tiles so that every unresolved pair of sets in a large shard shares a ``tile``.

    A pair is resolved if both sets are connected to the pivot with the most members. The parts of
    the remaining (outer) sets are numbered first, and each tile combines two parts, the
    lower-numbered of which is an outer part.
    """
    pivot_members = (
        edges.filter("pilot IS NOT NULL").select("shard", "pilot", "row").distinct()
    )
    top_pivots = (
        pivot_members.groupBy("shard", "pilot")
        .count()
        .groupBy("shard")
        .agg(F.expr("max(struct(count, pilot)) AS most"))
    )
    grid = large_shards.join(top_pivots, "shard", "left").selectExpr(
        "shard",
        "most.pilot",
        "ceil(parts * (1 - nvl(most.count, 0) / members)) AS outer_parts",
        "ceil(parts * nvl(most.count, 0) / members) AS inner_parts",
    )
    part_expr = "if(inside, outer_parts + pmod(hash(row), inner_parts), pmod(hash(row), outer_parts))"
    partner_expr = "explode(sequence(0, outer_parts + if(inside, 0, inner_parts) - 1))"
    tile_expr = "shiftleft(least(part, partner), 32) + greatest(part, partner)"
    return (
        members.join(materialize(grid.filter("outer_parts > 0"), "grid"), "shard")
        .join(
            pivot_members.withColumn("inside", F.lit(True)),
            pivot_members.columns,
            "left",
        )
        .selectExpr(
            "row", "shard", f"{part_expr} AS part", f"{partner_expr} AS partner"
        )
        .filter("part != partner")
        .selectExpr("row", "shard", f"{tile_expr} AS tile", "false AS is_pilot")
    )


def _search_tiles(
    assignments: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that have a match within their tile.

    ``other`` is the minimum node of the set's component, and ``pilot`` is one of its pivots, if any.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        shingles = [row.values.to_numpy() for row in tile["shingles"]]
        roots = np.array(find_component_roots(shingles, similarity.fraction))
        row_ids = tile["row"].to_numpy()
        leader_id = tile["shard"][0].as_py()
        pivot_indices = sorted(
            np.flatnonzero(tile["is_pilot"]), key=lambda i: row_ids[i] == leader_id
        )
        pivot_by_root = {roots[i]: row_ids[i] for i in pivot_indices}
        columns = {
            **{name: tile[name] for name in ("shard", "row", "node")},
            "other": tile["node"].take(roots),
            "pilot": pa.array(map(pivot_by_root.get, roots), pa.int64()),
        }
        return pa.table(columns).filter(np.bincount(roots)[roots] > 1)

    tiled_sets = assignments.select("row", "shard", "tile", "is_pilot").join(
        sets, "row"
    )
    node_type = dict(sets.dtypes)["node"]
    edges = (
        # This stage is CPU-heavy on little data, so Spark must not coalesce partitions by size.
        tiled_sets.repartition(get_shuffle_partitions(sets), "shard", "tile")
        .groupBy("shard", "tile")
        .applyInArrow(
            search_tile,
            f"shard bigint, row bigint, node {node_type}, other {node_type}, pilot bigint",
        )
    )
    return materialize(edges, "similar-sets")
