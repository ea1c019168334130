"""Cluster sets whose exact Jaccard similarity meets a threshold.

Three filters prune candidate pairs. The length filter compares sets only within adjacent length
partitions. The prefix filter requires a shared element among the first few, sorted by ascending
frequency. The positional filter uses that element's position to bound the overlap.

The sets in each element's bucket are first compared with a single leader, the one with the most
copies. This already connects a near-duplicate cluster, so its other pairs can be skipped. More
leaders are tried while many pairs remain and their number keeps dropping. Finally, the sets outside
each bucket's largest component are compared with all others in the bucket.
"""

from __future__ import annotations

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.arrays import let
from ledgerfold.llm.classes import components
from ledgerfold.llm.shuffles import TILE_ROWS, materialize, tiled_join
from ledgerfold.operators.skew import salted_join

#: Tolerance for the filter bounds, so that rounding cannot prune a pair exactly at the threshold.
_EPSILON = 1e-9


def jaccard(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements, or 1 if both are empty."""
    return let(
        F.size(F.array_intersect(a, b)),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, F.size(a) + F.size(b) - overlap), F.lit(1.0)
        ),
    )


def find_spanning_edges(
    sets: DataFrame, threshold: float, pairs_per_entry: int = TILE_ROWS
) -> DataFrame:
    """Return ``(node, other)`` edges with the same components as the full similarity graph.

    ``sets`` is read several times and must have a unique ``node``, an array of distinct
    ``elements`` and a ``copies`` count. Empty sets get no edges. No more leaders are tried once at
    most ``pairs_per_entry`` candidate pairs remain per index entry.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    relaxed_threshold = threshold * (1 - _EPSILON)
    is_candidate = F.expr("class <> partner_class") & _positional_filter(
        relaxed_threshold
    )
    entries = materialize(_index(sets, relaxed_threshold), "set-index")
    pair_budget = pairs_per_entry * entries.count()
    prev_pair_count = inf

    edges = sets.selectExpr("node", "node AS other").limit(0)
    labelled = unresolved = entries.withColumn("class", F.col("entry.node"))
    for iteration in count():
        leader_pairs = salted_join(
            labelled,
            _select_bucket_leaders(unresolved, iteration),
            ["bucket"],
            ["entry"],
        )
        new_edges = _verified(leader_pairs.filter(is_candidate), sets, threshold)
        edges = components(edges.union(new_edges)).withColumnRenamed(
            "component", "other"
        )
        labelled = materialize(_with_class(entries, edges), "set-classes")
        mixed_buckets = materialize(
            _find_multi_class_buckets(labelled), "divided-buckets"
        )
        pair_count = mixed_buckets.agg(F.sum("pairs")).first()[0]
        if not pair_count:
            return edges
        unresolved = salted_join(labelled, mixed_buckets, ["bucket"], ["entry"])
        unresolved = unresolved.filter("class <> largest").select(labelled.columns)
        unresolved = materialize(unresolved, "outsiders")
        if pair_count <= pair_budget or pair_count > prev_pair_count / 2:
            break
        prev_pair_count = pair_count

    partners = labelled.selectExpr(
        "bucket", "entry AS partner", "class AS partner_class"
    )
    remaining_pairs = tiled_join(unresolved, partners, "bucket", is_candidate)
    return edges.union(_verified(remaining_pairs, sets, threshold))


def _select_bucket_leaders(entries: DataFrame, iteration: int) -> DataFrame:
    """Select one entry per bucket: the most likely original on iteration 0, then one by hash."""
    priority_keys = [] if iteration else [-F.col("copies"), F.col("entry.before")]
    sort_key = F.struct(*priority_keys, F.xxhash64(F.lit(iteration), "bucket", "entry"))
    leader = F.struct(
        F.col("entry").alias("partner"), F.col("class").alias("partner_class")
    )
    leaders = entries.groupBy("bucket").agg(F.min_by(leader, sort_key).alias("leader"))
    return leaders.select("bucket", "leader.*")


def _with_class(entries: DataFrame, root_edges: DataFrame) -> DataFrame:
    return entries.join(
        root_edges, F.col("entry.node") == F.col("node"), "left"
    ).select(*entries.columns, F.coalesce("other", "entry.node").alias("class"))


def _find_multi_class_buckets(labelled: DataFrame) -> DataFrame:
    """Return the buckets that span several components.

    ``largest`` is the largest component, and ``pairs`` counts the pairs involving a set outside it.
    """
    return (
        labelled.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, class)).class AS largest"),
            F.expr("double(sum(count) - max(count)) * sum(count) AS pairs"),
        )
        .filter("pairs > 0")
    )


def _index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build a ``(bucket, entry)`` prefix index of each set's least frequent shared elements."""
    frequencies = (
        sets.select("node", F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(F.count("*").alias("count"), F.min("node").alias("node"))
    )
    # One pass computes both the frequency of each shared element and each set's unshared count.
    counts = frequencies.groupBy(
        F.expr("if(count > 1, element, NULL) AS element"),
        F.expr("if(count = 1, node, NULL) AS node"),
    ).agg(F.sum("count").alias("count"))
    counts = materialize(counts, "element-counts")
    shared = counts.filter("node IS NULL").select("element", "count")
    unshared = counts.filter("element IS NULL").selectExpr("node", "count AS unshared")

    max_missing = F.col("length") - F.ceil(F.col("length") * threshold)
    elements = (
        sets.join(unshared, "node", "left")
        .withColumns(
            {"length": F.size("elements"), "unshared": F.expr("nvl(unshared, 0)")}
        )
        .filter(F.col("unshared") <= max_missing)
        .selectExpr(
            "node", "copies", "length", "unshared", "explode(elements) AS element"
        )
    )
    frequency_window = Window.partitionBy("node").orderBy("count", "element")
    length_partition = F.floor(F.log(1 / threshold, "length"))
    return (
        salted_join(materialize(elements, "elements"), shared, ["element"], ["node"])
        .withColumn(
            "before", F.col("unshared") + F.row_number().over(frequency_window) - 1
        )
        .filter(F.col("before") <= max_missing)
        .withColumn(
            "partition", F.explode(F.array(length_partition, length_partition + 1))
        )
        .selectExpr(
            "xxhash64(element, partition) AS bucket",
            "struct(before, length, node) AS entry",
            "copies",
        )
    )


def _positional_filter(threshold: float) -> Column:
    """Check whether two sets can meet the threshold if this is their first shared element."""
    max_overlap = F.expr(
        "least(entry.length - entry.before, partner.length - partner.before)"
    )
    return max_overlap >= threshold * (
        F.expr("entry.length + partner.length") - max_overlap
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    pairs = candidates.selectExpr("entry.node", "partner.node AS other").distinct()
    other_sets = sets.selectExpr("node AS other", "elements AS other_elements")
    similar_pairs = (
        salted_join(materialize(pairs, "set-pairs"), other_sets, ["other"], ["node"])
        .join(sets, "node")
        .filter(jaccard(F.col("elements"), F.col("other_elements")) >= threshold)
    )
    return materialize(similar_pairs.select("node", "other"), "similar-sets")
