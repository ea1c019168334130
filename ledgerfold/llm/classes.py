"""Group documents into duplicate classes by linked fingerprints, with one representative each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.documents import DOC_KEY, WrappedDocuments
from ledgerfold.llm.shuffles import materialize
from ledgerfold.operators.bloom import bloom_semi_join, bloom_anti_join
from ledgerfold.operators.components import connected_components
from ledgerfold.operators.skew import salted_join


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the ``(node, other)`` edge list."""
    edges = materialize(edges, "links").withColumn("graph", F.lit(0))
    return connected_components(edges).drop("graph")


def assign_duplicate_classes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document's ``node`` and its class's smallest key (``keep_no``, ``keep_hash``).

    ``members`` holds the key and ``node`` of every row. Documents belong to the same class if they
    share a node or their nodes are connected through ``edges``.
    """
    nodes = (
        members.groupBy("node")
        .agg(F.min(F.struct(*DOC_KEY)).alias("first"))
        .join(components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    nodes = materialize(nodes, "class-nodes")
    min_keys = nodes.groupBy("component").agg(F.min("first").alias("keeper"))
    node_classes = salted_join(
        nodes.drop("first"), min_keys, ["component"], ["node"]
    ).selectExpr("node", "keeper.doc_no AS keep_no", "keeper.doc_hash AS keep_hash")
    return salted_join(members.distinct(), node_classes, ["node"], DOC_KEY)


def flag_class_representatives(
    docs: DataFrame, classes: DataFrame
) -> tuple[WrappedDocuments, DataFrame]:
    """Wrap ``docs``, join each row to its class and flag one row per class as ``kept``."""
    wrapped = WrappedDocuments(docs)
    is_representative = F.expr(
        "doc_no = keep_no AND doc_hash = keep_hash AND is_first_copy"
    )
    return wrapped, wrapped.with_findings(classes).withColumn("kept", is_representative)


def deduplicate_by_class(
    docs: DataFrame, members: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the rows that :func:`flag_class_representatives` flags as kept, unchanged.

    Only candidates for removal are shuffled. ``members`` must contain the key of every row.
    """
    non_representatives = classes.filter("doc_no != keep_no OR doc_hash != keep_hash")
    dup_keys = (
        non_representatives.selectExpr(*DOC_KEY, "true AS loses")
        .union(members.selectExpr(*DOC_KEY, "false"))
        .groupBy(*DOC_KEY)
        .agg(F.bool_or("loses").alias("loses"), F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    dup_keys = materialize(dup_keys.drop("claims"), "contested")
    wrapped = WrappedDocuments(docs)
    join_args = wrapped.rows, dup_keys, DOC_KEY, dup_keys.count()
    flagged = wrapped.with_findings(dup_keys, bloom_semi_join(*join_args))
    deduped = flagged.filter("loses IS NOT TRUE AND is_first_copy").select(
        *wrapped.rows.columns
    )
    return wrapped.restore(bloom_anti_join(*join_args).union(deduped))
