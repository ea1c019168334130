"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import checkpoint


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Compute ``(graph, node, component)`` from undirected ``(graph, node, other)`` edges.

    A component is identified by its minimum node. Edges of different graphs never connect.
    """
    edges = undirected_edges.selectExpr(
        "graph", "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges = checkpoint(_small_star(_large_star(edges)))
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return neighbours.filter("other >= node").selectExpr(
        "graph", "other AS node", "least AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, which gets a self-loop."""
    star_edges = _with_min_neighbour(edges).selectExpr(
        "graph", "explode(array(node, other)) AS node", "least"
    )
    return star_edges.withColumnRenamed("least", "other").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum of each node and its neighbours as ``least``.

    The join is salted to handle skew: a component's centre ends up in all of its edges.
    """
    min_neighbours = edges.groupBy("graph", "node").agg(
        F.expr("min(least(node, other)) AS least")
    )
    return salted_join(edges, min_neighbours, ["graph", "node"], spread_by=["other"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "graph", "stack(2, node, other, other, node) AS (node, other)"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node points to exactly one centre, and every centre to itself."""
    assignments = edges.selectExpr(
        "graph", "explode(array(node, other)) AS node", "other"
    )
    conflict_flags = assignments.groupBy("graph", "node").agg(
        F.expr("min(other) < max(other) AS is_torn")
    )
    return conflict_flags.filter("is_torn").isEmpty()
