"""K-means clustering of embeddings, using integer arithmetic for deterministic results.

Each iteration of Lloyd's algorithm builds a vantage-point tree over the centroids and broadcasts
it. Each task assigns its local vectors to their nearest centroids and sums them per cluster, so
only the partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.shuffles import materialize
from ledgerfold.llm.vantage_tree import VantageTree, to_integer_vectors
from ledgerfold.runtime import ship_package

#: Limit on the total number of centroid components, since the centroids are broadcast.
MAX_COMPONENTS = 4_000_000

_BIGINT_UPPER_BOUND = 1 << 63
_DIGIT_BITS = 32
_DIGIT_COLUMNS = ("cluster", "place", "shift", "digit")


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means settings. Values are quantised to ``floor(scale * x)``; ``seed`` controls seeding."""

    clusters: int = 8
    dimensions: int = 64
    rounds: int = 10
    scale: int = 1024
    seed: int = 3

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(f"unusable settings: {self}")
        if self.clusters * self.dimensions > MAX_COMPONENTS:
            raise ValueError("the centroids would be too large to broadcast")

    def usable(self, vectors: DataFrame) -> DataFrame:
        """Return the rows whose ``embedding`` has exactly ``dimensions`` components, all finite."""
        is_finite = F.forall(
            "embedding", lambda x: F.abs(x.cast("double") * self.scale) < np.inf
        )
        return vectors.filter(
            (F.array_size("embedding") == self.dimensions) & is_finite
        )

    def quantised(self, embeddings: pa.Array) -> np.ndarray:
        values = (
            embeddings.flatten().to_numpy().astype(float).reshape(-1, self.dimensions)
        )
        return to_integer_vectors(np.floor(values * self.scale))


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids. ``points[i]`` holds the coordinates of centroid ``i``."""

    points: tuple[tuple[int, ...], ...]
    settings: ClusteringConfig

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with their nearest ``cluster`` and the squared ``distance`` to it.

        Ties go to the lowest cluster index. Distances that overflow a bigint are compared exactly
        but returned as null. Existing columns with these two names are overwritten, and all others
        pass through. The result is empty if there are no centroids.
        """
        valid_df = self.settings.usable(vectors)
        config = self.settings
        if not self.points:
            null_columns = {
                "cluster": F.expr("int(NULL)"),
                "distance": F.expr("bigint(NULL)"),
            }
            return valid_df.limit(0).withColumns(null_columns)
        tree = self._broadcast_tree(vectors.sparkSession)

        @F.arrow_udf("cluster int, distance bigint")
        def nearest_centroid(embeddings: pa.Array) -> pa.Array:
            clusters, distances = tree.value.nearest(config.quantised(embeddings))
            int64_distances = [
                d if d < _BIGINT_UPPER_BOUND else None for d in distances.tolist()
            ]
            columns = [
                pa.array(clusters, pa.int32()),
                pa.array(int64_distances, pa.int64()),
            ]
            return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

        return valid_df.withColumn(
            "cluster", nearest_centroid("embedding")
        ).withColumns(
            {name: F.col("cluster")[name] for name in ("cluster", "distance")}
        )

    def moved(self, valid_df: DataFrame) -> Centroids:
        """Update each centroid to the floored mean of its vectors. Empty clusters are unchanged."""
        tree = self._broadcast_tree(valid_df.sparkSession)
        config = self.settings
        # The extra last column holds each cluster's vector count.
        shape = len(self.points), config.dimensions + 1

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape, object)
            for batch in batches:
                vectors = config.quantised(batch["embedding"])
                sums = np.zeros(shape, vectors.dtype)
                vectors_with_count = np.insert(vectors, config.dimensions, 1, axis=1)
                np.add.at(sums, tree.value.nearest(vectors)[0], vectors_with_count)
                totals += sums
            yield from _split_into_digits(totals)

        digit_sums = (
            valid_df.select("embedding")
            .mapInArrow(
                compute_partial_sums, ", ".join(f"{c} bigint" for c in _DIGIT_COLUMNS)
            )
            .groupBy(*_DIGIT_COLUMNS[:-1])
            .sum("digit")
            .toArrow()
        )
        tree.unpersist()
        cluster, dimension, shift, digit = (
            column.to_numpy() for column in digit_sums.columns
        )
        totals = np.zeros(shape, object)
        np.add.at(
            totals, (cluster, dimension), digit.astype(object) << shift.astype(object)
        )
        points = (
            tuple(total // count for total in sums) if count else point
            for point, (*sums, count) in zip(self.points, totals)
        )
        return replace(self, points=tuple(points))

    def _broadcast_tree(self, spark: SparkSession) -> Broadcast:
        ship_package(spark)
        tree = VantageTree(to_integer_vectors(np.array(self.points, object)))
        return spark.sparkContext.broadcast(tree)


def fit_centroids(
    vectors: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> Centroids:
    """Fit centroids to the valid rows of ``vectors``, which must have ``vec_id`` and ``embedding``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. Null ids sort last, and ties are broken by embedding. Duplicate rows count separately.
    With fewer rows than clusters, there is only one centroid per row.
    """
    valid_df = materialize(
        config.usable(vectors.select("vec_id", "embedding")), "vectors"
    )
    id_hash = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    seeds = (
        valid_df.orderBy(id_hash.asc_nulls_last(), "embedding")
        .limit(config.clusters)
        .toArrow()
    )
    points = config.quantised(seeds["embedding"].combine_chunks()).tolist()
    centroids = Centroids(tuple(map(tuple, points)), config)
    for _ in range(config.rounds if points else 0):
        previous = centroids
        centroids = centroids.moved(valid_df)
        if centroids == previous:
            break
    return centroids


def summarize_clusters(assigned: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per ``cluster`` with its ``centroid`` as a string and its ``members`` count.

    ``cluster_inertia`` is the sum of squared distances within the cluster, and ``inertia`` is the
    sum over all clusters. Sums that overflow a bigint are null.
    """
    inertia_sql = (
        "if(every(distance IS NOT NULL), sum(CAST(distance AS decimal(38, 0))), NULL)"
    )
    stats = assigned.groupBy("cluster").agg(F.count("*"), F.expr(inertia_sql)).collect()
    member_counts = {cluster: count for cluster, count, _ in stats}
    inertias = {
        cluster: _BIGINT_UPPER_BOUND if sse is None else int(sse)
        for cluster, _, sse in stats
    }
    total_inertia = sum(inertias.values())

    def try_bigint(value: int) -> int | None:
        return value if value < _BIGINT_UPPER_BOUND else None

    centroid_strings = [",".join(map(str, point)) for point in centroids.points]
    indices = range(len(centroid_strings))
    columns = {
        "cluster": pa.array(indices, pa.int32()),
        "centroid": pa.array(centroid_strings, pa.string()),
        "members": pa.array([member_counts.get(i, 0) for i in indices], pa.int64()),
        "cluster_inertia": pa.array(
            [try_bigint(inertias.get(i, 0)) for i in indices], pa.int64()
        ),
        "inertia": pa.array([try_bigint(total_inertia) for _ in indices], pa.int64()),
    }
    return assigned.sparkSession.createDataFrame(pa.table(columns))


def _split_into_digits(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split integers of any size into signed 32-bit digits that Spark can sum without overflow."""
    signs = np.where(totals < 0, -1, 1)
    remaining = np.abs(totals)
    shift = 0
    while len((indices := np.nonzero(remaining))[0]):
        digits = signs[indices] * (remaining[indices] % (1 << _DIGIT_BITS)).astype(
            np.int64
        )
        yield pa.record_batch(
            [*indices, np.full(len(digits), shift), digits], _DIGIT_COLUMNS
        )
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS
