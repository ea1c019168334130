import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerfold.llm import vantage_tree
from ledgerfold.llm.clustering import ClusteringConfig, fit_centroids
from ledgerfold.llm.queries import embedding_clusters
from ledgerfold.llm.vantage_tree import VantageTree, to_integer_vectors

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    *([x] + [0.0] * 63 for x in (None, np.nan, -np.inf)),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(vector: list, points: list) -> tuple[int, int]:
    """Return the squared distance and index of the nearest point, found by brute force."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(vector, p)), i) for i, p in enumerate(points)
    )


def compute_reference_clusters(rows: list) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_ordered = sorted(
        valid_rows, key=lambda row: (row[0] is None, sha256(f"3:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in hash_ordered[:8]]
    for _ in range(10):
        labels = [nearest(vector, centroids)[1] for _, vector in valid_rows]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(valid_rows, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [nearest(vector, centroids) for _, vector in valid_rows]

    def compute_distance_metrics(distance: int, cluster: int) -> list:
        values = (
            distance,
            sum(d for d, c in assignments if c == cluster),
            sum(d for d, _ in assignments),
        )
        return [value if value < 2**63 else None for value in values]

    return Counter(
        (
            vec_id,
            cluster,
            *compute_distance_metrics(distance, cluster),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for (vec_id, _), (distance, cluster) in zip(valid_rows, assignments)
    )


def assert_query_matches_reference(spark, folder, rows: list) -> int:
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    pq.write_table(table, folder / "embeddings.parquet")
    actual = Counter(map(tuple, embedding_clusters(spark, str(folder)).collect()))
    assert actual == compute_reference_clusters(
        [tuple(row.values()) for row in table.to_pylist()]
    )
    return actual.total()


@pytest.mark.parametrize("count", [1, 2, 3, 8, 60])
@pytest.mark.parametrize("stretch", [1, 10**7, 10**40])
def test_tree_finds_nearest_point_with_lowest_index(count, stretch):
    rng = np.random.default_rng(count)
    points, vectors = (
        rng.integers(-4, 5, (n, 3)).astype(object) * stretch for n in (count, 300)
    )
    indices, distances = VantageTree(to_integer_vectors(points)).nearest(
        to_integer_vectors(vectors)
    )
    assert list(zip(distances, indices)) == [
        nearest(vector, points) for vector in vectors
    ]


def test_tree_prunes_most_distance_computations_for_well_separated_points(monkeypatch):
    points = np.random.default_rng(1).integers(0, 10**6, (500, 3))
    tree = VantageTree(points)
    original_squared = vantage_tree._squared
    batch_sizes = []

    def spy_squared(vectors, point):
        batch_sizes.append(len(vectors))
        return original_squared(vectors, point)

    monkeypatch.setattr(vantage_tree, "_squared", spy_squared)
    assert list(tree.nearest(points + 1)[0]) == list(range(500))
    assert sum(batch_sizes) < 500 * 15


def test_query_matches_reference_kmeans(spark, data_dir, tmp_path):
    table = pq.read_table(
        data_dir / "sf0.001/embeddings.parquet", columns=EMBEDDING_SCHEMA.names
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    rows += [
        rows[0],
        (None, rows[1][1]),
        *((-n, vector) for n, vector in enumerate(INVALID_EMBEDDINGS, 1)),
    ]
    assert assert_query_matches_reference(spark, tmp_path, rows) > 100


@pytest.mark.parametrize(
    "values",
    [[], [0.5] * 20, [-0.0004, 0.0004, -1.5], [3e38, -3e38, 1e9, 1e6, 2e6, *range(12)]],
    ids=["empty", "all tied", "fewer than clusters", "beyond 64 bits"],
)
def test_query_matches_reference_on_edge_cases(spark, tmp_path, values):
    rows = [*enumerate([float(value)] * 64 for value in values), (-1, None)]
    assert assert_query_matches_reference(spark, tmp_path, rows) == len(values)


def test_clustering_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    vectors = spark.range(40, numPartitions=5).selectExpr(
        "id AS vec_id",
        "array(id % 2 * 9, id / 40) AS embedding",
        "'x' AS CLUSTER",
        "7 AS n",
    )
    config = ClusteringConfig(clusters=2, dimensions=2, rounds=3)
    centroids = fit_centroids(vectors, config)
    assert centroids == fit_centroids(vectors.coalesce(1), config)
    assigned = centroids.assign(vectors)
    assert assigned.columns == ["vec_id", "embedding", "cluster", "n", "distance"]
    assert {(row.cluster, row.n) for row in assigned.collect()} == {(0, 7), (1, 7)}


def test_rejects_centroids_too_large_to_broadcast():
    with pytest.raises(ValueError, match="broadcast"):
        ClusteringConfig(clusters=100_000, dimensions=1024)


@pytest.mark.parametrize("leaf_size", [1, 2, 5])
def test_large_tree_with_many_ties_matches_brute_force(leaf_size):
    rng = np.random.default_rng(leaf_size)
    points = rng.integers(-3, 4, (1500, 4))
    vectors = rng.integers(-5, 6, (1200, 4))
    distances = np.array([((points - vector) ** 2).sum(axis=1) for vector in vectors])
    indices, min_distances = VantageTree(points, leaf_size).nearest(vectors)
    assert indices.tolist() == distances.argmin(axis=1).tolist()
    assert min_distances.tolist() == distances.min(axis=1).tolist()
