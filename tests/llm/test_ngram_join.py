import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from ledgerfold.llm import divide_skip, ngram_join
from ledgerfold.llm.divide_skip import PostingList, find_component_roots
from ledgerfold.llm.ngram_join import (
    SimilarityConfig,
    near_duplicates,
    find_similarity_edges,
)
from ledgerfold.llm.queries import SHINGLE_COMPONENTS_SQL, shingle_components
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df_from_texts,
    generate_text,
    brute_force_components,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, 1))
        if words
    }


def compute_reference_components(
    sets: list[set], threshold: Fraction
) -> dict[int, int]:
    def is_similar(a: int, b: int) -> bool:
        return bool(sets[a]) and len(sets[a] & sets[b]) >= threshold * len(
            sets[a] | sets[b]
        )

    return brute_force_components(len(sets), is_similar)


def compute_components_from_pairs(pairs, num_nodes: int) -> dict[int, int]:
    edges = set(map(frozenset, pairs))
    return brute_force_components(num_nodes, lambda a, b: {a, b} in edges)


def variants(rng: random.Random, count: int, size: int, change_limit: int) -> list[set]:
    return [
        set(range(size))
        ^ set(
            rng.sample(range(2 * size), rng.randrange(change_limit // 3, change_limit))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("probe_cost", [0.0085, 0.5, 1000])
def test_divide_skip_matches_brute_force(monkeypatch, probe_cost):
    monkeypatch.setattr(divide_skip, "PROBE_COST", probe_cost)
    rng = random.Random(1)
    for _ in range(300):
        posting_lists = [
            PostingList(
                sorted(rng.sample(range(50), rng.randrange(1, 50))), rng.randrange(1, 4)
            )
            for _ in range(rng.randrange(12))
        ]
        min_overlaps = sorted(rng.choices(range(rng.randrange(1, 9), 14), k=50))
        start = rng.randrange(9)
        overlaps = [
            sum(weight for ids, weight in posting_lists if n in ids) for n in range(50)
        ]
        actual = divide_skip.divide_skip(posting_lists, min_overlaps.__getitem__, start)
        assert list(actual) == [
            n for n in range(start, 50) if overlaps[n] >= min_overlaps[n]
        ]


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
@pytest.mark.parametrize("count", [1, 2, 20, 120])
def test_shard_components_match_brute_force(threshold, count):
    rng = random.Random(count)
    for change_limit in (3, 6, 12, 30):
        sets = variants(rng, count, 40, change_limit)
        roots = find_component_roots(
            [np.array(list(elements)) for elements in sets], threshold
        )
        assert dict(enumerate(roots)) == compute_reference_components(sets, threshold)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\twords", "É é", "é É"]
    for length in (3, 12, 60, 200, 900):
        words = generate_text(rng, length).split()
        # Synthetic near-duplicates that progressively diverge from the original.
        for _ in range(25):
            words[rng.randrange(length)] = generate_text(rng, 1)
            texts.append(" ".join(words[: length - rng.randrange(length // 15 + 1)]))
    shingle_sets = [shingles(text, 3) for text in texts]
    expected = compute_reference_components(shingle_sets, Fraction(9, 10))
    result_df = near_duplicates(
        make_df_from_texts(spark, texts), SimilarityConfig(3, 0.9)
    )
    assert collect_by_doc_id(result_df, "n_shingles", "component_id", "kept") == {
        n: (len(shingle_sets[n]), root, root == n) for n, root in expected.items()
    }


def test_splitting_skewed_shard_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_SETS", 12)
    sets = variants(random.Random(3), 200, 40, 9)
    nodes_df = spark.createDataFrame(
        enumerate(map(list, sets)), "node long, shingles array<long>"
    )
    expected = compute_reference_components(sets, Fraction(9, 10))
    edges_df = find_similarity_edges(
        nodes_df.selectExpr("*", "1000 - node AS row"), SimilarityConfig(3, 0.9)
    )
    assert compute_components_from_pairs(edges_df.collect(), 200) == expected
    assert 20 < len(set(expected.values())) < 180


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = [f"w{n}" for n in range(14)]
    ten_shingles, eight_shingles, seven_shingles = (
        " ".join(words[:length]) for length in (14, 12, 11)
    )
    below_threshold = [
        text.replace("w", "v") for text in (ten_shingles, seven_shingles)
    ]
    rows = [
        (5, ten_shingles),
        (5, ten_shingles),
        (None, eight_shingles),
        (1, below_threshold[0]),
        (2, below_threshold[1]),
        (None, None),
        (3, ""),
    ]
    result_df = near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [(5, 5, True), (5, 5, False), (None, 5, False), (None, None, True)]
        + [(n, n, True) for n in (1, 2, 3)]
    )


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(f"{dataset_dir}/documents.parquet").create_view("documents")
        expected = sorted(conn.sql(SHINGLE_COMPONENTS_SQL).fetchall())
    assert collect_sorted_rows(shingle_components(spark, str(dataset_dir))) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
