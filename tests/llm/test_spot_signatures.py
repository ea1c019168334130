import random
from itertools import pairwise
from zlib import crc32

import pytest
import regex
from pyspark.sql import functions as F

from ledgerfold.llm.queries import fingerprint_report
from ledgerfold.llm.set_join import find_spanning_edges
from ledgerfold.llm.spot_signatures import (
    STRETCH,
    SpotSignatureConfig,
    signature_similarity,
    near_duplicates,
    with_fingerprints,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df_from_texts,
    generate_text,
    brute_force_components,
    add_typos,
)


def compute_reference_signatures(text: str | None, config: SpotSignatureConfig) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stopwords = {*config.anchors, *config.skipped}

    def build_chain(head: int) -> list:
        following = [pos for pos in content_positions if pos > head]
        return following[config.spacing - 1 :: config.spacing][: config.chain_length]

    content_positions = [pos for pos, word in enumerate(words) if word not in stopwords]
    chain_heads = [
        pos
        for pos, word in enumerate(words)
        if word in config.anchors and build_chain(pos)
    ]
    for start, stop in pairwise([-1, *chain_heads, len(words)]):
        gap_positions = [pos for pos in content_positions if start < pos < stop]
        for offset in range(len(gap_positions) - STRETCH + 1):
            window = gap_positions[offset : offset + STRETCH]
            chain_heads.append(min(window, key=lambda pos: crc32(words[pos].encode())))
            chain_heads.append(gap_positions[-1 - config.spacing * config.chain_length])
    chain_heads = chain_heads or content_positions
    return {
        tuple(words[pos] for pos in (head, *build_chain(head))) for head in chain_heads
    } or {text or ""}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_signature_chains_skip_stopwords(spark):
    config = SpotSignatureConfig(
        anchors=("a", "the"), skipped=("to", "of"), chain_length=2
    )
    texts = [
        "The rally to kick off a campaign",
        "Menu | the RALLY of kick. A campaign!",
        "a rally",
    ]
    actual = collect_by_doc_id(
        with_fingerprints(make_df_from_texts(spark, texts), config),
        "signatures",
        "fingerprint",
    )
    assert actual[0] == actual[1] != actual[2]
    assert len(actual[0][0]) == 2


def test_texts_with_few_anchors_are_distinguished_by_content_words(spark):
    text_a, text_b = (
        " ".join(f"{stem}{n}" for n in range(100)) for stem in ("row", "cell")
    )
    footer = "Read the terms before ordering"
    texts = [
        f"{text_a}\n{footer}",
        f"{text_b}\n{footer}",
        footer,
        "red green the",
        "north south the",
    ]
    texts += ["of the", "to the", f"{text_a} more\n{footer}"]
    docs_df = make_df_from_texts(spark, texts)
    assert len(
        set(collect_by_doc_id(with_fingerprints(docs_df), "fingerprint").values())
    ) == len(texts)
    assert collect_by_doc_id(near_duplicates(docs_df), "component_id") == dict(
        enumerate([*range(7), 0])
    )


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(chain_length=2, spacing=2)]
)
def test_signature_similarity_matches_reference_jaccard(spark, spots):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(1, 80)) for _ in range(60)]
    pairs = [(text, add_typos(rng, text, 3)) for text in texts]
    pairs += [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    score = signature_similarity(
        spots.signatures(F.col("a")), spots.signatures(F.col("b"))
    )
    scored_df = spark.createDataFrame(pairs, "a string, b string").select("*", score)
    for a, b, actual in scored_df.collect():
        assert actual == jaccard(
            compute_reference_signatures(a, spots),
            compute_reference_signatures(b, spots),
        )


def test_similarity_of_overlapping_texts_is_stable_across_anchor_densities(spark):
    def make_text(num_words: int, anchor_density: float) -> str:
        words = (f"w{rng.randrange(10**6)}" for _ in range(num_words))
        return " ".join(
            f"the {word}" if rng.random() < anchor_density else word for word in words
        )

    rng = random.Random(4)
    densities = [0, 0.02, 0.05, 0.06, 0.07, 0.08, 0.1, 0.2]
    cases = [
        (make_text(600, density_a), density_a, density_b)
        for density_a in densities
        for density_b in densities
    ]
    pairs = [
        tuple(f"{prefix} {make_text(300, density)}" for density in suffix_densities)
        for prefix, *suffix_densities in cases
    ]
    score = signature_similarity(
        SpotSignatureConfig().signatures(F.col("a")),
        SpotSignatureConfig().signatures(F.col("b")),
    )
    scores = collect_sorted_rows(
        spark.createDataFrame(pairs, "a string, b string").select(score)
    )
    assert (0.35,) < scores[0] and scores[-1] < (0.65,)


def test_report_wraps_around_id_order_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 60) for seed in range(3)
    )
    rows = [
        (9, text_a, text_a),
        *[(5, text_a, text_b)] * 2,
        (2, None, ""),
        (None, f"{text_a} {text_c}", None),
    ]
    report_df = fingerprint_report(
        spark.createDataFrame(rows, ["doc_id", "text", "edited"])
    )
    similarity = jaccard(
        compute_reference_signatures(text_a, SpotSignatureConfig()),
        compute_reference_signatures(f"{text_a} {text_c}", SpotSignatureConfig()),
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "near_edited", "near_next", "component_id"
    ) == [
        (None, 0, similarity, None),
        (2, 1, 0, 2),
        (5, 0, 0, 5),
        (5, 0, 1, 5),
        (9, 1, 1, 5),
    ]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(2)
    bases = [generate_text(rng, num_words) for num_words in (8, 40, 120, 300)]
    texts = [
        add_typos(rng, rng.choice(bases), rng.randrange(8)) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    signatures = [
        compute_reference_signatures(text, SpotSignatureConfig()) for text in texts
    ]
    expected = brute_force_components(
        len(texts), lambda a, b: jaccard(signatures[a], signatures[b]) >= 0.8
    )
    actual = collect_by_doc_id(
        near_duplicates(make_df_from_texts(spark, texts)), "component_id", "kept"
    )
    assert actual == {
        doc_id: (root, root == doc_id) for doc_id, root in expected.items()
    }


@pytest.mark.parametrize("threshold, pairs_per_entry", [(0.6, 0), (1.0, 1000)])
def test_edges_span_components_when_all_elements_are_frequent(
    spark, threshold, pairs_per_entry
):
    rng = random.Random(3)
    sets = [set(rng.sample(range(24), rng.randrange(1, 11))) for _ in range(250)]
    nodes_df = spark.createDataFrame(
        enumerate(map(list, sets)), "node long, elements array<long>"
    )
    edges_df = find_spanning_edges(
        nodes_df.withColumn("copies", F.lit(1)), threshold, pairs_per_entry
    )
    edges = set(map(frozenset, edges_df.collect()))
    assert brute_force_components(
        250, lambda a, b: {a, b} in edges
    ) == brute_force_components(
        250, lambda a, b: jaccard(sets[a], sets[b]) >= threshold
    )
