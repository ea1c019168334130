import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgerfold.llm import golay
from ledgerfold.llm.queries import simhash_components
from ledgerfold.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicates,
    simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df_from_texts,
    generate_text,
    read_texts,
    brute_force_components,
    add_typos,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def test_golay_word_and_neighbours_decode_to_one_or_six_codewords():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    codeword_indices = golay.codeword_index(
        words[:, None] ^ np.array([0, *(1 << n for n in range(23))])
    )
    assert {len(set(indices)) for indices in codeword_indices.tolist()} == {1, 6}


def test_simhash_counts_all_shingles_of_long_text():
    text = "spam " * 70_000 + "eggs " * 69_999
    assert simhash(text.encode()) == compute_reference_simhash(
        "spam " * 10 + "eggs " * 9
    )


@pytest.mark.parametrize("max_distance, crowded_key", [(2, 64), (2, 2), (1, 8)])
def test_finds_each_near_duplicate_pair_once(spark, max_distance, crowded_key):
    rng = random.Random(2)
    noisy_bits = [0, 1, 21, 22, 30, 42, 43, 50, 62, 63]
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = {
        to_signed_int64(
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(4)))
        )
        for bits in (noisy_bits, range(64))
        for _ in range(600)
    }
    nodes_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "node long"
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        sorted(find_near_duplicate_pairs(nodes_df, max_distance, crowded_key).collect())
        == expected
    )


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    bases = [generate_text(rng, 400) for _ in range(3)]
    texts = [
        add_typos(rng, rng.choice(bases), rng.randrange(4)) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    fingerprints = [compute_reference_simhash(text) for text in texts]
    expected = brute_force_components(
        len(texts), lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    actual = collect_by_doc_id(
        near_duplicates(make_df_from_texts(spark, texts)),
        "fingerprint",
        "component_id",
        "kept",
    )
    assert actual == {
        n: (fingerprints[n], root, root == n) for n, root in expected.items()
    }


def test_keeps_one_duplicate_row_and_null_ids_sort_last(spark):
    rows = [(4, "Same words", "a"), (4, "Same words", "a"), (None, "same  WORDS", "b")]
    actual = drop_near_duplicates(
        make_documents_df(spark, [*rows, (None, "other", None)])
    ).collect()
    assert sorted(actual, key=str) == [rows[0], (None, "other", None)]


def test_query_returns_hex_fingerprints_and_components(spark, data_dir):
    doc_ids, texts = zip(*sorted(read_texts(data_dir / "sf0.001").items()))
    fingerprints = [simhash(text.encode()) for text in texts]
    roots = brute_force_components(
        len(doc_ids), lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    result_df = simhash_components(spark, str(data_dir / "sf0.001"))
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == {
        doc_id: (f"{fingerprints[n] % 2**64:016x}", doc_ids[roots[n]])
        for n, doc_id in enumerate(doc_ids)
    }
