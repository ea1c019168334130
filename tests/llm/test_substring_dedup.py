import hashlib
import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm.anchors import anchored_runs
from ledgerfold.llm.bwt import bounded_common_prefixes, suffix_array
from ledgerfold.llm.queries import deduplicated_passages
from ledgerfold.llm.substring_dedup import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df_from_texts,
    generate_text,
    read_texts,
    add_typos,
)


def compute_reference_substring_dedup(texts: list, length: int) -> dict:
    """Return the retained bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[n : n + length] for n in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = {}
    for doc_id, (data, doc_windows) in enumerate(zip(encoded, windows)):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = kept_bytes, sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        )
    return results


def compute_reference_word_spans(texts: list, length: int) -> dict:
    """Return each text's merged byte spans of duplicate word n-grams and their total word count."""
    word_matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    words = [tuple(match.group() for match in matches) for matches in word_matches]
    ngrams = [
        [tokens[n : n + length] for n in range(len(tokens) - length + 1)]
        for tokens in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = {}
    for doc_id, (matches, doc_ngrams) in enumerate(zip(word_matches, ngrams)):
        starts = (start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1)
        covered = {index for start in starts for index in range(start, start + length)}
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(matches)), covered.__contains__)
            if is_covered
        ]
        spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
        results[doc_id] = spans, len(covered)
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 256]), min_size=1, max_size=60), st.integers(1, 20)
)
def test_common_prefixes_are_exact_up_to_the_bound(symbols, bound):
    text = np.array(symbols, np.uint16)
    suffix_order = suffix_array(text, bound)
    prefixes = [
        (symbols * (bound + 1))[start : start + bound] for start in suffix_order
    ]
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert bounded_common_prefixes(text[suffix_order - 1], bound).tolist() == [
        0,
        *expected,
        0,
    ]


@pytest.mark.parametrize("length, slack", [(3, 0), (12, 3), (40, 30)])
def test_anchored_runs_cover_each_window_once_with_content_defined_anchors(
    length, slack
):
    data = bytes(random.Random(1).choices(b"ab", k=35_000)) * 2 + b"a" * 200
    anchors, starts = {}, []
    for run_start, window_count, anchor in anchored_runs(data, length, slack):
        for start in range(run_start, run_start + window_count):
            starts.append(start)
            assert anchors.setdefault(data[start : start + length], anchor) == anchor
    assert starts == list(range(len(data) - length + 1))


@pytest.mark.parametrize(
    "length, block_bytes", [(7, 1 << 18), (100, 1 << 18), (100, 150)]
)
def test_substring_dedup_matches_reference(spark, length, block_bytes):
    rng = random.Random(length)
    passage = generate_text(rng, 25)
    base_text = generate_text(rng, 150)
    texts = [
        f"{generate_text(rng, 9)}{passage[n % 9 :]}{generate_text(rng, 9)}"
        for n in range(40)
    ]
    texts += [add_typos(rng, base_text, 4) for _ in range(10)]
    texts += [
        generate_text(rng, 30) + generate_text(rng, 2) * 12 + generate_text(rng, 30)
    ]
    texts += ["z" * (length + 1), "y" * length, *EDGE_CASE_TEXTS]
    result_df = remove_repeats(make_df_from_texts(spark, texts), length, block_bytes)
    assert collect_by_doc_id(
        result_df, "kept_bytes", "size(removed_spans)"
    ) == compute_reference_substring_dedup(texts, length)


@pytest.mark.parametrize("words, block_bytes", [(1, 1 << 18), (20, 400)])
def test_passage_spans_match_reference(spark, words, block_bytes):
    rng = random.Random(words)
    passage = generate_text(rng, 25)
    base_text = generate_text(rng, 150)
    texts = [
        f"{generate_text(rng, 9)} {passage[n % 9 :]} {generate_text(rng, 9)}"
        for n in range(40)
    ]
    texts += [add_typos(rng, base_text, 4) for _ in range(10)]
    texts += [
        passage.replace(" ", "\r\n"),
        "zo " * (words + 1),
        "yo " * words,
        *EDGE_CASE_TEXTS,
    ]
    texts += [" ".join(map(str, [*range(70_000), *range(65_520, 65_560)]))]
    result_df = remove_repeats(
        make_df_from_texts(spark, texts), 10**6, block_bytes, min_words=words
    )
    assert collect_by_doc_id(
        result_df, "passage_spans", "n_passage_words"
    ) == compute_reference_word_spans(texts, words)


def test_duplicate_passages_are_removed_from_text_but_not_kept_bytes(spark):
    texts = ["x a b c y 0123456789!", "z a\tb  c w ?0123456789", "a b", None]
    result_df = remove_repeats(make_df_from_texts(spark, texts), 10, min_words=3)
    assert collect_by_doc_id(result_df, "text", "kept_bytes") == {
        0: ("x  y !", b"x a b c y !"),
        1: ("z  w ?", b"z a\tb  c w ?"),
        2: ("a b", b"a b"),
        3: ("", b""),
    }


def test_substring_dedup_matches_reference_on_sample_corpus(spark, data_dir):
    texts = list(read_texts(data_dir / "sf0.001").values())
    result_df = remove_repeats(make_df_from_texts(spark, texts))
    assert collect_by_doc_id(
        result_df, "kept_bytes", "size(removed_spans)"
    ) == compute_reference_substring_dedup(texts, 400)


def test_drops_partial_utf8_characters_and_respects_document_boundaries(spark):
    texts = ["xabcdefé!", "yabcdefè?", "123", "456", "123456"]
    actual = collect_by_doc_id(
        remove_repeats(make_df_from_texts(spark, texts), 6),
        "text",
        "removed_spans",
        "n_bytes",
    )
    assert actual[0] == ("x!", [(1, 8)], 10)
    assert actual[4] == ("123456", [], 6)


def test_identical_rows_count_as_duplicates_of_each_other(spark):
    rows = [(1, "the same text")] * 2 + [(1, "another one"), (None, "same text, no id")]
    result = remove_repeats(make_documents_df(spark, rows), 8).collect()
    assert sorted(row.text for row in result) == ["", "", ", no id", "another one"]


def test_query_reports_removal_stats_per_document(spark, data_dir):
    texts = read_texts(data_dir / "sf0.001")
    result_df = deduplicated_passages(spark, str(data_dir / "sf0.001"))
    actual = collect_by_doc_id(result_df, *result_df.columns[1:])
    expected_dedup = compute_reference_substring_dedup(texts.values(), 400)
    expected_passages = compute_reference_word_spans(texts.values(), 51)
    for index, (doc_id, text) in enumerate(texts.items()):
        (kept_bytes, span_count), (_, word_count) = (
            expected_dedup[index],
            expected_passages[index],
        )
        byte_count = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc_id][:4] == (
            byte_count,
            byte_count - len(kept_bytes),
            span_count,
            digest,
        )
        assert actual[doc_id][4:6] == (span_count + word_count > 0, word_count)
        assert (actual[doc_id][6] == text) == (span_count + word_count == 0)
