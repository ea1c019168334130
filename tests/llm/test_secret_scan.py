"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

import pyarrow.parquet as pq
import pytest

from ledgerfold.llm.queries import secret_spans
from ledgerfold.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretScanner,
    window_entropies,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    read_texts,
    make_documents_table,
)

SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def find_secrets_by_regex(text: str) -> list[tuple[str, int, int]]:
    matches = [
        ("assign", m)
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_incremental_entropy_matches_brute_force():
    candidate = "".join(random.Random(1).choices("aab01Z", k=300))
    window_counts = [Counter(candidate[n : n + 20]).values() for n in range(281)]
    expected = [-sum(n / 20 * log2(n / 20) for n in counts) for counts in window_counts]
    assert list(window_entropies(candidate, 20)) == pytest.approx(expected)


def test_entropy_spans_are_union_of_high_entropy_windows():
    rng = random.Random(6)
    scanner = SecretScanner(allow_list=())
    alphabets = [
        "0123456789abcdef",
        "ABCDEF0123456789",
        string.ascii_letters,
        "ab",
        " _.",
    ]
    for _ in range(200):
        runs = (
            rng.choices(rng.choice(alphabets), k=rng.randrange(1, 40)) for _ in range(6)
        )
        text = "".join(map("".join, runs))
        mask = bytearray(len(text))
        for start in range(len(text) - 19):
            window = text[start : start + 20]
            entropy = -sum(n / 20 * log2(n / 20) for n in Counter(window).values())
            matching_classes = (
                char_class
                for char_class in CHARACTER_CLASSES
                if char_class.alphabet.fullmatch(window)
            )
            if any(
                entropy >= char_class.min_entropy for char_class in matching_classes
            ):
                mask[start : start + 20] = b"x" * 20
        actual = [
            span[1:] for span in scanner.spans(text) if span[0].startswith("entropy")
        ]
        assert actual == [run.span() for run in re.finditer(b"x+", mask)]


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + "012345+/",
    ],
)
def test_detects_most_random_keys_by_entropy_alone(alphabet):
    rng, scanner = random.Random(2), SecretScanner()
    texts = [f"😀 use {''.join(rng.choices(alphabet, k=40))} here" for _ in range(300)]
    spans_per_text = [scanner.spans(text) for text in texts]
    assert sum(map(bool, spans_per_text)) >= 285
    assert all(
        6 <= start < end <= 46 for spans in spans_per_text for _, start, end in spans
    )


@pytest.mark.parametrize("prefix", ["KEY_", "key-", "keys/", "code"])
def test_key_prefix_does_not_shrink_detected_spans(prefix):
    rng, scanner = random.Random(5), SecretScanner()
    for _ in range(300):
        key = "".join(rng.choices("0123456789ABCDEF", k=32))  # Fake test key.
        prefixed_spans = scanner.spans(prefix + key)
        for _, start, end in scanner.spans(" " * len(prefix) + key):
            assert any(
                outer_start <= start and end <= outer_end
                for _, outer_start, outer_end in prefixed_spans
            )
        assert all(a[2] < b[1] for a, b in zip(prefixed_spans, prefixed_spans[1:]))


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d47-4a65-b0e3-7c5d1a9f8e26",
        "docs/quick-brown-fox/jumps_over_2024",
        "quickBrownFoxJumpsOverLazyDog",
        "sha256-q7Zp3Kx9Lm2Vb8Nc4Rt6Yw1Hd5Jf0Gs",
        "wJ4lrXUtnFEM7K2MDENGbPxRfiCYEXAMPLEKEY",
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert SecretScanner(allow_list=()).spans(harmless)
    assert not SecretScanner().spans(
        f"{generate_text(random.Random(3), 500)} {harmless}"
    )


def test_allow_list_does_not_suppress_pattern_findings():
    assert SecretScanner(allow_list=[".*"]).spans("AKIA" + "Q" * 16) == [
        ("access", 0, 20)
    ]


def test_pattern_findings_match_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(4)
    parts = [
        "Password",
        "ſecret",
        "toKen",
        "API_KEY",
        "apikey",
        "'",
        " = ",
        ":",
        "é",
        "\t",
        "x1.y",
    ]
    parts += ["AKIA", "QWERTY12", "0123abcd", "0123abcd", "token=", "abcde"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *read_texts(data_dir / "sf0.001").values()]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    actual = collect_by_doc_id(secret_spans(spark, str(tmp_path)), *columns)
    for doc_id, text in enumerate(texts):
        *counts, digest, spans = actual[doc_id]
        expected_spans = find_secrets_by_regex(text or "")
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        assert counts == [
            sum(s[0] == kind for s in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
