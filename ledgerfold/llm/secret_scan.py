"""Detect credentials in text using well-known patterns and Shannon entropy.

Every long run of characters that can appear in a key is a candidate. Its entropy is computed over
a sliding window, updating the character counts incrementally. The entropy threshold depends on the
alphabet, so each alphabet's runs within a candidate are checked separately. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ledgerfold.llm.documents import text_or_empty
from ledgerfold.runtime import ship_package

Span = tuple[str, int, int]

SPANS_TYPE = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
        ]
    )
)

#: Secret kinds detected by regex. The allow-list does not apply to them.
PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its window size and entropy threshold, in bits per character."""

    name: str
    alphabet: re.Pattern[str]
    window: int
    min_entropy: float


#: Ordered from narrowest to widest alphabet. Most random windows of each reach its threshold.
#: Lowercase and uppercase are separate classes because their runs can overlap on digits.
CHARACTER_CLASSES = (
    CharacterClass("hex", re.compile("[0-9a-f]+"), 20, 3.0),
    CharacterClass("hex", re.compile("[0-9A-F]+"), 20, 3.0),
    CharacterClass("base36", re.compile("[0-9a-z]+"), 20, 3.5),
    CharacterClass("base36", re.compile("[0-9A-Z]+"), 20, 3.5),
    CharacterClass("base64", re.compile("[A-Za-z0-9+/_-]+"), 20, 3.7),
)

#: Known false positives of the entropy check. A pattern must match a whole candidate or run.
ALLOW_LIST = (
    r"[0-9_/+-]+",  # numbers and dates
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"(([A-Z]?[a-z]+|[A-Z]+)?[0-9]{0,4}([_/+-]|$))+",  # words, names, slugs and paths
    r"[a-z]*([A-Z][a-z]{2,})+[0-9]{0,4}",  # camel case
    r"sha(1|256|384|512)-.*",  # integrity hashes
    r"(?i:.*(example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*)",  # placeholders
)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of a string."""
    n_log_n = [count * log2(count) if count else 0.0 for count in range(window + 1)]
    counts = dict.fromkeys(candidate, 0)
    total = 0.0
    for end, char_in in enumerate(candidate):
        if end >= window:
            char_out = candidate[end - window]
            counts[char_out] -= 1
            total -= n_log_n[counts[char_out] + 1] - n_log_n[counts[char_out]]
        counts[char_in] += 1
        total += n_log_n[counts[char_in]] - n_log_n[counts[char_in] - 1]
        if end >= window - 1:
            yield log2(window) - total / window


class SecretScanner:
    """Find secret spans in a text. Offsets are in code points, zero-based and end-exclusive."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        allow_list: Sequence[str] = ALLOW_LIST,
    ) -> None:
        self._classes = classes
        self._allowed = [re.compile(pattern) for pattern in allow_list]

    def spans(self, text: str) -> list[Span]:
        """Return all spans sorted by start. On ties, ``PATTERN_KINDS`` come first, in that order."""
        findings = [
            ("assign", *match.span())
            for match in _ASSIGNMENT.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        ]
        # Access keys and hex strings also match the candidate pattern, so only search candidates.
        for candidate in _CANDIDATE.finditer(text):
            for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
                findings += [
                    (kind, *hit.span())
                    for hit in pattern.finditer(text, *candidate.span())
                ]
            if not self._is_allowed(candidate[0]):
                findings += self._random_stretches(candidate[0], candidate.start())
        return sorted(findings, key=lambda span: span[1])

    def _random_stretches(self, candidate: str, offset: int) -> list[Span]:
        """Merge high-entropy windows into spans, each labelled with its narrowest character class."""
        intervals: list[list[int]] = []
        for start, end in sorted(self._random_windows(candidate)):
            if intervals and start <= intervals[-1][1]:
                intervals[-1][1] = max(intervals[-1][1], end)
            else:
                intervals.append([start, end])
        return [
            (self._kind(candidate[start:end]), offset + start, offset + end)
            for start, end in intervals
        ]

    def _random_windows(self, candidate: str) -> Iterator[tuple[int, int]]:
        """Yield the windows in each character class's runs that meet its entropy threshold."""
        for char_class in self._classes:
            for run in char_class.alphabet.finditer(candidate):
                if len(run[0]) < char_class.window or self._is_allowed(run[0]):
                    continue
                for start, entropy in enumerate(
                    window_entropies(run[0], char_class.window), run.start()
                ):
                    if entropy >= char_class.min_entropy:
                        yield start, start + char_class.window

    def _kind(self, text: str) -> str:
        matching = (
            char_class
            for char_class in self._classes
            if char_class.alphabet.fullmatch(text)
        )
        return f"entropy_{next(matching, self._classes[-1]).name}"

    def _is_allowed(self, text: str) -> bool:
        return any(pattern.fullmatch(text) for pattern in self._allowed)


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add ``secrets``, an array of the ``(kind, start, end)`` spans from :class:`SecretScanner`.

    Spans of different kinds may overlap. An ``assign`` span covers the name and the value. Null
    or empty texts have no spans, and duplicate rows are scanned independently.
    """
    ship_package(docs.sparkSession)
    scanner = scanner or SecretScanner()
    arrow_type = to_arrow_type(SPANS_TYPE)

    @F.arrow_udf(SPANS_TYPE)
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.spans(text.as_py()) for text in texts], arrow_type)

    return docs.withColumn("secrets", secret_spans(text_or_empty()))
