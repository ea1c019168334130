"""Byte-level BPE encoding and decoding using a vocabulary file from the tokenizers library.

Text is pre-tokenized into words. Each word starts as a doubly linked list of bytes, and a priority
queue yields the adjacent pair with the lowest merge rank until no merges remain. Stale queue
entries are skipped. Encoding an n-byte word takes O(n log n) time, even for very long words.
Decoding concatenates vocabulary strings. Neither operation requires a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from ledgerfold.llm.documents import WrappedDocuments
from ledgerfold.runtime import ship_package

#: Vocabulary file loaded from ``$TOKENIZER_DIR`` when no path is given.
DEFAULT_FILE = "byte_bpe_50k.json"

#: Maximum vocabulary file size. The file is broadcast, so larger ones are rejected.
MAX_FILE_BYTES = 64 << 20

#: Maximum entries in each worker's word-to-ids cache, at about 170 bytes per entry.
CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32

#: Cache entries retained after a task. Workers are reused by other stages, which need the memory.
COMMON_WORD_CACHE_SIZE = 100_000

#: Byte-level pre-tokenization regex, templated on letters (L), numbers (N) and whitespace (S).
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")
_MERGED = -1
_TEXTS_PER_BATCH = 500

Ranges = tuple[tuple[int, int], ...]


class Tokenizer:
    """Encodes text as token ids, packed as little-endian uint32, and decodes ids back to text."""

    def __init__(
        self, definition: str, classes: tuple[Ranges, ...] | None = None
    ) -> None:
        spec = json.loads(definition)
        validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        self._byte_ids = [vocabulary[symbol] for symbol in alphabet]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 1)
        ]
        self._merged_ids = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._merged_ids.append(vocabulary[left + right])

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocabulary.items()
            if token not in self._special
        } | {token_id: token.encode() for token, token_id in self._special.items()}
        self._strings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)]
        )

        # ``re`` uses bitmaps for BMP character classes but a slow range list for other planes.
        classes = classes or character_classes()
        self._basic_words = word_pattern(classes, 0xFFFF)
        self._any_words = word_pattern(classes, 0x10FFFF)
        self._known = _WordCache(self)

    def encode(self, text: str) -> bytes:
        packed: list[bytes] = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                packed.append(_pack([self._special[part]]))
            else:
                pattern = self._any_words if _ASTRAL.search(part) else self._basic_words
                packed += map(self._known.__getitem__, pattern.findall(part))
        return b"".join(packed)

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        tokens = self._strings.take(ids[(ids >= 0) & (ids < len(self._strings))])
        # Arrow stores values contiguously, so the data buffer is already concatenated.
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    def forget_rare_words(self) -> None:
        """Rebuild the cache from its earliest entries (the common words) to free memory."""
        common_entries = list(islice(self._known.items(), COMMON_WORD_CACHE_SIZE))
        self._known.clear()
        self._known.update(common_entries)

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a word and return its token ids. Rank ties merge leftmost first."""
        ranks, merged_ids = self._ranks, self._merged_ids
        symbols = [self._byte_ids[byte] for byte in word]
        end = len(symbols)
        prev_links = list(range(-1, end))
        next_links = list(range(1, end + 1))
        queue = [
            (rank, left)
            for left in range(end - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            symbol, right = symbols[left], next_links[left]
            if (
                symbol == _MERGED
                or right == end
                or ranks[symbol].get(symbols[right]) != rank
            ):
                continue
            symbol = symbols[left] = merged_ids[rank]
            symbols[right] = _MERGED
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (
                prev_pos >= 0
                and (rank := ranks[symbols[prev_pos]].get(symbol)) is not None
            ):
                heappush(queue, (rank, prev_pos))
            if (
                next_pos < end
                and (rank := ranks[symbol].get(symbols[next_pos])) is not None
            ):
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _MERGED]


class _WordCache(dict):
    """Caches packed ids by word. Evicts the newest half when full, as common words appear early."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._merge = tokenizer.merge

    def __missing__(self, word: str) -> bytes:
        packed = _pack(self._merge(word.encode()))
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= CACHED_WORDS:
                for _ in range(CACHED_WORDS // 2):
                    self.popitem()
            self[word] = packed
        return packed


def encode(
    docs: DataFrame,
    path: str | None = None,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, plus ``decoded`` if ``round_trip`` is set.

    ``token_ids`` is an integer array or, if ``packed``, a binary of little-endian uint32 values
    that training loaders can memory-map. Special tokens in the text are recognized, but none are
    inserted. Null or empty text produces no tokens, and duplicate rows are preserved.
    """
    broadcast_vocab = _broadcast_vocabulary(docs.sparkSession, path)
    id_type = "binary" if packed else "array<int>"

    @F.arrow_udf(f"token_ids {id_type}, n_tokens bigint, decoded string")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _get_worker_tokenizer(*broadcast_vocab.value)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BATCH):
                texts = batch.slice(start, _TEXTS_PER_BATCH).dictionary_encode()
                ids = [tokenizer.encode(text) for text in texts.dictionary.to_pylist()]
                decoded = [
                    tokenizer.decode(_unpack(row)) if round_trip else None
                    for row in ids
                ]
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(ids, pa.binary()) if packed else _to_list_array(ids),
                        pa.array([len(row) // 4 for row in ids], pa.int64()),
                        pa.array(decoded, pa.string()),
                    ],
                    ["token_ids", "n_tokens", "decoded"],
                ).take(texts.indices)
        tokenizer.forget_rare_words()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    wrapped_docs = WrappedDocuments(docs)
    encoded = wrapped_docs.rows.withColumn("encoded", bpe_encode("text"))
    output_columns = ["token_ids", "n_tokens", *(["decoded"] if round_trip else [])]
    return wrapped_docs.restore(
        encoded, {name: F.col("encoded")[name] for name in output_columns}
    )


def decode(df: DataFrame, path: str | None = None) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column, skipping null ids."""
    broadcast_vocab = _broadcast_vocabulary(df.sparkSession, path)

    @F.arrow_udf("string")
    def bpe_decode(batch: pa.Array) -> pa.Array:
        tokenizer = _get_worker_tokenizer(*broadcast_vocab.value)
        return pa.array(
            [tokenizer.decode(_unpack_row_ids(row)) for row in batch], pa.string()
        )

    return df.withColumn("decoded", bpe_decode("token_ids"))


@lru_cache(maxsize=1)
def character_classes() -> tuple[Ranges, ...]:
    """Return the tokenizers library's code point ranges for letters, numbers and whitespace.

    Python uses a different Unicode version and would split newer scripts differently.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    runs_by_class = (
        pre_tokenizers.Split(Regex(f"[^{name}]+"), "removed").pre_tokenize_str(
            all_chars
        )
        for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    return tuple(
        tuple((ord(run[0]), ord(run[-1])) for run, _ in runs) for runs in runs_by_class
    )


def _broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    definition = file.read_text(encoding="utf-8")
    validate_tokenizer_spec(json.loads(definition))
    ship_package(spark)
    return spark.sparkContext.broadcast((definition, character_classes()))


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str, classes: tuple[Ranges, ...]) -> Tokenizer:
    """Return one tokenizer per Python worker so its word cache is reused across tasks."""
    return Tokenizer(definition, classes)


def validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise a code point from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_code_points))
        for byte in range(0x100)
    ]


def word_pattern(classes: tuple[Ranges, ...], max_code_point: int) -> re.Pattern[str]:
    letters, numbers, spaces = (
        "".join(
            f"\\U{first:08x}-\\U{last:08x}"
            for first, last in ranges
            if first <= max_code_point
        )
        for ranges in classes
    )
    return re.compile(_WORD_PATTERN_TEMPLATE.format(L=letters, N=numbers, S=spaces))


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "<i4")


def _unpack_row_ids(row: pa.Scalar) -> np.ndarray:
    if row.is_valid and isinstance(row, pa.ListScalar):
        return row.values.drop_null().to_numpy()
    return _unpack(row.as_py() or b"")


def _to_list_array(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, _unpack(b"".join(rows)))
