"""Token alignment between a byte-level BPE vocabulary (A) and a SentencePiece model (B).

A token mapping between two vocabularies is the starting point for cross-tokenizer distillation and
for transferring embeddings to a new vocabulary. Texts are aligned within their partitions by
:mod:`ledgerfold.llm.token_groups`. Only counts per id pair and a few numbers per document are
shuffled.

No token in either vocabulary extends from the end of a word into the following space. Each distinct
word in a batch is therefore encoded and aligned once, and the results are combined for each text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerfold.llm import bpe, token_groups
from ledgerfold.llm.documents import WrappedDocuments
from ledgerfold.llm.ranked_bpe import RankedBpe
from ledgerfold.llm.shuffles import materialize
from ledgerfold.llm.token_groups import ID_BITS, GroupedTokens
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import ship_package

#: The default SentencePiece model file, loaded from ``$TOKENIZER_DIR`` when no path is given.
DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

#: Pair counts are broadcast if there are at most this many id pairs (about 100 MB).
BROADCAST_PAIRS = 2_000_000

_BYTES_PER_BATCH = 5 << 20
_WORDS_PER_BATCH = 500
#: Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PIECE_SPACE = "▁"
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_OUTPUT_COLUMN_TYPES = {
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "groups": "string",
    "pairs": "array<bigint>",
    "pair_links": "array<bigint>",
}


def align_tokens(
    docs: DataFrame, bpe_path: str | None = None, sentencepiece_path: str | None = None
) -> DataFrame:
    """Align the two tokenizations of each text, prefixed with a space, without a shuffle.

    A group ends at every shared token boundary and links each of its A tokens to each of its B
    tokens. Adds the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, serialized
    as ``a1,a2|b1;a3|b2,b3`` (see :func:`parse_groups`); ``pairs``, the distinct linked id pairs,
    each packed as ``id_a * 2 ** 32 + id_b``; and ``pair_links``, the link count of each pair.

    Special token strings are treated as plain text. A text that is null, empty or does not
    round-trip through tokenization (e.g. one containing U+2581) gets zero counts and no groups or
    pairs. Duplicate rows are aligned independently.
    """
    model_files = _read_model_file(bpe_path, bpe.DEFAULT_FILE), _read_model_file(
        sentencepiece_path, DEFAULT_PIECE_FILE
    )
    ship_package(docs.sparkSession)
    broadcast_sources = docs.sparkSession.sparkContext.broadcast(
        (*model_files, bpe.character_classes())
    )

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _OUTPUT_COLUMN_TYPES.items())
    )
    def token_alignment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabularies = _get_worker_vocabularies(*broadcast_sources.value)
        for batch in batches:
            for texts in _batch_texts(batch):
                yield _align_texts(texts, vocabularies)

    wrapped_docs = WrappedDocuments(docs)
    aligned_df = wrapped_docs.rows.withColumn(
        "aligned", token_alignment(F.col("text").cast("binary"))
    )
    return wrapped_docs.restore(
        aligned_df, {name: F.col("aligned")[name] for name in _OUTPUT_COLUMN_TYPES}
    )


def parse_groups(groups: Column) -> Column:
    """Parse serialized ``groups`` into an array of structs with the id lists ``a`` and ``b``."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.split_part(group, F.lit("|"), F.lit(side)), ",").cast(
            "array<int>"
        )

    return F.transform(
        F.array_remove(F.split(groups, ";"), ""),
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, 2).alias("b")
        ),
    )


def pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each ``pair`` of ``id_a`` and ``id_b`` is linked.

    ``is_best`` flags the highest count for each A id, including ties. Each window partition has at
    most one row per B id, regardless of corpus size.
    """
    max_count = F.max("documents").over(Window.partitionBy("id_a"))
    return (
        aligned_df.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
        .withColumn("id_a", F.shiftright("pair", ID_BITS).cast("int"))
        .withColumn("id_b", (F.col("pair") % (1 << ID_BITS)).cast("int"))
        .withColumn("is_best", F.col("documents") == max_count)
    )


def with_support(aligned_df: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``pair_links`` with corpus-wide support metrics for each row's links.

    ``n_best`` counts the links whose pair is flagged ``is_best`` by :func:`pair_counts`, and
    ``count_sum`` sums the pairs' document counts over all links. Both are 0 for rows without links.
    Duplicate rows count as separate documents. ``aligned_df`` is materialized once, so drop
    unneeded columns first.
    """
    replaced_cols = ("pairs", "pair_links", "n_best", "count_sum")
    passthrough_cols = [
        name for name in aligned_df.columns if name.lower() not in replaced_cols
    ]
    aliases = {name: f"own_{idx}" for idx, name in enumerate(passthrough_cols)}
    df = aligned_df.toDF(*(aliases.get(name, name) for name in aligned_df.columns))
    df = materialize(
        df.withColumn("row_no", F.monotonically_increasing_id()), "alignments"
    )
    counts_df = materialize(
        pair_counts(df).select("pair", "documents", "is_best"), "pair-counts"
    )

    links_df = df.selectExpr(
        "row_no", "pair_links", "posexplode(pairs) AS (place, pair)"
    )
    links_df = links_df.selectExpr("row_no", "pair", "pair_links[place] AS links")
    if counts_df.count() <= BROADCAST_PAIRS:
        joined_df = links_df.join(F.broadcast(counts_df), "pair")
    else:
        joined_df = salted_join(links_df, counts_df, ["pair"], ["row_no"])
    support_df = joined_df.groupBy("row_no").agg(
        F.expr("sum(if(is_best, links, 0)) AS best"),
        F.expr("sum(links * documents) AS total"),
    )
    return (
        df.join(support_df, "row_no", "left")
        .selectExpr(*aliases.values(), "nvl(best, 0)", "nvl(total, 0)")
        .toDF(*passthrough_cols, "n_best", "count_sum")
    )


class _Vocabularies:
    """Both tokenizers and the byte length of each token."""

    def __init__(
        self, bpe_definition: bytes, model_proto: bytes, classes: tuple[bpe.Ranges, ...]
    ) -> None:
        self._a = RankedBpe(bpe_definition.decode(), classes)
        self.lengths_a = self._a.lengths
        self._b = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            self._piece_bytes(piece_id) for piece_id in range(self._b.vocab_size())
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError("only models whose pieces stay within words are supported")
        self._pieces = pa.array(pieces)
        self.lengths_b = np.array(list(map(len, pieces)))

    def encode(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Encode space-prefixed words with both tokenizers.

        A word that does not round-trip through B gets empty id lists on both sides. A has a token
        for every byte, so it always round-trips.
        """
        prefixed_words = words.to_numpy(zero_copy_only=False)
        ids_a = pa.array(map(self._a.encode, prefixed_words), pa.large_list(pa.int64()))
        ids_b = pa.array(
            self._b.encode([word[1:] for word in prefixed_words], num_threads=1),
            ids_a.type,
        )
        pieces = pa.LargeListArray.from_arrays(
            ids_b.offsets, self._pieces.take(ids_b.values)
        )
        is_lossless = pc.equal(pc.binary_join(pieces, b""), words.cast(pa.binary()))
        return tuple(
            pc.if_else(is_lossless, ids, pa.scalar([], ids_a.type))
            for ids in (ids_a, ids_b)
        )

    def _piece_bytes(self, number: int) -> bytes:
        piece = self._b.id_to_piece(number)
        if self._b.is_byte(number):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_PIECE_SPACE, " ").encode()


class _AlignedWords:
    """Precomputed groups and links for distinct words, used to build per-text alignments."""

    def __init__(self, words: pa.Array, vocabularies: _Vocabularies) -> None:
        encoded = vocabularies.encode(words)
        ids_a, ids_b = (ids.flatten().to_numpy() for ids in encoded)
        offsets_a, offsets_b = (ids.offsets.to_numpy() for ids in encoded)
        lengths_a = vocabularies.lengths_a[ids_a]
        lengths_b = vocabularies.lengths_b[ids_b]
        boundaries = [np.zeros((2, 1), np.int64)]
        for start, stop in pairwise(
            [*range(0, len(words), _WORDS_PER_BATCH), len(words)]
        ):
            batch_boundaries = token_groups.find_common_boundaries(
                lengths_a[offsets_a[start] : offsets_a[stop]].tolist(),
                lengths_b[offsets_b[start] : offsets_b[stop]].tolist(),
            )
            boundaries.append(boundaries[-1][:, -1:] + batch_boundaries[:, 1:])
        boundaries_a, boundaries_b = np.hstack(boundaries)
        a = GroupedTokens(ids_a, boundaries_a)
        b = GroupedTokens(ids_b, boundaries_b)
        group_offsets = np.searchsorted(boundaries_a, offsets_a)
        groups_by_word = pa.LargeListArray.from_arrays(
            group_offsets, token_groups.format_groups(a, b)
        )
        self._written = pc.binary_join(groups_by_word, ";").to_numpy(
            zero_copy_only=False
        )
        self._counts = np.diff([offsets_a, offsets_b, group_offsets])
        groups, self._pairs, self._links = token_groups.links(a, b)
        self._first_links = np.searchsorted(groups, group_offsets)

    def text_of(self, word_ids: np.ndarray) -> tuple:
        """Return the output column values for the text made up of ``word_ids``."""
        unique_ids, word_counts = np.unique(word_ids, return_counts=True)
        counts = self._counts[:, unique_ids]
        if not counts.all():
            return 0, 0, 0, 0, "", [], []
        word_idx, link_idx = token_groups.expand_slices(self._first_links, unique_ids)
        pairs, pair_idx = np.unique(self._pairs[link_idx], return_inverse=True)
        link_counts = np.zeros_like(pairs)
        np.add.at(link_counts, pair_idx, self._links[link_idx] * word_counts[word_idx])
        return (
            *(counts @ word_counts),
            link_counts.sum(),
            ";".join(self._written[word_ids].tolist()),
            pairs,
            link_counts,
        )


def _align_texts(texts: pa.Array, vocabularies: _Vocabularies) -> pa.Array:
    all_words, text_offsets = _split_words(texts)
    encoded = all_words.dictionary_encode()
    aligned_words = _AlignedWords(encoded.dictionary, vocabularies)
    word_ids = encoded.indices.to_numpy()
    rows = [
        aligned_words.text_of(word_ids[start:stop])
        for start, stop in pairwise(text_offsets)
    ]
    field_types = [
        *[pa.int64()] * len(_COUNT_COLUMNS),
        pa.string(),
        *[pa.list_(pa.int64())] * 2,
    ]
    return pa.array(rows, pa.struct(zip(_OUTPUT_COLUMN_TYPES, field_types)))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and return all words and each text's offset into them.

    A word starts at every single space that is not followed by whitespace.
    """
    prefixed_texts = [b" " + text.as_py() for text in texts]
    data = b"".join(prefixed_texts)
    text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = values == ord(" ")
    spaces = 1 + np.flatnonzero(is_space[1:-1] & ~is_space[:-2])
    is_boundary[spaces[~np.isin(values[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = (
        is_boundary[text_offsets]
    ) = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _batch_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Group texts into batches of about ``_BYTES_PER_BATCH`` bytes without splitting a text."""
    batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_PER_BATCH
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))


def _read_model_file(path: str | None, default_name: str) -> bytes:
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if file.stat().st_size > bpe.MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_bytes()


@lru_cache(maxsize=1)
def _get_worker_vocabularies(*sources) -> _Vocabularies:
    """Load the vocabularies once per Python worker, so the word cache is reused across tasks."""
    return _Vocabularies(*sources)
