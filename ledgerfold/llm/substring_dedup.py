"""Exact substring deduplication across a corpus using a sharded suffix array.

A corpus does not fit in a single suffix array, so its sliding windows are sharded by content:

1. Texts are split into pieces such that equal windows share an anchor
   (:mod:`ledgerfold.llm.anchors`). Only the pieces' positions and digests are shuffled.
2. Identical pieces are deduplicated. If a piece has several copies, all its windows are repeats.
3. The distinct pieces of each anchor are fetched and packed into blocks. Each block's suffix array
   and Burrows-Wheeler transform identify the repeated windows (:mod:`ledgerfold.llm.bwt`).
4. An anchor with too many distinct pieces for one block is recursively resharded using longer
   anchors. The final anchors span the whole window, so the recursion terminates without missing
   any repeats.

A search operates on either bytes or whole words as symbols (:mod:`ledgerfold.llm.word_symbols`).
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from ledgerfold.llm.anchors import anchored_runs
from ledgerfold.llm.bwt import find_repeated_windows
from ledgerfold.llm.documents import DOC_KEY, WrappedDocuments
from ledgerfold.llm.shuffles import materialize
from ledgerfold.llm.word_symbols import SYMBOL_BYTES, find_word_boundaries, word_symbols
from ledgerfold.operators.bloom import bloom_semi_join
from ledgerfold.operators.skew import salted_join
from ledgerfold.runtime import ship_package, get_shuffle_partitions

#: A block is flushed at this size. A single anchor contributes at most twice this many bytes.
BLOCK_BYTES = 256 << 10

_PIECE_KEY = ["piece_high", "piece_low"]
_PIECE_DDL = "piece_high long, piece_low long"
_SPANS_DDL = "array<struct<start int, end int>>"
_REMOVAL_RESULT_DDL = (
    f"spans {_SPANS_DDL}, kept binary, passages {_SPANS_DDL}, words long, text string"
)
_ROWS_PER_BATCH = 10_000
_unpack_int64_pair = struct.Struct("<qq").unpack

Rows = Iterable[tuple]
Spans = list[tuple[int, int]]


class _SymbolWindow(NamedTuple):
    """A window of ``length`` symbols, each ``symbol_bytes`` wide. ``spell`` encodes text as symbols."""

    length: int
    symbol_bytes: int = 1
    spell: Callable[[bytes], bytes] = bytes


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    block_bytes: int = BLOCK_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_length`` bytes, keeping every row of ``docs``.

    Texts are treated as UTF-8. All occurrences are removed, including overlapping ones and repeats
    within one text. Matches never cross document boundaries. Adds ``n_bytes`` (original length),
    ``removed_spans`` (merged byte ranges with ``start`` and exclusive ``end``) and ``kept_bytes``.
    ``text`` is replaced by the remaining bytes, dropping any characters split by a removal.

    If ``min_words`` is set, a second pass finds every repeated sequence of that many words,
    regardless of word length or whitespace. These are reported in ``passage_spans``, with their
    word count in ``n_passage_words``. They are removed from ``text`` but not from ``kept_bytes``.

    Null texts become empty. Duplicate rows count as repeats of each other.
    """
    if min_length < 1 or min_words is not None and min_words < 1:
        raise ValueError("min_length and min_words must be at least 1")
    ship_package(docs.sparkSession)
    wrapped_docs = WrappedDocuments(docs)
    data = F.col("text").cast("binary")
    texts = wrapped_docs.texts().select(*DOC_KEY, data.alias("data"))
    spans_df = _find_repeated_spans(
        texts, _SymbolWindow(min_length), block_bytes
    ).withColumn("of_words", F.lit(False))
    if min_words:
        word_spans_df = _find_repeated_spans(
            texts, _SymbolWindow(min_words, SYMBOL_BYTES, word_symbols), block_bytes
        )
        spans_df = spans_df.union(word_spans_df.withColumn("of_words", F.lit(True)))
    spans_by_doc = spans_df.groupBy(*DOC_KEY).agg(
        F.expr("collect_set(cover) FILTER (WHERE NOT of_words) AS spans"),
        F.expr("collect_set(cover) FILTER (WHERE of_words) AS word_spans"),
    )
    result_type = DataType.fromDDL(_REMOVAL_RESULT_DDL)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def remove_spans_udf(
        data: pa.Array, spans: pa.Array, word_spans: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(map(_scalar_to_python, column) for column in (data, spans, word_spans))
        )
        return pa.array(
            [_remove_spans(*row) if row[0] else None for row in rows], arrow_type
        )

    result_df = wrapped_docs.with_findings(materialize(spans_by_doc, "repeated-spans"))
    data_with_repeats = F.when(F.isnotnull("spans"), data)
    result_df = result_df.withColumn(
        "cut", remove_spans_udf(data_with_repeats, "spans", "word_spans")
    )
    passage_columns = {
        "passage_spans": F.coalesce("cut.passages", F.array()),
        "n_passage_words": F.coalesce("cut.words", F.lit(0)),
    }
    return wrapped_docs.restore(
        result_df,
        {
            "text": F.coalesce("cut.text", "text"),
            "n_bytes": F.octet_length("text").cast("bigint"),
            "removed_spans": F.coalesce("cut.spans", F.array()),
            "kept_bytes": F.coalesce("cut.kept", data),
            **(passage_columns if min_words else {}),
        },
    )


def _find_repeated_spans(
    texts: DataFrame, window: _SymbolWindow, block_bytes: int
) -> DataFrame:
    """Return each text's repeated spans as half-open symbol ranges in the ``cover`` column."""
    length = window.length
    slacks = sorted({length * 3 // 4, length // 10, length // 100, 0}, reverse=True)
    starts = _find_repeated_starts(texts, window, slacks, block_bytes)
    return starts.selectExpr(*DOC_KEY, f"array(first, stop + {length - 1}) AS cover")


def _find_repeated_starts(
    texts: DataFrame, window: _SymbolWindow, slacks: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return the start offsets of each text's repeated windows as ``[first, stop)`` ranges."""
    pieces = _map_rows(
        texts,
        partial(_pieces, window=window, slack=slacks[0]),
        f"doc_no long, doc_hash long, start int, windows int, anchor long, {_PIECE_DDL},"
        " periodic boolean",
    )
    pieces = _filter_shared_anchors(materialize(pieces, "pieces"))
    distinct_pieces = pieces.groupBy("anchor", *_PIECE_KEY, "windows", "periodic").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in [*DOC_KEY, "start"]),
    )
    size = (F.col("windows") + window.length - 1) * window.symbol_bytes
    distinct_pieces = materialize(distinct_pieces.withColumn("size", size), "variants")
    # An anchor with one distinct piece needs no search, unless the piece can overlap itself.
    candidate_anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(
            F.expr("count(*) > 1 OR any(periodic) AS contested"),
            F.sum("size").alias("bytes"),
        )
        .where("contested")
    )
    excerpt_ranges = (
        salted_join(distinct_pieces, candidate_anchors, ["anchor"], _PIECE_KEY)
        .withColumn(
            "crowded", (F.col("bytes") > 2 * block_bytes) & F.lit(len(slacks) > 1)
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(
                F.struct("start", "size", "anchor", *_PIECE_KEY, "crowded")
            ).alias("cuts")
        )
    )
    excerpt_ranges = materialize(excerpt_ranges, "wanted-excerpts")
    candidate_texts = bloom_semi_join(
        texts, excerpt_ranges, DOC_KEY, excerpt_ranges.count()
    )
    excerpts = _map_rows(
        candidate_texts.join(excerpt_ranges.hint("merge"), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("data", "cuts"),
        partial(_extract_excerpts, window=window),
        f"anchor long, {_PIECE_DDL}, data binary, crowded boolean",
    )
    excerpts = materialize(excerpts, "excerpts")

    non_skewed_df = excerpts.where("NOT crowded").drop("crowded")
    # This stage is CPU-heavy for its input size, so Spark must not coalesce partitions by size.
    repeats = _map_rows(
        non_skewed_df.repartition(
            get_shuffle_partitions(non_skewed_df), "anchor"
        ).sortWithinPartitions("anchor"),
        partial(_search_blocks, window=window, block_bytes=block_bytes),
        f"{_PIECE_DDL}, first int, stop int",
    ).union(
        distinct_pieces.where("copies > 1").select(*_PIECE_KEY, F.lit(0), "windows")
    )
    skewed_df = (
        excerpts.where("crowded").select(*_PIECE_KEY, "data").toDF(*DOC_KEY, "data")
    )
    if not skewed_df.isEmpty():
        encoded_window = window._replace(spell=bytes)
        repeats = repeats.union(
            _find_repeated_starts(skewed_df, encoded_window, slacks[1:], block_bytes)
        )
    positions = pieces.select(*DOC_KEY, "start", *_PIECE_KEY)
    return salted_join(
        positions, materialize(repeats, "repeats"), _PIECE_KEY, [*DOC_KEY, "start"]
    ).selectExpr(*DOC_KEY, "start + first AS first", "start + stop AS stop")


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    """Keep pieces that may contain a repeat. The Bloom filter can let false positives through.

    Most pieces have a unique anchor and are not periodic, so they cannot contain one.
    """
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(F.expr("count(*) > 1 OR any(periodic) AS is_shared"))
        .where("is_shared")
    )
    shared_anchors = materialize(shared_anchors, "shared-anchors")
    return bloom_semi_join(pieces, shared_anchors, ["anchor"], shared_anchors.count())


def _pieces(texts: Rows, window: _SymbolWindow, slack: int) -> Rows:
    length, width, encode = window
    for doc_no, doc_hash, text in texts:
        data = encode(text)
        for start, n_windows, anchor in anchored_runs(data, length, slack, width):
            piece = data[start * width : (start + n_windows + length - 1) * width]
            # If two windows of the piece are equal, the bytes common to all its windows recur.
            overlap = piece[(n_windows - 1) * width : length * width]
            is_periodic = piece.find(overlap, n_windows * width) >= 0
            high, low = _unpack_int64_pair(xxh3_128_digest(piece))
            yield doc_no, doc_hash, start, n_windows, anchor, high, low, is_periodic


def _extract_excerpts(texts: Rows, window: _SymbolWindow) -> Rows:
    for text, excerpt_ranges in texts:
        data = window.spell(text)
        for start, size, anchor, high, low, is_skewed in map(
            dict.values, excerpt_ranges
        ):
            offset = start * window.symbol_bytes
            yield anchor, high, low, data[offset : offset + size], is_skewed


def _search_blocks(excerpts: Rows, window: _SymbolWindow, block_bytes: int) -> Rows:
    for block in _group_into_blocks(excerpts, block_bytes):
        runs = find_repeated_windows(
            [data for *_, data in block], window.length, window.symbol_bytes
        )
        for excerpt_idx, first, stop in zip(*(column.tolist() for column in runs)):
            _, high, low, _ = block[excerpt_idx]
            yield high, low, first, stop


def _group_into_blocks(excerpts: Rows, block_bytes: int) -> Iterator[list[tuple]]:
    """Pack excerpts into blocks without splitting an anchor. Input must be sorted by anchor."""
    block, size = [], 0
    for _, anchor_group in groupby(excerpts, itemgetter(0)):
        for excerpt in anchor_group:
            block.append(excerpt)
            size += len(excerpt[-1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _remove_spans(data: bytes, byte_spans: Spans, word_spans: Spans) -> tuple:
    merged_spans = _merge_spans(byte_spans)
    merged_word_spans = _merge_spans(word_spans)
    word_bounds = find_word_boundaries(data) if merged_word_spans else None
    passages = [
        (int(word_bounds[start, 0]), int(word_bounds[end - 1, 1]))
        for start, end in merged_word_spans
    ]
    remaining_parts = _slices_outside_spans(data, _merge_spans(merged_spans + passages))
    return (
        merged_spans,
        b"".join(_slices_outside_spans(data, merged_spans)),
        passages,
        sum(end - start for start, end in merged_word_spans),
        "".join(part.decode(errors="ignore") for part in remaining_parts),
    )


def _merge_spans(spans: Spans) -> Spans:
    merged: Spans = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _slices_outside_spans(data: bytes, spans: Spans) -> list[bytes]:
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]


def _map_rows(df: DataFrame, func: Callable[[Rows], Rows], ddl: str) -> DataFrame:
    """Stream each partition's rows through ``func``, using Arrow batches for input and output."""
    schema = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(max_chunksize=256)
            for row in zip(*(column.to_pylist() for column in sub_batch.columns))
        )
        results = iter(func(rows))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(process_partition, schema)


def _scalar_to_python(scalar: pa.Scalar) -> object:
    return scalar.as_py()
