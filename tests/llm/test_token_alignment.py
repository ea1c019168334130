import hashlib
import os
import random
import re
from collections import Counter
from functools import cache
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerfold.llm import bpe, token_alignment
from ledgerfold.llm.queries import token_alignments
from ledgerfold.llm.ranked_bpe import RankedBpe
from ledgerfold.llm.token_alignment import (
    align_tokens,
    pair_counts,
    parse_groups,
    with_support,
)
from ledgerfold.llm.token_groups import find_common_boundaries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df_from_texts,
    read_texts,
    make_documents_table,
)

EDGE_CASE_ALIGNMENT_TEXTS = [
    *(" ", "  ", "a ", "a  ", " a", "a \n b", "a\n  b\t \t c ", "a  b 　 \x85 c"),
    *("<|endoftext|> <s></s><unk> <0x41>", "low▁line", "▁", "it 's he'll 'd"),
    *("x" + "=" * 2000, "b" + "a" * 2001, " " * 300 + "end", "� ﻿ ﬁ① 1234567"),
]


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )


def plain_groups(text: str | None) -> list[tuple[list, list]]:
    """Align both tokenizers' full-text output by advancing the one with the lower byte offset."""
    byte_tokenizer, sp_tokenizer = libraries()

    def piece_to_bytes(piece: str) -> bytes:
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes([int(byte_match[1], 16)])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    sp_tokens = [
        (token_id, piece_to_bytes(sp_tokenizer.id_to_piece(token_id)))
        for token_id in sp_tokenizer.encode(text or "")
    ]
    if not text or b"".join(data for _, data in sp_tokens) != f" {text}".encode():
        return []
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    token_stacks = [list(zip(encoded.ids, encoded.tokens))[::-1], sp_tokens[::-1]]
    offsets = [0, 0]
    groups = []
    while any(token_stacks):
        if offsets[0] == offsets[1]:
            groups.append(([], []))
        side = int(offsets[1] < offsets[0])
        token_id, token = token_stacks[side].pop()
        groups[-1][side].append(token_id)
        offsets[side] += len(token)
    return groups


def compute_reference_rows(texts: list) -> dict[int, tuple]:
    groups_by_doc = [plain_groups(text) for text in texts]
    pairs_by_doc = [
        Counter(pair for a, b in groups for pair in product(a, b))
        for groups in groups_by_doc
    ]
    doc_freq = Counter(pair for doc_pairs in pairs_by_doc for pair in doc_pairs)
    max_doc_freq = Counter()
    rows = {}
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    for doc_id, (groups, doc_pairs) in enumerate(zip(groups_by_doc, pairs_by_doc)):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        rows[doc_id] = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            doc_pairs.total(),
            sum(
                count
                for pair, count in doc_pairs.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in doc_pairs.items()),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )
    return rows


def test_groups_end_at_common_token_boundaries():
    assert [
        list(boundaries) for boundaries in find_common_boundaries([2, 1, 4], [3, 1, 3])
    ] == [[0, 2, 3], [0, 1, 3]]
    assert [list(boundaries) for boundaries in find_common_boundaries([], [])] == [
        [0],
        [0],
    ]


def test_ranked_bpe_matches_tokenizers_library():
    byte_tokenizer = libraries()[0]
    rng = random.Random(2)
    ranked_bpe = RankedBpe(byte_tokenizer.to_str(), bpe.character_classes())
    vocab = byte_tokenizer.decode_batch([[token_id] for token_id in range(50_256)])
    texts = [*vocab, *("".join(rng.choices(vocab, k=3)) for _ in range(5000))]
    texts += [
        f"a{chr(code_point)}'s 1{chr(code_point)} "
        for code_point in range(0xE000, 0x20000, 7)
    ]
    texts += [" " * 20_000 + "<|endoftext|>"]
    expected = byte_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [ranked_bpe.encode(text) for text in texts] == [
        encoded.ids for encoded in expected
    ]


def test_query_matches_reference_alignment(spark, data_dir, tmp_path):
    rng = random.Random(1)
    # Synthetic noise with frequent whitespace to exercise word splitting.
    noise = ["".join(rng.choices("   \n\t\r\xa0ae's1.é日😀", k=60)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_ALIGNMENT_TEXTS,
        *noise,
        *read_texts(data_dir / "sf0.001").values(),
        "one",
    ]
    pq.write_table(
        make_documents_table(enumerate(texts)), tmp_path / "documents.parquet"
    )
    result_df = token_alignments(spark, str(tmp_path))
    assert collect_by_doc_id(
        result_df, *result_df.columns[1:]
    ) == compute_reference_rows(texts)


def test_parse_groups_returns_token_id_lists(spark):
    texts = [None, "▁", "Unbelievably 日本 2024"]
    aligned_df = align_tokens(make_df_from_texts(spark, texts)).withColumn(
        "ids", parse_groups(F.col("groups"))
    )
    assert collect_by_doc_id(aligned_df, "ids") == dict(
        enumerate(map(plain_groups, texts))
    )


def test_support_matches_reference_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    texts = ["the 12 cats", "the 12 cats", "21 cats", None]
    support_df = with_support(
        align_tokens(make_documents_df(spark, [(None, text) for text in texts]))
    )
    actual = Counter(
        map(tuple, support_df.select("text", "n_best", "count_sum").collect())
    )
    assert actual == Counter(
        (texts[n], *row[4:6]) for n, row in compute_reference_rows(texts).items()
    )


def test_tied_pairs_are_all_marked_best(spark):
    def pack_pair(id_a: int, id_b: int) -> int:
        return id_a * 2**32 + id_b

    rows = [
        ([pack_pair(1, 5), pack_pair(1, 6), pack_pair(1, 7)],),
        ([pack_pair(1, 5), pack_pair(1, 6), pack_pair(2, 7)],),
    ]
    counts_df = pair_counts(spark.createDataFrame(rows, "pairs array<bigint>"))
    assert sorted(
        counts_df.select("id_a", "id_b", "documents", "is_best").collect()
    ) == [
        (1, 5, 2, True),
        (1, 6, 2, True),
        (1, 7, 1, False),
        (2, 7, 1, True),
    ]
