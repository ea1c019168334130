import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import bpe
from ledgerfold.llm.queries import bpe_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df_from_texts,
    read_texts,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "aaa",
    "12",
    "é",
    "\x1f",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tokenizers.Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return bpe.Tokenizer(vocabulary.read_text(encoding="utf-8"))


def encode_and_pack(reference_tokenizer, text: str) -> bytes:
    ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encode_matches_tokenizers_library(tokenizer, library, text):
    assert tokenizer.encode(text) == encode_and_pack(library, text)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_library_on_invalid_utf8_and_unknown_ids(
    tokenizer, library, ids
):
    assert tokenizer.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encodes_wide_unicode_range_and_very_long_word(tokenizer, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 50)
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 23)]
    text = (
        "".join(f"{chr(code_point)}'s " for code_point in code_points)
        + "thethe" * 10_000
    )
    assert tokenizer.encode(text) == encode_and_pack(library, text)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip(spark, packed):
    texts = [*EDGE_CASE_TEXTS, "before<|endoftext|>after"]
    decoded = bpe.decode(bpe.encode(make_df_from_texts(spark, texts), packed=packed))
    assert collect_by_doc_id(decoded, "decoded") == {
        n: text or "" for n, text in enumerate(texts)
    }


def test_round_trip_on_sample_corpus(spark, data_dir, library):
    folder = data_dir / "sf0.001"
    actual = collect_by_doc_id(
        bpe_round_trip(spark, str(folder)), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    for doc_id, text in read_texts(folder).items():
        packed_ids = encode_and_pack(library, text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed_ids, text.encode())
        )
        assert actual[doc_id] == (len(packed_ids) // 4, *digests)


def test_worker_word_cache_is_trimmed_after_task(
    spark, vocabulary, library, monkeypatch
):
    captured_funcs, arrow_udf = [], bpe.F.arrow_udf

    def spy_arrow_udf(schema):
        return lambda func: captured_funcs.append(func) or arrow_udf(schema)(func)

    monkeypatch.setattr(bpe.F, "arrow_udf", spy_arrow_udf)
    bpe.encode(make_df_from_texts(spark, [""]), packed=True)
    text = " ".join(map(str, range(120_000)))
    (encoded,) = captured_funcs[0](iter([pa.array([text])]))
    assert encoded.field("token_ids").to_pylist() == [encode_and_pack(library, text)]
    worker_tokenizer = bpe._get_worker_tokenizer(
        vocabulary.read_text(encoding="utf-8"), bpe.character_classes()
    )
    assert len(worker_tokenizer._known) == 100_000


def test_rejects_non_byte_level_vocabulary(spark, vocabulary):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_df_from_texts(spark, ["text"]),
            str(vocabulary.with_name("word_bpe_49k.json")),
        )
