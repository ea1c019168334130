"""Run a byte-level BPE vocabulary from the tokenizers library on tiktoken, which is much faster.

tiktoken merges the adjacent pair that forms the lowest token id. In an unmodified trained
vocabulary, ids increase with merge rank, so both libraries produce the same tokens.
"""

from __future__ import annotations

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from ledgerfold.llm import bpe

#: tiktoken's regex engine has a bounded stack, so longer texts fall back to the tokenizers library.
_MAX_TEXT_LENGTH = 10_000


class RankedBpe:
    """BPE encoder that emits no special tokens. ``lengths`` maps each token id to its byte length."""

    def __init__(self, tokenizer_json: str, classes: tuple[bpe.Ranges, ...]) -> None:
        spec = json.loads(tokenizer_json)
        bpe.validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        merged_ids = (vocab["".join(merge).replace(" ", "")] for merge in merges)
        if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
            raise ValueError(
                "only vocabularies whose ids follow their merges are supported"
            )
        symbol_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(bpe.byte_alphabet())
        }
        ranks = {
            token.translate(symbol_to_byte).encode("latin-1"): rank
            for token, rank in vocab.items()
        }
        pattern = bpe.word_pattern(classes, 0x10FFFF).pattern
        self._encoding = Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._definition = tokenizer_json
        self.lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        self.lengths[list(vocab.values())] = list(map(len, vocab))

    def encode(self, text: str) -> list[int]:
        if len(text) <= _MAX_TEXT_LENGTH:
            return self._encoding.encode_ordinary(text)
        return self._library.encode(text, add_special_tokens=False).ids

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        return tokenizer
