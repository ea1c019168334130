"""Encode text as one symbol per word, so that repeated spans can be measured in words.

Words are delimited by ASCII whitespace. A word's symbol is its 64-bit hash.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

SYMBOL_BYTES = 8

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def word_symbols(data: bytes) -> bytes:
    return b"".join(map(xxh3_64_digest, data.split()))


def find_word_boundaries(data: bytes) -> np.ndarray:
    """Return one row per word with its start (inclusive) and end (exclusive) byte offsets."""
    in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + data + b" ", np.uint8))
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
