"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding a word and its one-bit neighbours gives one or six codeword indices.
Words within distance 2 of each other share an index, that of a word midway between them. See
Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing"
(2000).

Each fingerprint is split into three segments. Two differing bits leave at least one segment
unchanged, so a key combines one exact segment with the codeword indices of the other two. Keys
have at least 45 bits, and there are at most 33 per fingerprint.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

#: The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

#: Width of the key payload. Higher bits store the index of the key's exact segment.
KEY_BITS = 46

#: The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Return the 12 message bits of the codeword nearest to each 23-bit word."""
    check_bits, error_patterns = _tables()
    syndromes = check_bits[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))
    return (words ^ error_patterns[syndromes]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints, keys and flip masks for a non-empty int64 array.

    A flip mask has a bit set for each one-bit neighbour of the fingerprint that decodes to the key.
    """
    parts = [
        _generate_neighbour_keys(fingerprints, exact_index)
        for exact_index in range(len(SEGMENTS))
    ]
    source_fingerprints, keys, flip_masks = (
        np.concatenate(column) for column in zip(*parts)
    )
    return source_fingerprints, keys, flip_masks


def _generate_neighbour_keys(
    fingerprints: np.ndarray, exact_index: int
) -> tuple[np.ndarray, ...]:
    fuzzy_segments = [segment for i, segment in enumerate(SEGMENTS) if i != exact_index]
    bit_masks = [
        1 << bit
        for offset, width in fuzzy_segments
        for bit in range(offset, offset + width)
    ]
    flip_masks = np.array([0, *bit_masks], np.uint64).view(np.int64)
    neighbours = fingerprints[:, None] ^ flip_masks
    keys = _extract_segment(neighbours, *SEGMENTS[exact_index])
    for segment in fuzzy_segments:
        keys = keys << _INDEX_BITS | codeword_index(
            _extract_segment(neighbours, *segment)
        )
    order = np.argsort(keys, axis=1)
    keys = np.take_along_axis(keys, order, axis=1)
    group_starts = np.flatnonzero(np.diff(keys, axis=1, prepend=-1))
    return (
        fingerprints[group_starts // len(flip_masks)],
        keys.ravel()[group_starts] | exact_index << KEY_BITS,
        np.bitwise_or.reduceat(flip_masks[order].ravel(), group_starts),
    )


def _extract_segment(values: np.ndarray, offset: int, width: int) -> np.ndarray:
    return (values >> offset) & ((1 << width) - 1)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables: check bits by message, and error pattern (up to 3 bits) by syndrome."""
    check_bits = [
        _polynomial_remainder(message << _CHECK_BITS)
        for message in range(1 << _INDEX_BITS)
    ]
    error_patterns = np.zeros(1 << _CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(_WORD_BITS), weight):
            pattern = sum(1 << bit for bit in bits)
            error_patterns[_polynomial_remainder(pattern)] = pattern
    return np.array(check_bits, np.int64), error_patterns


def _polynomial_remainder(word: int) -> int:
    while word.bit_length() > _CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word
