"""Content-defined chunking that assigns identical windows to chunks with the same anchor.

A window's anchor (minimizer) is the minimum hash of its substrings of ``length - slack`` symbols.
It depends only on the window's content and is usually shared by adjacent windows. A chunk is a run
of consecutive windows with the same anchor, so every window belongs to exactly one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_HASH_BITS = np.uint64(32)


def anchored_runs(
    data: bytes, length: int, slack: int, symbol_bytes: int = 1
) -> Iterator[tuple[int, int, int]]:
    """Yield the start offset, window count (at most ``slack + 1``) and anchor of each chunk."""
    for offset in range(0, len(data) // symbol_bytes - length + 1, _WINDOWS_PER_BATCH):
        batch = data[
            offset
            * symbol_bytes : (offset + _WINDOWS_PER_BATCH + length - 1)
            * symbol_bytes
        ]
        anchors = _sliding_minimum(
            _substring_hashes(batch, length - slack, symbol_bytes), slack + 1
        )
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        run_ends = [*run_starts[1:], len(anchors)]
        for run_start, run_end, anchor in zip(
            run_starts, run_ends, anchors[run_starts].tolist()
        ):
            for start in range(run_start, run_end, slack + 1):
                yield offset + start, min(slack + 1, run_end - start), anchor


def _substring_hashes(data: bytes, length: int, symbol_bytes: int) -> np.ndarray:
    """Hash each substring of ``length`` symbols by repeatedly combining hashes of shorter ones."""
    width = 8 // symbol_bytes if length * symbol_bytes >= 8 else 1
    count = len(data) // symbol_bytes - width + 1
    words = np.ndarray(
        count, f"<u{width * symbol_bytes}", data, strides=(symbol_bytes,)
    )
    hashes = words.astype(np.uint64) * _HASH_MULTIPLIER
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] >> _HALF_HASH_BITS
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= _HASH_MULTIPLIER
        hashes, width = mixed, width + step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
