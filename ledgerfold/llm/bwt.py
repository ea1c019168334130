"""Suffix array and bounded longest common prefix (LCP) array construction for a block of text.

LCPs are computed from the Burrows-Wheeler transform (BWT), following Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013). Each block is treated as a cyclic string, so its suffixes are rotations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def find_repeated_windows(
    chunks: Sequence[bytes], length: int, symbol_bytes: int = 1
) -> tuple[np.ndarray, ...]:
    """Find runs of offsets whose ``length``-symbol windows occur more than once across all chunks.

    Returns arrays of the chunk index, start offset and exclusive end offset of each run.
    """
    sizes = np.array([len(chunk) // symbol_bytes + 1 for chunk in chunks])
    chunk_ends = np.cumsum(sizes)
    text = np.frombuffer(bytes(symbol_bytes).join([*chunks, b""]), f"<u{symbol_bytes}")
    if symbol_bytes > 1:
        text = np.unique(text, return_inverse=True)[1]
    separator = int(text.max()) + 1
    text = text.astype(np.min_scalar_type(separator))
    text[chunk_ends - 1] = separator
    suffixes = suffix_array(text, length)
    matches_previous = bounded_common_prefixes(text[suffixes - 1], length) == length
    is_repeated = np.empty(len(text), bool)
    is_repeated[suffixes] = matches_previous[:-1] | matches_previous[1:]
    is_repeated &= np.arange(len(text)) + length < np.repeat(chunk_ends, sizes)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    chunk_indices = np.searchsorted(chunk_ends, run_starts, side="right")
    chunk_offsets = (chunk_ends - sizes)[chunk_indices]
    return chunk_indices, run_starts - chunk_offsets, run_ends - chunk_offsets


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols."""
    size = len(text)
    offset_bits = (size - 1).bit_length()
    offsets = np.arange(size)
    ranks = text.astype(np.int32)
    num_ranks = int(text.max()) + 1
    sorted_depth = 1
    while True:
        rank_bits = max(1, (num_ranks - 1).bit_length())
        # Pack the offset into the key, since sorting plain integers is much faster than argsort.
        ranks_per_key = (63 - offset_bits) // rank_bits
        keys = ranks.astype(np.int64)
        for i in range(1, max(2, ranks_per_key)):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * sorted_depth)
        if ranks_per_key >= 2:
            keys <<= offset_bits
            keys |= offsets
            keys.sort()
            order = keys & ((1 << offset_bits) - 1)
            keys >>= offset_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_depth *= max(2, ranks_per_key)
        if sorted_depth >= depth:
            return order
        dense_ranks = np.zeros(size, np.int32)
        np.cumsum(keys[1:] != keys[:-1], out=dense_ranks[1:])
        ranks[order], num_ranks = dense_ranks, int(dense_ranks[-1]) + 1


def bounded_common_prefixes(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of sorted suffixes i - 1 and i for each i, capped at ``max_length``.

    The first entry and a trailing sentinel are 0. A breadth-first search extends the intervals of
    all substrings of a given length backward by each preceding symbol. An interval ending at an
    unvisited boundary sets that boundary's LCP to the current length; all others are pruned.
    """
    size = len(bwt)
    run_length_bwt = _RunLengthBwt(bwt)
    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(max_length):
        if not len(lows):
            break
        lows, highs = run_length_bwt.extended(lows, highs)
        unvisited = np.flatnonzero(lcp.take(highs) == max_length)
        lows = lows.take(unvisited)
        highs = highs.take(unvisited)
        lcp[highs] = length
    return lcp


class _RunLengthBwt:
    """A run-length encoded Burrows-Wheeler transform. Repetitive text produces long runs."""

    def __init__(self, bwt: np.ndarray) -> None:
        self._stepped_back = np.empty(len(bwt), np.intp)
        self._stepped_back[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1], [True]])
        self._run_of = np.cumsum(is_run_start) - 1
        self._starts = np.flatnonzero(is_run_start)
        # Link each run to the previous and next runs of the same symbol.
        symbols = bwt.take(self._starts[:-1])
        by_symbol = np.argsort(symbols, kind="stable")
        same_symbol = symbols[by_symbol[1:]] == symbols[by_symbol[:-1]]
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        self._above = np.full(len(symbols), -1)
        self._below = np.full(len(symbols), len(symbols))
        self._above[next_runs], self._below[prev_runs] = prev_runs, next_runs

    def extended(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals backward by each preceding symbol using the LF mapping."""
        in_one_run = self._run_of.take(lows) == self._run_of.take(highs - 1)
        single_run = np.flatnonzero(in_one_run)
        multi_run = np.flatnonzero(~in_one_run)
        boundary_rows = self._outer_rows(lows.take(multi_run), highs.take(multi_run))
        lf_map = self._stepped_back.take
        # The new intervals are disjoint, so sorting aligns each start with its end.
        first_rows, last_rows = (
            np.concatenate([lf_map(endpoints.take(single_run)), np.sort(lf_map(rows))])
            for endpoints, rows in zip((lows, highs - 1), boundary_rows)
        )
        return first_rows, last_rows + 1

    def _outer_rows(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of each symbol's first and last occurrence within each interval."""
        first_run = self._run_of.take(lows)
        last_run = self._run_of.take(highs - 1)
        run_counts = last_run + 1 - first_run
        interval_ids = np.repeat(np.arange(len(lows)), run_counts)
        runs = np.arange(len(interval_ids)) + (
            last_run + 1 - np.cumsum(run_counts)
        ).take(interval_ids)
        first_indices = np.flatnonzero(
            self._above.take(runs) < first_run.take(interval_ids)
        )
        last_indices = np.flatnonzero(
            self._below.take(runs) > last_run.take(interval_ids)
        )
        starts = self._starts.take(runs[first_indices])
        ends = self._starts.take(runs[last_indices] + 1)
        return (
            np.maximum(starts, lows.take(interval_ids[first_indices])),
            np.minimum(ends, highs.take(interval_ids[last_indices])) - 1,
        )
