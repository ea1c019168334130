"""Alignment of two tokenizations of the same bytes into minimal groups with matching spans.

Each side's cumulative byte offsets are mapped to token indices. The offsets common to both sides,
in sorted order, split the two id lists into groups. Within a group, every token on one side is
linked to every token on the other.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An id pair is packed into one bigint, with the first id shifted left by this many bits.
ID_BITS = 32


@dataclass(frozen=True)
class GroupedTokens:
    """A tokenization split into groups, where group g is ``ids[cuts[g]:cuts[g + 1]]``."""

    ids: np.ndarray
    cuts: np.ndarray

    def listed(self) -> pa.Array:
        """Format each group's ids as a comma-separated string of decimal numbers."""
        id_strings = pa.array(self.ids).cast(pa.string())
        return pc.binary_join(pa.LargeListArray.from_arrays(self.cuts, id_strings), ",")

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the occurrences of each id per group, returning group, id and count arrays."""
        groups = np.repeat(np.arange(len(self.cuts) - 1), np.diff(self.cuts))
        keys, counts = np.unique(groups << ID_BITS | self.ids, return_counts=True)
        return keys >> ID_BITS, keys % (1 << ID_BITS), counts


def find_common_boundaries(
    lengths_a: Iterable[int], lengths_b: Iterable[int]
) -> np.ndarray:
    """Return each side's token index at every shared byte boundary, including offset 0."""
    index_a, index_b = (
        dict(zip(accumulate(lengths, initial=0), count()))
        for lengths in (lengths_a, lengths_b)
    )
    offsets = sorted(index_a.keys() & index_b.keys())
    return np.array(
        [np.fromiter(map(index.get, offsets), np.int64) for index in (index_a, index_b)]
    )


def format_groups(a: GroupedTokens, b: GroupedTokens) -> pa.Array:
    """Format each group as ``a1,a2|b1``."""
    return pc.binary_join_element_wise(a.listed(), b.listed(), "|")


def links(
    a: GroupedTokens, b: GroupedTokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all links as arrays of group, packed id pair and link count, ordered by group.

    Duplicate ids are aggregated first. A long run of one character, where the two sides may never
    share a boundary, therefore produces a few entries rather than a quadratic number.
    """
    groups_a, ids_a, counts_a = a.tallied()
    groups_b, ids_b, counts_b = b.tallied()
    offsets_b = np.searchsorted(groups_b, np.arange(len(b.cuts)))
    idx_a, idx_b = expand_slices(offsets_b, groups_a)
    return (
        groups_a[idx_a],
        ids_a[idx_a] << ID_BITS | ids_b[idx_b],
        counts_a[idx_a] * counts_b[idx_b],
    )


def expand_slices(
    offsets: np.ndarray, slice_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the selected slices, return its ``slice_ids`` index and flat index."""
    starts = offsets[slice_ids]
    sizes = offsets[slice_ids + 1] - starts
    parent_idx = np.repeat(np.arange(len(slice_ids)), sizes)
    return (
        parent_idx,
        np.arange(len(parent_idx)) + (starts + sizes - np.cumsum(sizes))[parent_idx],
    )
