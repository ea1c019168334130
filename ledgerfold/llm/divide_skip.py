"""Find similar sets within a shard using T-occurrence search on its inverted index.

See Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches"
(2008). Two sets match if they share enough posting lists. DivideSkip merges the short lists with a
heap, skipping ids that cannot reach the threshold, then probes the long lists for each remaining
candidate by binary search. The count is the exact overlap, so no verification pass is needed.

Near-duplicates produce many identical or dense lists. Identical lists are stored once, with a
weight. In a large shard, a list containing most of the sets is stored as its complement, and the
required count is adjusted accordingly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from heapq import heappop, heappush
from math import log2
from typing import NamedTuple

import numpy as np

#: Cost of a binary search relative to a merge step. Determines how many lists are treated as long.
PROBE_COST = 0.0085

#: Posting lists of up to this length are never replaced by their complement.
SHORT_LIST_THRESHOLD = 32


class PostingList(NamedTuple):
    """Set ids in ascending order, and the weight that the list contributes to each of them."""

    numbers: Sequence[int]
    weight: int


def divide_skip(
    lists: Iterable[PostingList], required: Callable[[int], int], start: int = 0
) -> Iterator[int]:
    """Yield the set ids from ``start`` on whose total list weight is at least ``required(set_id)``.

    ``required`` must be positive and non-decreasing.
    """
    short_lists = sorted(lists, key=lambda postings: len(postings.numbers))
    if not short_lists:
        return
    long_weight_limit = required(start) / (
        PROBE_COST * log2(len(short_lists[-1].numbers) + 1) + 1
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1].weight < long_weight_limit:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1].weight
    for set_id, weight in _merge_skip(
        short_lists, lambda i: required(i) - long_weight, start
    ):
        slack = weight + long_weight - required(set_id)
        for set_ids, list_weight in reversed(long_lists):
            pos = bisect_left(set_ids, set_id)
            if pos == len(set_ids) or set_ids[pos] != set_id:
                slack -= list_weight
                if slack < 0:
                    break
        else:
            yield set_id


def find_component_roots(sets: Sequence[np.ndarray], threshold: Fraction) -> list[int]:
    """Return the lowest index in each set's component, linking pairs with Jaccard >= threshold."""
    parents = list(range(len(sets)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = index = parents[parents[index]]
        return index

    for pair in _find_similar_pairs(sets, threshold):
        low_root, high_root = sorted(map(find_root, pair))
        parents[high_root] = low_root
    return [find_root(index) for index in range(len(sets))]


def _find_similar_pairs(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield pairs whose shared list weight is at least ``bounds[i] + bounds[j] - offset``."""
    unit_weight = threshold.numerator + threshold.denominator
    sizes = np.array([len(elements) for elements in sets])
    owner_ids = np.repeat(np.arange(len(sets)), sizes)
    _, elements, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_dense = counts > max(len(sets) // 2, SHORT_LIST_THRESHOLD)
    n_missing = is_dense.sum() - np.bincount(
        owner_ids[is_dense[elements]], minlength=len(sets)
    )
    offset = unit_weight * int(is_dense.sum())
    bounds = threshold.numerator * sizes + unit_weight * n_missing

    # Assign ids in bound order so the required weight is non-decreasing and searches can end early.
    order = np.argsort(bounds, kind="stable")
    lists = _build_posting_lists(
        np.argsort(order)[owner_ids], elements, is_dense, len(sets), unit_weight
    )
    bounds, order = bounds[order].tolist(), order.tolist()
    for set_id, bound in enumerate(bounds):
        start = bisect_right(bounds, offset - bound, set_id + 1)
        # Sets that match without sharing a list also match set 0, so only those pairs are needed.
        matches = list(range(1, start)) if set_id == 0 else []
        if start < len(sets):
            matches += divide_skip(
                lists[set_id], lambda i, b=bound: b + bounds[i] - offset, start
            )
        yield from ((order[set_id], order[match_id]) for match_id in matches)


def _build_posting_lists(
    owner_ids: np.ndarray,
    elements: np.ndarray,
    is_dense: np.ndarray,
    n_sets: int,
    unit_weight: int,
) -> list[list[PostingList]]:
    """Return, for each set, the posting lists it shares with at least one other set."""
    counts = np.bincount(elements)
    sorted_ids = owner_ids[np.lexsort((owner_ids, elements))].tolist()
    ends = np.cumsum(counts)
    is_shared = counts > 1
    all_ids = set(range(n_sets))
    weights: Counter = Counter()
    for end, size, dense in zip(
        *(array[is_shared].tolist() for array in (ends, counts, is_dense))
    ):
        set_ids = sorted_ids[end - size : end]
        weights[
            tuple(sorted(all_ids.difference(set_ids)) if dense else set_ids)
        ] += unit_weight
    lists_by_set: list[list[PostingList]] = [[] for _ in range(n_sets)]
    for postings in map(PostingList._make, weights.items()):
        for set_id in postings.numbers if len(postings.numbers) > 1 else ():
            lists_by_set[set_id].append(postings)
    return lists_by_set


def _merge_skip(
    lists: Sequence[PostingList], required: Callable[[int], int], start: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, total list weight)`` for each id that reaches its required weight."""
    heap: list[tuple[int, int]] = []
    popped: Iterable[int] = range(len(lists))
    while True:
        for list_index in popped:
            set_ids = lists[list_index].numbers
            if (pos := bisect_left(set_ids, start)) < len(set_ids):
                heappush(heap, (set_ids[pos], list_index))
        if not heap:
            return
        set_id, weight, popped = heap[0][0], 0, []
        min_weight = required(set_id)
        # Lists whose combined weight is below the minimum can skip ahead to the next list's id.
        while heap and (
            heap[0][0] == set_id or weight + lists[heap[0][1]].weight < min_weight
        ):
            popped.append(heappop(heap)[1])
            weight += lists[popped[-1]].weight
        if weight >= min_weight:
            yield set_id, weight
            start = set_id + 1
        elif heap:
            start = heap[0][0]
        else:
            return
