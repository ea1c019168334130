"""Exact nearest-neighbour search over integer points using a vantage-point tree.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces"
(1993). A subtree's points lie in a spherical shell around its parent's vantage point, which bounds
their distance from any query vector. All bounds are conservatively rounded integers, and a subtree
whose bound equals the best distance so far is still searched, since it may contain a tie.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

LEAF_SIZE = 2

#: Target number of queue entries per search batch. Each (vector, node) pair takes one entry.
_ENTRIES_PER_BATCH = 1 << 20

#: Bounds and radii are capped at this value, which is safe because it only reduces pruning.
_INFINITE_DISTANCE = 1 << 62
_NOT_QUEUED = _INFINITE_DISTANCE + 1

#: Sentinel for a node's unused point and child slots.
_NONE = -1


def to_integer_vectors(values: np.ndarray) -> np.ndarray:
    """Cast integral vectors to int64, or to Python ints if squared distances could overflow."""
    if (
        np.abs(values).max(initial=0)
        <= isqrt(_INFINITE_DISTANCE // values.shape[1]) // 2
    ):
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


class VantageTree:
    """A tree over one or more ``points`` from :func:`to_integer_vectors`, identified by row index.

    A node holds either leaf points, or a vantage point and up to two shells. A shell is a child
    with the minimum and maximum distance of its points. Nodes are stored in arrays, so each search
    step is vectorised across all query vectors, whichever node each is visiting.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE) -> None:
        self._points = points
        self._leaf_size = leaf_size
        nodes: list[tuple[list, list]] = []
        self._root = self._grow(np.arange(len(points)), nodes)
        members, shells = zip(*nodes)
        self._members = np.array(members).T
        children, self._inner, self._outer = np.array(shells, points.dtype).T
        self._children = children.astype(np.intp)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest point index (the lowest on ties) and squared distance."""
        vectors = vectors.astype(np.result_type(vectors, self._points), copy=False)
        num_batches = 1 + len(vectors) * (self._root + 1) // _ENTRIES_PER_BATCH
        indices, distances = zip(
            *map(self._search, np.array_split(vectors, num_batches))
        )
        return np.concatenate(indices), np.concatenate(distances)

    def _grow(self, indices: np.ndarray, nodes: list[tuple[list, list]]) -> int:
        """Append a subtree's nodes in post-order and return the index of its root."""
        shells = [(_NONE, 0, 0)] * 2
        if len(indices) > self._leaf_size:
            # An outlying point partitions the others better than a central one.
            vantage = indices[
                _squared(self._points[indices], self._points[indices[0]]).argmax()
            ]
            others = indices[indices != vantage]
            distances = _integer_sqrt(
                _squared(self._points[others], self._points[vantage])
            )
            halves = filter(
                len, np.array_split(np.argsort(distances, kind="stable"), 2)
            )
            for side, half in enumerate(halves):
                inner = int(distances[half[0]])
                outer = int(distances[half[-1]]) + 1
                shells[side] = self._grow(others[half], nodes), inner, outer
            indices = np.array([vantage])
        nodes.append(
            (indices.tolist() + [_NONE] * (self._leaf_size - len(indices)), shells)
        )
        return len(nodes) - 1

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search for all vectors in lockstep, each with its own priority queue."""
        best_index = np.full(len(vectors), _NONE)
        best_sq_dist = np.zeros(len(vectors), vectors.dtype)

        def update_nearest(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
            sq_dist = _squared(vectors[rows], self._points[indices])
            wins_tie = (sq_dist == best_sq_dist[rows]) & (indices < best_index[rows])
            is_better = (
                (best_index[rows] == _NONE) | (sq_dist < best_sq_dist[rows]) | wins_tie
            )
            best_index[rows[is_better]], best_sq_dist[rows[is_better]] = (
                indices[is_better],
                sq_dist[is_better],
            )
            return sq_dist

        active = np.arange(len(vectors))
        queues = _PriorityQueues(len(vectors), self._root + 1)
        queues.push(active, self._root, 0)
        while len(active):
            nodes, bounds = queues.pop(active)
            first, *rest = self._members[:, nodes]
            distance = _integer_sqrt(update_nearest(active, first))
            for indices in rest:
                update_nearest(active[indices != _NONE], indices[indices != _NONE])
            shell_bounds = np.maximum(
                self._inner[:, nodes] - distance - 1, distance - self._outer[:, nodes]
            )
            for child, bound in zip(
                self._children[:, nodes],
                np.clip(shell_bounds, bounds, _INFINITE_DISTANCE),
            ):
                has_child = child != _NONE
                queues.push(active[has_child], child[has_child], bound[has_child])
            radius = np.minimum(_integer_sqrt(best_sq_dist[active]), _INFINITE_DISTANCE)
            active = active[queues.least_bound(active) <= radius]
        return best_index, best_sq_dist


class _PriorityQueues:
    """One priority queue of nodes per row, holding each node at most once.

    Uses square-root decomposition: bounds are stored in blocks, and each block's minimum is cached.
    Popping the best node therefore reads O(sqrt(n)) entries instead of all n.
    """

    def __init__(self, num_rows: int, num_nodes: int) -> None:
        self._side = isqrt(num_nodes - 1) + 1
        self._bounds = np.full((num_rows, self._side, self._side), _NOT_QUEUED)
        self._least = np.full((num_rows, self._side), _NOT_QUEUED)

    def push(
        self, rows: np.ndarray, nodes: np.ndarray | int, bounds: np.ndarray | int
    ) -> None:
        block, offset = np.divmod(nodes, self._side)
        self._bounds[rows, block, offset] = bounds
        self._least[rows, block] = np.minimum(self._least[rows, block], bounds)

    def pop(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Remove each row's lowest-bound node and return it with its bound."""
        block = self._least[rows].argmin(axis=1)
        offset = self._bounds[rows, block].argmin(axis=1)
        bounds = self._least[rows, block]
        self._bounds[rows, block, offset] = _NOT_QUEUED
        self._least[rows, block] = self._bounds[rows, block].min(axis=1)
        return block * self._side + offset, bounds

    def least_bound(self, rows: np.ndarray) -> np.ndarray:
        return self._least[rows].min(axis=1)


def _squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    differences = vectors - points
    return np.einsum("ij,ij->i", differences, differences)


def _integer_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the exact floor of each square root."""
    if squares.dtype == object:
        return np.frompyfunc(isqrt, 1, 1)(squares)
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares) + ((roots + 1) * (roots + 1) <= squares)
