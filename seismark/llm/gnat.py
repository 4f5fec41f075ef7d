"""Geometric near-neighbour access tree (GNAT) for exact nearest-neighbour search in an integer codebook.

Each node has a few *split points*, and every other entry is assigned to the subtree of the nearest one.
The node stores the distance range for every (split point, subtree) pair. Given a query's distance to a
split point, the triangle inequality turns each range into a lower bound on the distance to a whole
subtree. The subtree is pruned if that bound is *strictly* greater than the best distance so far.

Square roots are used only for pruning and are rounded conservatively. The nearest entry is chosen by
exact integer squared distance, so ties are always detected, and are broken by the lower index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEGREE = 8

# Well above the relative error of a double-precision square root and subtraction.
_ROUNDING_MARGIN = 2.0**-40


class _Node(NamedTuple):
    """Tree node. ``low[i, j]`` and ``high[i, j]`` bound the distance from split point ``i`` to subtree ``j``.

    The bounds include the subtree's own split point.
    """

    splits: list[int]
    low: np.ndarray
    high: np.ndarray
    children: list[_Node | None]


class Gnat:
    """Nearest-neighbour index over the rows of ``entries``. Squared distances must fit in 63 bits."""

    def __init__(self, entries: np.ndarray, degree: int = DEGREE):
        self._entries = entries.astype(np.int64)
        self._degree = degree
        # Deduplicate the entries: ties go to the lowest index, so only the first occurrence can be returned.
        self._root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest entry and its squared distance for each row of ``points``."""
        best_ids = np.zeros(len(points), np.int64)
        best_sq_dists = np.full(len(points), np.iinfo(np.int64).max)
        self._search(
            self._root,
            np.ascontiguousarray(points, np.int64),
            np.arange(len(points)),
            best_ids,
            best_sq_dists,
        )
        return best_ids, best_sq_dists

    def _build(self, entry_ids: np.ndarray) -> _Node:
        # Farthest-first traversal: each split point is the entry farthest from those already chosen.
        split_positions, sq_dists = [0], [
            squared_distances(self._entries[entry_ids], self._entries[entry_ids[0]])
        ]
        while len(split_positions) < min(self._degree, len(entry_ids)):
            split_positions.append(int(np.min(sq_dists, axis=0).argmax()))
            sq_dists.append(
                squared_distances(
                    self._entries[entry_ids],
                    self._entries[entry_ids[split_positions[-1]]],
                )
            )
        sq_dists = np.array(sq_dists)
        subtrees = [
            np.flatnonzero(sq_dists.argmin(axis=0) == i)
            for i in range(len(split_positions))
        ]
        child_ids = [
            entry_ids[subtree[subtree != position]]
            for subtree, position in zip(subtrees, split_positions)
        ]
        return _Node(
            entry_ids[split_positions].tolist(),
            _sqrt_lower_bound(
                np.column_stack(
                    [sq_dists[:, subtree].min(axis=1) for subtree in subtrees]
                )
            ),
            _sqrt_upper_bound(
                np.column_stack(
                    [sq_dists[:, subtree].max(axis=1) for subtree in subtrees]
                )
            ),
            [self._build(ids) if len(ids) else None for ids in child_ids],
        )

    def _search(
        self,
        node: _Node,
        points: np.ndarray,
        rows: np.ndarray,
        best_ids: np.ndarray,
        best_sq_dists: np.ndarray,
    ) -> None:
        """Search ``node`` for the given ``rows`` of ``points``, updating ``best_ids`` and ``best_sq_dists`` in place."""
        lower_bounds = np.zeros((len(rows), len(node.splits)))

        def find_unpruned(subtree: int) -> np.ndarray:
            return np.flatnonzero(
                lower_bounds[:, subtree] <= _sqrt_upper_bound(best_sq_dists[rows])
            )

        for i, split in enumerate(node.splits):
            positions = find_unpruned(i)
            active = rows[positions]
            sq_dists = squared_distances(
                points.take(active, axis=0), self._entries[split]
            )
            is_better = (sq_dists < best_sq_dists[active]) | (
                sq_dists == best_sq_dists[active]
            ) & (split < best_ids[active])
            best_ids[active[is_better]], best_sq_dists[active[is_better]] = (
                split,
                sq_dists[is_better],
            )
            split_bounds = np.maximum(
                node.low[i] - _sqrt_upper_bound(sq_dists)[:, None],
                _sqrt_lower_bound(sq_dists)[:, None] - node.high[i],
            )
            lower_bounds[positions] = np.maximum(
                lower_bounds.take(positions, axis=0), split_bounds
            )
        for i, child in enumerate(node.children):
            if child is not None and len(positions := find_unpruned(i)):
                self._search(child, points, rows[positions], best_ids, best_sq_dists)


def squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    differences = points - entry
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 - _ROUNDING_MARGIN)


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 + _ROUNDING_MARGIN)
