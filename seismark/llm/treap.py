"""K^2-treap: a sparse weighted grid stored as a compressed quadtree with the maximum weight of each cell.

Each cell stores its maximum-weight point and partitions the remaining points among its four quadrants, so there
is exactly one node per point. Nodes are stored in level order without pointers: a 4-bit mask marks the non-empty
quadrants, and a rank (popcount) over the masks locates a child. Each node stores its point's coordinates relative
to its cell and its weight as a delta from its parent's. These values are small and compress well.

The grid is ``COLUMNS`` wide and has unbounded height: it is a vertical stack of square blocks with one root each.
Rows are spaced 64 apart on the y axis, so a cell of up to 64 columns covers a single row and its maximum is a
tight upper bound for that row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from seismark.llm.arrays import changes, lengths_to_offsets

HEIGHT = 12
COLUMNS = 2**HEIGHT

_GAP_BITS = 6

# Morton (Z-order) lookup table: each integer below COLUMNS with its bits spread to the even positions.
_MORTON_LOOKUP = sum(
    (np.arange(COLUMNS) >> bit & 1) << 2 * bit for bit in range(HEIGHT)
)


class TraversalState(NamedTuple):
    """State of a batch of top-down row traversals, each restricted to one ``span`` of columns.

    An entry with ``is_open`` set refers to the cell covering its row and span. Points of that row stored in
    ancestor cells are carried along as closed entries. Entries are sorted by span, ``slot`` and descending
    ``weight``, so the first entry of a slot is an upper bound for its row within the span.
    """

    span: np.ndarray
    slot: np.ndarray
    node: np.ndarray
    weight: np.ndarray
    is_open: np.ndarray

    def within(self, span_mask: np.ndarray) -> TraversalState:
        """Filter to the spans selected by ``span_mask`` and renumber them consecutively."""
        indices = np.flatnonzero(span_mask[self.span])
        return TraversalState(
            (np.cumsum(span_mask) - 1)[self.span[indices]],
            *(field[indices] for field in self[1:]),
        )

    def followed_by(self, other: TraversalState, num_spans: int) -> TraversalState:
        """Concatenate with ``other``, offsetting its span ids by ``num_spans``, this state's span count."""
        return TraversalState(
            *map(np.concatenate, zip(self, other._replace(span=other.span + num_spans)))
        )


def build_treap_nodes(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the ``K2Treap`` arguments from distinct points with weights below 2**31. Row ids must be contiguous."""
    y_coords = rows.astype(np.int64) << _GAP_BITS
    codes = (
        y_coords >> HEIGHT << 2 * HEIGHT
        | _MORTON_LOOKUP[y_coords % COLUMNS] << 1
        | _MORTON_LOOKUP[columns]
    )
    point_ids = np.argsort(codes)
    codes = codes[point_ids]
    weights = weights[point_ids].astype(np.int64)

    levels = []
    parent_cells = None
    parent_maxima = None
    for side_bits in range(HEIGHT, -1, -1):
        cell_starts = np.flatnonzero(changes(codes >> 2 * side_bits))
        cells = codes[cell_starts] >> 2 * side_bits
        packed_maxima = np.maximum.reduceat(
            weights << 32 | np.arange(len(codes)), cell_starts
        )
        maxima = packed_maxima >> 32
        max_indices = packed_maxima & 0xFFFFFFFF
        drops = -maxima
        if levels:
            parent = np.searchsorted(parent_cells, cells >> 2)
            levels[-1]["quadrants"] = np.bincount(
                parent, 1 << (cells & 3), len(parent_cells)
            ).astype(np.uint8)
            drops += parent_maxima[parent]
        offset_mask = 2**side_bits - 1
        levels.append(
            {
                "quadrants": np.zeros(len(cells), np.uint8),
                "rows": (
                    (y_coords[point_ids[max_indices]] & offset_mask) >> _GAP_BITS
                ).astype(np.uint8),
                "columns": (columns[point_ids[max_indices]] & offset_mask).astype(
                    np.uint16
                ),
                "drops": drops.astype(np.int32),
            }
        )
        parent_cells, parent_maxima = cells, maxima
        remaining = np.ones(len(codes), bool)
        remaining[max_indices] = False
        point_ids = point_ids[remaining]
        codes = codes[remaining]
        weights = weights[remaining]
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }


class K2Treap:
    """Traverses the encoded nodes directly. Weights are delta-decoded during descent, with a base of 0 for roots."""

    def __init__(
        self,
        quadrants: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        drops: np.ndarray,
    ):
        self._quadrants = quadrants
        self._rows = rows
        self._columns = columns
        self._drops = drops
        child_offsets = lengths_to_offsets(np.bitwise_count(quadrants))
        num_roots = len(quadrants) - child_offsets[-1]
        self._first_child = num_roots + child_offsets

    def roots(self, span: np.ndarray, rows: np.ndarray) -> TraversalState:
        """Start a traversal over all columns for each row. A row's slot is its index in ``rows``."""
        node = rows >> HEIGHT - _GAP_BITS
        return TraversalState(
            span,
            np.arange(len(rows)),
            node,
            -self._drops[node],
            np.ones(len(rows), bool),
        )

    def halves(
        self, state: TraversalState, rows: np.ndarray, side_bits: np.ndarray
    ) -> TraversalState:
        """Descend one level, bisecting each span of ``2 ** side_bits`` columns. All left halves come first."""
        half_bits = side_bits[state.span] - 1
        y_coord = rows[state.slot] << _GAP_BITS
        on_row = ~state.is_open | (
            self._rows[state.node] == (y_coord & (2 << half_bits) - 1) >> _GAP_BITS
        )
        point_side = self._columns[state.node] >> half_bits & 1
        quadrants = self._quadrants[state.node] * state.is_open
        left_quadrant = (1 + 3 * (y_coord >> half_bits & 1)).astype(np.uint8)

        def descend(side: int) -> TraversalState:
            quadrant = left_quadrant << side
            selected = np.flatnonzero(
                np.column_stack(
                    [on_row & (point_side == side), quadrants & quadrant > 0]
                )
            )
            source = selected >> 1
            is_open = (selected & 1).astype(bool)
            node = state.node[source]
            weight = state.weight[source]
            parent = source[is_open]
            child = self._first_child[state.node[parent]] + np.bitwise_count(
                quadrants[parent] & quadrant[parent] - 1
            )
            node[is_open] = child
            weight[is_open] -= self._drops[child]
            return TraversalState(
                state.span[source], state.slot[source], node, weight, is_open
            )

        return descend(0).followed_by(descend(1), len(side_bits))
