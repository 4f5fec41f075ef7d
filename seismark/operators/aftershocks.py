"""Aftershock chains: each event's parent is the latest earlier, stronger event in its cell.

Events are sorted by cell and time and split into equal-sized blocks, so a skewed cell is spread
over many tasks. The only state a block needs from earlier blocks is their *frontier*: the few
events not superseded by a later, stronger event, plus their ancestors. Frontiers are combined by a
parallel prefix scan over a tree of blocks, after which each block resolves its chains independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS, with_cells
from seismark.functions.times import HOUR_MICROS
from seismark.operators.keys import join_lookup
from seismark.operators.ordering import number_rows
from seismark.session import materialize, empty_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 50_000
BLOCKS_PER_GROUP = 256

_CHAIN_SCHEMA = "event_id string, parent_id string, root_id string, generation int, size_in_block long, at_edge boolean"


def aftershock_chains(
    events: DataFrame,
    max_hours: int = 24,
    rows_per_block: int = ROWS_PER_BLOCK,
    blocks_per_group: int = BLOCKS_PER_GROUP,
) -> DataFrame:
    """Return each event's ``parent_id``, ``root_id``, ``generation`` and ``family_size``.

    A parent is at most ``max_hours`` earlier. Ties on time are broken by the smallest id.
    """
    max_gap_micros = max_hours * HOUR_MICROS
    events_with_cells = with_cells(events).selectExpr(
        "event_id", *CELL_COLUMNS, "unix_micros(event_time) AS t", "magnitude"
    )
    # A backward scan in this order finds the latest event first, and the smallest id among ties.
    ordered = number_rows(
        events_with_cells, [*CELL_COLUMNS, "t", F.desc("event_id")]
    ).selectExpr("*", f"(position - 1) DIV {rows_per_block} AS block")
    last_block = ordered.agg(F.max("block")).first()[0] or 0
    prefix_frontiers = _compute_prefix_frontiers(
        ordered, last_block, blocks_per_group, max_gap_micros
    )
    chains = materialize(
        ordered.groupBy("block")
        .cogroup(prefix_frontiers.groupBy("block"))
        .applyInPandas(
            lambda block_events, prefix_frontier: _resolve_block_chains(
                block_events, prefix_frontier, max_gap_micros
            ),
            _CHAIN_SCHEMA,
        )
    )
    # Only a family in the first or last cell of a block can have members in other blocks.
    boundary_family_sizes = (
        chains.where("at_edge").groupBy("root_id").agg(F.count("*").alias("whole_size"))
    )
    return join_lookup(chains, boundary_family_sizes, ["root_id"], "left").selectExpr(
        "event_id",
        "parent_id",
        "root_id",
        "generation",
        "coalesce(whole_size, size_in_block) AS family_size",
    )


def _compute_prefix_frontiers(
    events: DataFrame, last_block: int, fan_in: int, max_gap_micros: int
) -> DataFrame:
    """For each block, compute the combined frontier of all preceding blocks."""
    if last_block == 0:
        return empty_dataframe(events.sparkSession, events.schema)
    block_frontiers = events.groupBy("block").applyInPandas(
        lambda block_events: _extract_frontier(block_events, max_gap_micros),
        events.schema,
    )
    grouped_frontiers = block_frontiers.withColumn(
        "block", F.expr(f"block DIV {fan_in}")
    )
    group_prefixes = _compute_prefix_frontiers(
        grouped_frontiers, last_block // fan_in, fan_in, max_gap_micros
    )
    return (
        block_frontiers.groupBy(F.expr(f"block DIV {fan_in}"))
        .cogroup(group_prefixes.groupBy("block"))
        .applyInPandas(
            lambda frontiers, prefix_frontier: _propagate_frontiers(
                frontiers, prefix_frontier, max_gap_micros
            ),
            events.schema,
        )
    )


def _propagate_frontiers(
    frontiers: pd.DataFrame, prefix_frontier: pd.DataFrame, max_gap_micros: int
) -> pd.DataFrame:
    block_prefixes = []
    for block, block_frontier in frontiers.groupby("block"):
        block_prefixes.append(prefix_frontier.assign(block=block))
        prefix_frontier = _extract_frontier(
            pd.concat([prefix_frontier, block_frontier]), max_gap_micros
        )
    return pd.concat(block_prefixes)


def _resolve_block_chains(
    block_events: pd.DataFrame, prefix_frontier: pd.DataFrame, max_gap_micros: int
) -> pd.DataFrame:
    events = pd.concat([prefix_frontier, block_events]).sort_values("position")
    parent = _find_parents(events, max_gap_micros)
    has_parent = parent >= 0
    root = np.where(has_parent, parent, np.arange(len(events)))
    generation = has_parent.astype("int32")
    while not np.array_equal(root[root], root):
        generation = generation + generation[root]
        root = root[root]
    ids = events["event_id"].to_numpy()
    cell_starts = _find_run_starts(events, CELL_COLUMNS)
    block_slice = slice(len(prefix_frontier), None)
    return pd.DataFrame(
        {
            "event_id": ids[block_slice],
            "parent_id": np.where(has_parent, ids[parent], None)[block_slice],
            "root_id": ids[root[block_slice]],
            "generation": generation[block_slice],
            "size_in_block": np.bincount(root[block_slice])[root[block_slice]],
            "at_edge": np.isin(
                cell_starts[block_slice], cell_starts[block_slice][[0, -1]]
            ),
        }
    )


def _extract_frontier(events: pd.DataFrame, max_gap_micros: int) -> pd.DataFrame:
    """Return the events of the last cell that can still become a parent, plus their ancestors."""
    events = events.sort_values("position")
    events = events.iloc[_find_run_starts(events, CELL_COLUMNS)[-1] :]
    magnitude = events["magnitude"].to_numpy()
    parent = _find_parents(events, max_gap_micros)
    in_frontier = np.zeros(len(events), dtype=bool)
    # The last timestamp may continue in the next block, so also keep the parent candidates from before it.
    for end in (len(events), _find_run_starts(events, ["t"])[-1]):
        suffix_max = np.maximum.accumulate(np.append(magnitude[1:end], -np.inf)[::-1])[
            ::-1
        ]
        in_frontier[:end] |= magnitude[:end] > suffix_max[:end]
    added = np.flatnonzero(in_frontier)
    while len(added):
        parents = parent[added]
        added = parents[(parents >= 0) & ~in_frontier[parents]]
        in_frontier[added] = True
    return events[in_frontier]


def _find_run_starts(events: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    """For each row, return the start index of its run of equal values in ``columns``."""
    values = events[list(columns)].to_numpy()
    is_run_start = np.append(True, (values[1:] != values[:-1]).any(axis=1))
    return np.maximum.accumulate(np.where(is_run_start, np.arange(len(events)), 0))


def _find_parents(events: pd.DataFrame, max_gap_micros: int) -> np.ndarray:
    """Return the row index of each event's parent, or -1, by binary lifting over a sparse table of maximum magnitudes."""
    magnitude = events["magnitude"].to_numpy()
    time = events["t"].to_numpy()
    sparse_table = [magnitude]
    while (length := 2 ** (len(sparse_table) - 1)) * 2 <= len(events):
        prev_level = sparse_table[-1]
        sparse_table.append(
            np.append(
                prev_level[:length],
                np.maximum(prev_level[length:], prev_level[:-length]),
            )
        )
    candidate = _find_run_starts(events, [*CELL_COLUMNS, "t"]) - 1
    for level, range_max in reversed(list(enumerate(sparse_table))):
        candidate = np.where(
            (candidate >= 0) & (range_max[candidate] <= magnitude),
            np.maximum(candidate - 2**level, -1),
            candidate,
        )
    return np.where(
        (candidate >= _find_run_starts(events, CELL_COLUMNS))
        & (time - time[candidate] <= max_gap_micros),
        candidate,
        -1,
    )
