"""Swarm detection by exact distance: single-linkage clustering of events in space and time."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.globe import EARTH_RADIUS_KM
from seismark.operators import boxes
from seismark.operators.boxes import AXES, ProximityThreshold
from seismark.operators.components import connected_components, compute_component_labels
from seismark.session import materialize, register_pickle_by_value
from seismark.settings import SwarmRule

register_pickle_by_value(__name__)

# Up to this many unresolved cell pairs are cheaper to search directly than to prune first.
SMALL_PAIR_COUNT = 2_000

# A block holds a bounded number of cells, however many events they have.
_CELLS_PER_BLOCK = 48
_SLOTS_PER_BLOCK = 12
_CELLS_PER_CHUNK = 30_000

# The distance threshold is the diagonal of a cell, so it extends at most two cells along each axis.
_NEIGHBOUR_RADIUS_CELLS = 2

_SPLITS_PER_AXIS = dict.fromkeys(AXES, "3")
_BOX_STRUCT = "struct(box, bounds, first, last)"


def distance_clusters(
    events: DataFrame, rule: SwarmRule = SwarmRule(), few_pairs: int = SMALL_PAIR_COUNT
) -> DataFrame:
    """Return clusters of at least ``rule.min_events`` events, linked within the rule's radius and hours.

    Space and time are divided into cells small enough that all events in a cell are linked, so each
    cell is a single graph node however many events it holds. Most edges between cells are detected
    from their first and last events, and are contracted in the task that finds them. The remaining
    candidate pairs are resolved exactly by recursively splitting their cells.
    """
    threshold = ProximityThreshold.of(rule.radius_km, rule.hours * 3600)
    cell_km = threshold.km / math.sqrt(3) * (1 - 1e-9)
    points = _assign_cells(
        boxes.to_points(events, "magnitude"), cell_km, threshold.micros
    )
    cells = materialize(
        points.groupBy("node", "slot").agg(
            *_box_aggregates(),
            F.expr("min(event_id) AS first_id"),
            F.expr("max(magnitude) AS max_magnitude"),
            F.expr("sum(magnitude) AS magnitude_sum"),
        )
    )
    candidate_pairs = _link_neighbour_cells(cells, threshold, cell_km)
    edges = candidate_pairs.filter("linked").select("a", "b")
    unresolved_pairs = candidate_pairs.filter("NOT linked")
    if unresolved_pairs.count() > few_pairs:
        # In a dense area nearly all unresolved pairs are already connected through their neighbours.
        components = materialize(connected_components(edges))
        edges = components.toDF("a", "b")
        unresolved_pairs = _map_to_component(
            _map_to_component(unresolved_pairs, "a", components), "b", components
        ).filter("a != b")
    edges = reduce(DataFrame.union, _search(points, unresolved_pairs, threshold), edges)
    return (
        _map_to_component(cells, "node", connected_components(edges))
        .groupBy("node")
        .agg(
            F.expr("min(first_id) AS cluster_id"),
            F.expr("sum(bounds.points) AS event_count"),
            F.expr("timestamp_micros(min(bounds.t_low)) AS first_time"),
            F.expr("timestamp_micros(max(bounds.t_high)) AS last_time"),
            F.expr("max(max_magnitude) AS max_magnitude"),
            F.expr("sum(magnitude_sum) / sum(bounds.points) AS avg_magnitude"),
        )
        .filter(F.col("event_count") >= rule.min_events)
        .drop("node")
    )


def _earth_radius_in_cells(cell_km: float) -> int:
    return math.ceil(EARTH_RADIUS_KM / cell_km) + 1


def _assign_cells(points: DataFrame, cell_km: float, slot_micros: int) -> DataFrame:
    """Assign cell ids in time-major order, which keeps edges local under range partitioning."""
    half_width = _earth_radius_in_cells(cell_km)
    node_expr = "slot"
    for axis in boxes.SPATIAL_AXES:
        node_expr = f"({node_expr}) * {2 * half_width} + floor({axis} / {cell_km}D) + {half_width}"
    return points.selectExpr(
        "*",
        f"(t - pmod(t, {slot_micros})) DIV {slot_micros} AS slot",
        f"{node_expr} AS node",
        "CAST(node AS string) AS box",
    )


def _box_aggregates() -> list[Column]:
    return [
        boxes.bounds(),
        F.expr("min(struct(t, x, y, z)) AS first"),
        F.expr("max(struct(t, x, y, z)) AS last"),
    ]


def _link_neighbour_cells(
    cells: DataFrame, threshold: ProximityThreshold, cell_km: float
) -> DataFrame:
    """Like ``_filter_candidate_pairs`` on all neighbouring cells, but emit only the edges needed to connect them.

    Each cell has one ``home`` block and is replicated to the other blocks within the threshold. Pairs are
    generated inside each task and never shuffled, so output size scales with cell count rather than density.
    """
    cell_boxes = cells.selectExpr("*", "CAST(node AS string) AS box").selectExpr(
        "node", "slot", f"{_BOX_STRUCT} AS side"
    )
    box_type = dict(cell_boxes.dtypes)["side"]
    time_block, prev_slot_block = (
        f"floor({slot} / {_SLOTS_PER_BLOCK})" for slot in ("slot", "(slot - 1)")
    )
    home_block_exprs = [
        time_block,
        *(
            f"floor(floor(side.first.{axis} / {cell_km}D) / {_CELLS_PER_BLOCK})"
            for axis in boxes.SPATIAL_AXES
        ),
    ]
    replicated_cells = boxes.explode_to_nearby_blocks(
        cell_boxes.selectExpr(
            "*", f"explode(sequence({prev_slot_block}, {time_block})) AS block_t"
        ),
        "side.bounds",
        threshold.km,
        _CELLS_PER_BLOCK * cell_km,
    ).selectExpr(
        "node",
        f"CAST(side AS {box_type}) AS side",
        f"xxhash64({', '.join(boxes.BLOCK_KEYS)}) AS block",
        " AND ".join(
            f"{block_key} = {home_expr}"
            for block_key, home_expr in zip(boxes.BLOCK_KEYS, home_block_exprs)
        )
        + " AS home",
    )
    width = 2 * _earth_radius_in_cells(cell_km)
    max_km = threshold.km
    max_micros = threshold.micros
    candidate_pairs = (
        replicated_cells.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            lambda batches: (
                _link_cells_in_chunk(chunk, width, max_km, max_micros)
                for chunk in _rebatch_by_block(batches)
            ),
            f"a long, b long, linked boolean, one {box_type}, other {box_type}",
        )
    )
    return materialize(
        candidate_pairs.selectExpr(
            "a", "b", "linked", "if(linked, NULL, array(one, other)) AS sides"
        )
    )


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``block`` into chunks of bounded size without splitting a block."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch["block"].to_numpy()
        if sum(map(len, buffer)) >= _CELLS_PER_CHUNK and (
            split_index := np.searchsorted(blocks, blocks[-1])
        ):
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_forward_neighbours(
    nodes: np.ndarray, home_indices: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs into the sorted ``nodes``: each home cell with its higher-id neighbours, one z-column at a time."""
    axis_offsets = range(-_NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS + 1)
    home_nodes = nodes[home_indices]
    for slot, x, y in product((0, 1), axis_offsets, axis_offsets):
        if (offset := ((slot * width + x) * width + y) * width) >= 0:
            starts = np.searchsorted(
                nodes, home_nodes + max(offset - _NEIGHBOUR_RADIUS_CELLS, 1)
            )
            counts = (
                np.searchsorted(
                    nodes, home_nodes + offset + _NEIGHBOUR_RADIUS_CELLS, "right"
                )
                - starts
            )
            output_starts = np.cumsum(counts) - counts
            yield np.repeat(home_indices, counts), np.repeat(
                starts - output_starts, counts
            ) + np.arange(counts.sum())


def _link_cells_in_chunk(
    chunk: pa.RecordBatch, width: int, max_km: float, max_micros: int
) -> pa.RecordBatch:
    """Link each cell to the smallest node in its local component, and append the unresolved pairs."""
    nodes, first_rows, node_indices = np.unique(
        chunk["node"].to_numpy(), return_index=True, return_inverse=True
    )
    home_indices = np.unique(node_indices[chunk["home"].to_numpy(False)])
    cell_boxes = chunk["side"].take(first_rows)

    def get_axis_arrays(field_name: str, suffix: str = "") -> list[np.ndarray]:
        return [
            cell_boxes.field(field_name).field(axis + suffix).to_numpy()
            for axis in AXES
        ]

    def is_within_threshold(gaps: Iterable[np.ndarray]) -> np.ndarray:
        t, x, y, z = gaps
        return (t <= max_micros) & (x * x + y * y + z * z <= max_km**2)

    ranges = list(
        zip(get_axis_arrays("bounds", "_low"), get_axis_arrays("bounds", "_high"))
    )
    endpoints = (get_axis_arrays("first"), get_axis_arrays("last"))
    has_interior_points = cell_boxes.field("bounds").field("points").to_numpy() > 2
    edges, unresolved_pairs = [], []
    for a, b in _iter_forward_neighbours(nodes, home_indices, width):
        is_candidate = is_within_threshold(
            np.maximum(np.maximum(low[a] - high[b], low[b] - high[a]), 0)
            for low, high in ranges
        )
        a, b = a[is_candidate], b[is_candidate]
        for left, right in product(endpoints, endpoints):
            is_linked = is_within_threshold(
                abs(left_coords[a] - right_coords[b])
                for left_coords, right_coords in zip(left, right)
            )
            edges.append([a[is_linked], b[is_linked]])
            a, b = a[~is_linked], b[~is_linked]
        unresolved_pairs.append(
            np.stack([a, b])[:, has_interior_points[a] | has_interior_points[b]]
        )

    labels = compute_component_labels(len(nodes), *np.concatenate(edges, axis=1))
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    pairs = np.concatenate(unresolved_pairs, axis=1)
    a, b = np.concatenate(
        [
            [labels[non_roots], non_roots],
            pairs[:, labels[pairs[0]] != labels[pairs[1]]],
        ],
        axis=1,
    )
    is_linked = np.arange(len(a)) < len(non_roots)
    left, right = (
        cell_boxes.take(pa.array(indices, mask=is_linked)) for indices in (a, b)
    )
    return pa.record_batch(
        {"a": nodes[a], "b": nodes[b], "linked": is_linked, "one": left, "other": right}
    )


def _filter_candidate_pairs(
    pairs: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Keep the box pairs (``one``, ``other``) that are ``linked`` by their endpoints or may still be linked."""
    endpoints_linked = " OR ".join(
        threshold.covers(left, right)
        for left in ("one.first", "one.last")
        for right in ("other.first", "other.last")
    )
    # Boxes of at most two points contain only their endpoints, so the endpoint check is exact for such pairs.
    return materialize(
        pairs.filter(threshold.may_cover("one.bounds", "other.bounds"))
        .selectExpr("*", f"{endpoints_linked} AS linked")
        .filter("linked OR one.bounds.points > 2 OR other.bounds.points > 2")
        .selectExpr("a", "b", "linked", "if(linked, NULL, array(one, other)) AS sides")
    )


def _search(
    points: DataFrame, unresolved_pairs: DataFrame, threshold: ProximityThreshold
) -> list[DataFrame]:
    """Split unresolved boxes until each node pair (``a``, ``b``) is linked or ruled out, and return the edges found."""
    edge_dfs = []
    while not (unresolved_pairs := materialize(unresolved_pairs)).isEmpty():
        boxes_to_split = (
            unresolved_pairs.selectExpr("inline(sides)")
            .select("box", "bounds")
            .distinct()
        )
        points = boxes.split(points, boxes_to_split, _SPLITS_PER_AXIS)
        children = points.groupBy("parent", "box").agg(*_box_aggregates())
        candidate_pairs = _filter_candidate_pairs(
            unresolved_pairs.selectExpr(
                "a", "b", "sides[0].box AS one_parent", "sides[1].box AS other_parent"
            )
            .join(
                children.selectExpr("parent AS one_parent", f"{_BOX_STRUCT} AS one"),
                "one_parent",
            )
            .join(
                children.selectExpr(
                    "parent AS other_parent", f"{_BOX_STRUCT} AS other"
                ),
                "other_parent",
            ),
            threshold,
        )
        edge_dfs.append(candidate_pairs.filter("linked").select("a", "b").distinct())
        unresolved_pairs = candidate_pairs.filter("NOT linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
    return edge_dfs


def _map_to_component(df: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Replace the node id in column ``name`` with its component id, if it has one."""
    joined = df.join(components.toDF(name, "component"), name, "left")
    return joined.withColumn(name, F.coalesce("component", name)).drop("component")
