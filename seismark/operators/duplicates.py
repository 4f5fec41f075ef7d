"""Detect duplicate events that two networks reported under different ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.operators import boxes
from seismark.operators.boxes import ProximityThreshold
from seismark.operators.keys import join_lookup, join_salted
from seismark.session import materialize

# Event ids are prefixed with the reporting network's code.
NETWORK_CODE_LENGTH = 2

CANDIDATES_PER_BOX = 16

# Dimensions of a box, and of the blocks that events and boxes are joined on, in multiples of the threshold.
_BOX_SIDE = 2.5
_BLOCK_SIDE = 6
_BLOCK_DURATION = 4

# Splitting by time lets an early match prune all later sub-boxes. A box only needs a spatial
# split when all of its points share one timestamp.
_SPLITS_PER_AXIS = {
    "t": "8",
    **dict.fromkeys(boxes.SPATIAL_AXES, "if(t_low = t_high, 2, 1)"),
}

# Field order matters: points compare by time, then id.
_POINT_STRUCT = "struct(t, event_id, x, y, z, magnitude, network)"
_MATCH_CONDITION = "point.network != event.network AND point < event"


def duplicate_candidates(
    events: DataFrame,
    max_km: float = 10,
    max_seconds: float = 2,
    head_points: int = CANDIDATES_PER_BOX,
) -> DataFrame:
    """Match each event to the earliest prior event from another network within ``max_km`` and ``max_seconds``.

    Each network's events are bucketed into small space-time boxes, and an event is compared with
    only the first ``head_points`` points of each nearby box, which is almost always the whole box.
    A box that overflows this limit is split and searched in the same way, but only for events
    that could still have an earlier match among its remaining points.
    """
    threshold = ProximityThreshold.of(max_km, max_seconds)
    all_points = _assign_boxes(boxes.to_points(events, "magnitude"), threshold)

    def join_candidates(
        candidates: DataFrame, pending_events: DataFrame | None
    ) -> DataFrame:
        if pending_events is None:
            return _join_by_block(all_points, candidates, threshold).selectExpr(
                "*", "NULL AS best"
            )
        return join_salted(pending_events, candidates, ["parent"])

    points, pending_events, match_dfs = all_points, None, []
    while True:
        first_points = materialize(_first_points_per_box(points, head_points + 1))
        candidates = first_points.filter("NOT is_copy").selectExpr(
            "parent", "point", f"{boxes.point_bounds_sql('point')} AS bounds"
        )
        pairs = join_candidates(candidates, pending_events)
        match_dfs.append(
            materialize(
                _get_earliest_matches(
                    pairs.filter(
                        f"{threshold.covers('point', 'event')} AND {_MATCH_CONDITION}"
                    )
                )
            )
        )

        overflow_boxes = first_points.filter(F.col("rank") > head_points).select(
            "box", "parent", "point"
        )
        if overflow_boxes.isEmpty():
            break
        overflow_points = join_lookup(points, overflow_boxes.select("box"), ["box"])
        overflow_bounds = materialize(
            overflow_points.groupBy("box")
            .agg(boxes.bounds())
            .join(overflow_boxes, "box")
        )
        unresolved = materialize(
            _filter_unresolved_pairs(
                join_candidates(overflow_bounds, pending_events),
                match_dfs[-1],
                threshold,
            )
        )
        if unresolved.isEmpty():
            break
        points = boxes.split(
            overflow_points,
            overflow_bounds.join(unresolved.select("box").distinct(), "box"),
            _SPLITS_PER_AXIS,
        )
        pending_events = unresolved.withColumnRenamed("box", "parent")

    earliest_matches = (
        match_dfs[0]
        if len(match_dfs) == 1
        else _get_earliest_matches(reduce(DataFrame.union, match_dfs))
    )
    return earliest_matches.selectExpr(
        "event.event_id AS event_id",
        "point.event_id AS same_as",
        "event.t - point.t AS gap_micros",
        "event.magnitude - point.magnitude AS magnitude_change",
    )


def _assign_boxes(points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    spatial_key_sql = ", ".join(
        f"floor({axis} / {_BOX_SIDE * threshold.km}D)" for axis in boxes.SPATIAL_AXES
    )
    return points.selectExpr(
        "*",
        f"left(event_id, {NETWORK_CODE_LENGTH}) AS network",
        f"concat_ws(',', floor(t / {threshold.micros}), {spatial_key_sql}, network) AS box",
        "'' AS parent",
    )


def _first_points_per_box(points: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` points per box. Each task applies the limit before the shuffle.

    ``is_copy`` flags a point with the same time and position as the previous one, which can never
    be the earliest match.
    """
    window = Window.partitionBy("box").orderBy("t", "event_id")
    coordinates = F.struct(*boxes.AXES)
    return (
        points.withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= limit)
        .withColumn("is_copy", coordinates.eqNullSafe(F.lag(coordinates).over(window)))
        .selectExpr("box", "parent", f"{_POINT_STRUCT} AS point", "rank", "is_copy")
    )


def _join_by_block(
    points: DataFrame, candidates: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Join each point, as ``event``, to the candidates whose ``bounds`` are within ``threshold`` of its block."""
    block_km = _BLOCK_SIDE * threshold.km
    block_micros = _BLOCK_DURATION * threshold.micros
    start_sql = f"bounds.t_low / {block_micros}"
    end_sql = f"(bounds.t_high + {threshold.micros}) / {block_micros}"
    candidates_by_block = boxes.explode_to_nearby_blocks(
        candidates, "bounds", threshold.km, block_km
    ).selectExpr(
        "*", f"explode(sequence(floor({start_sql}), floor({end_sql}))) AS block_t"
    )
    events_by_block = points.selectExpr(
        f"{_POINT_STRUCT} AS event",
        f"floor(t / {block_micros}) AS block_t",
        *(
            f"floor({axis} / {block_km}D) AS block_{axis}"
            for axis in boxes.SPATIAL_AXES
        ),
    )
    return join_salted(events_by_block, candidates_by_block, boxes.BLOCK_KEYS)


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("event.event_id")
        .agg(F.expr("min(struct(point, event)) AS match"))
        .select("match.event", "match.point")
    )


def _filter_unresolved_pairs(
    pairs: DataFrame, new_matches: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Keep event-box pairs where the box's last checked ``point`` precedes the event's best match, if any."""
    return (
        pairs.selectExpr(
            "*",
            "event.event_id AS event_id",
            f"{boxes.point_bounds_sql('event')} AS spot",
        )
        .filter(f"{threshold.may_cover('bounds', 'spot')} AND {_MATCH_CONDITION}")
        .join(
            new_matches.selectExpr("event.event_id AS event_id", "point AS just_found"),
            "event_id",
            "left",
        )
        .selectExpr("event", "box", "point", "least(best, just_found) AS best")
        .filter("best IS NULL OR point < best")
        .drop("point")
    )
