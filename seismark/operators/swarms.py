"""Detect swarms: grid cells with many events in a trailing window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName
from seismark.functions.grid import CELL_COLUMNS, cell_centre, with_cells
from seismark.functions.numbers import round_to_one_decimal
from seismark.functions.times import HOUR_MICROS, as_utc, minutes_between
from seismark.operators.dashboard import trailing
from seismark.operators.keys import join_lookup
from seismark.operators.ordering import OrderedGroups, number_rows
from seismark.settings import SwarmRule

METRES_PER_KM = 1000

SWARM_METRICS = ("event_count", "max_magnitude", "avg_magnitude", "duration_minutes")

# The swarm report's columns and their headings.
REPORT_HEADINGS = {
    "latitude": "Lat",
    "longitude": "Lon",
    "event_count": "Events",
    "max_magnitude": "Max M",
    "avg_magnitude": "Avg M",
    "duration_minutes": "Duration (min)",
}


def swarm_aggregates() -> list[Column]:
    """Return the aggregate expressions for the swarm metrics, rounded for display."""
    return [
        F.expr("count(*) AS event_count"),
        round_to_one_decimal(F.max("magnitude")).alias("max_magnitude"),
        round_to_one_decimal(F.avg("magnitude")).alias("avg_magnitude"),
        minutes_between(F.min("event_time"), F.max("event_time")).alias(
            "duration_minutes"
        ),
    ]


def cell_columns_with_centre(radius_km: int | Column) -> list[ColumnOrName]:
    """Return the cell index columns followed by the ``latitude`` and ``longitude`` of the cell centre."""
    return [
        *CELL_COLUMNS,
        cell_centre("lat_cell", radius_km).alias("latitude"),
        cell_centre("lon_cell", radius_km).alias("longitude"),
    ]


def _trailing_events_with_cells(
    events: DataFrame, as_of: datetime, rule: SwarmRule
) -> DataFrame:
    return with_cells(trailing(events, as_of, rule.hours), rule.radius_km)


def find_swarm_cells(
    events: DataFrame, as_of: datetime, rule: SwarmRule = SwarmRule()
) -> DataFrame:
    """Return the cells of active swarms without the full metrics, for callers that only count them."""
    return (
        _trailing_events_with_cells(events, as_of, rule)
        .groupBy(*CELL_COLUMNS)
        .count()
        .filter(F.col("count") >= rule.min_events)
    )


def detect_swarms(
    events: DataFrame, as_of: datetime, rule: SwarmRule = SwarmRule()
) -> DataFrame:
    """Return one row per active swarm, with its cell, cell centre and metrics."""
    return (
        _trailing_events_with_cells(events, as_of, rule)
        .groupBy(*CELL_COLUMNS)
        .agg(*swarm_aggregates())
        .filter(F.col("event_count") >= rule.min_events)
        .select(*cell_columns_with_centre(rule.radius_km), *SWARM_METRICS)
    )


def _size_order() -> list[ColumnOrName]:
    return [F.desc("event_count"), *CELL_COLUMNS]


def sort_by_size(swarms: DataFrame) -> DataFrame:
    """Sort swarms by descending event count, breaking ties from south to north, then west to east."""
    return swarms.orderBy(_size_order())


def rank_by_size(swarms: DataFrame) -> DataFrame:
    """Add each swarm's 1-based ``position`` in the order used by ``sort_by_size``."""
    return number_rows(swarms, _size_order())


def with_zone_radius(swarms: DataFrame, rule: SwarmRule) -> DataFrame:
    """Add the radius in metres of the circle drawn around each swarm, equal to the side length of its cell."""
    return swarms.withColumn(
        "swarm_radius", F.lit(rule.radius_km * METRES_PER_KM).cast("bigint")
    )


def members(
    events: DataFrame, as_of: datetime, rule: SwarmRule = SwarmRule()
) -> DataFrame:
    """Return the events of all active swarms, each with its sequence number within its swarm."""
    recent_events = _trailing_events_with_cells(events, as_of, rule).select(
        "event_id", *CELL_COLUMNS, "magnitude", "event_time"
    )
    swarms = (
        recent_events.groupBy(*CELL_COLUMNS)
        .agg(
            F.expr("count(*) AS swarm_events"),
            F.expr(
                "min_by(event_id, struct(-magnitude, event_time, event_id)) AS strongest_id"
            ),
        )
        .filter(F.col("swarm_events") >= rule.min_events)
    )
    return (
        OrderedGroups.of(
            join_lookup(recent_events, swarms, CELL_COLUMNS),
            CELL_COLUMNS,
            ["event_time", "event_id"],
        )
        .accumulate(sums={"earlier": F.lit(1)}, maxima={"previous_time": "event_time"})
        .result()
        .selectExpr(
            *recent_events.columns,
            "swarm_events",
            "earlier + 1 AS sequence_no",
            "unix_micros(event_time) - unix_micros(previous_time) AS micros_since_previous",
            "event_id = strongest_id AS is_strongest",
        )
    )


def sweep_parameters(
    events: DataFrame,
    as_of: datetime,
    radii_km: Sequence[int],
    max_hours: int,
    thresholds: range,
) -> DataFrame:
    """Count swarms and their events for every combination of radius, window (1 to ``max_hours``) and threshold.

    The events are scanned once. One aggregation counts each cell for all windows, and the cells are then
    grouped by event count, so thousands of combinations are derived from one small histogram.
    """
    min_threshold = min(thresholds)
    max_threshold = max(thresholds)
    radius_km = F.explode(
        F.expr(f"array({', '.join(f'{km:d}' for km in radii_km)})")
    ).alias("radius_km")
    age_hours = (
        F.unix_micros(F.lit(as_utc(as_of))) - F.unix_micros("event_time")
    ) / HOUR_MICROS
    events_with_age = trailing(events, as_of, max_hours).select(
        "latitude", "longitude", age_hours.alias("age_hours"), radius_km
    )
    window_counts_sql = ", ".join(
        f"count_if(age_hours <= {hours})" for hours in range(1, max_hours + 1)
    )
    size_histogram = (
        with_cells(events_with_age, F.col("radius_km"))
        .groupBy("radius_km", *CELL_COLUMNS)
        .agg(F.expr(f"array({window_counts_sql}) AS counts"))
        .filter(f"element_at(counts, -1) >= {min_threshold}")
        .selectExpr("radius_km", "posexplode(counts) AS (window_index, events)")
        .filter(f"events >= {min_threshold}")
        .groupBy(
            "radius_km",
            "window_index",
            F.expr(f"CAST(least(events, {max_threshold}) AS int) AS reach"),
        )
        .agg(F.expr("count(*) AS cells"), F.expr("sum(events) AS events"))
    )
    zero_filled_grid = (
        events.sparkSession.range(max_hours)
        .select(radius_km, F.expr("CAST(id AS int) AS window_index"))
        .selectExpr("*", f"{max_threshold} AS reach", "0L AS cells", "0L AS events")
    )
    return (
        size_histogram.unionByName(zero_filled_grid)
        .selectExpr(
            "*",
            f"explode(sequence({min_threshold}, reach, {thresholds.step})) AS min_events",
        )
        .groupBy("radius_km", F.expr("window_index + 1 AS swarm_hours"), "min_events")
        .agg(F.expr("sum(cells) AS swarm_count"), F.expr("sum(events) AS swarm_events"))
    )
