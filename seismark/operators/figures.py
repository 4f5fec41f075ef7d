"""KPI aggregations: event count, maximum and average magnitude, and average depth."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName
from seismark.functions.times import as_utc, hours_before

KPI_COLUMNS = ("total_events", "strongest", "avg_magnitude", "avg_depth_km")

PARTIALS_SCHEMA = "total_events bigint, strongest double, magnitude_sum double, depth_sum double, depth_count bigint"


def figures(condition: str = "true") -> list[Column]:
    """Return aggregate expressions for the four KPIs over events that match the SQL ``condition``."""
    return [
        F.expr(f"count_if({condition}) AS total_events"),
        F.expr(f"max(magnitude) FILTER (WHERE {condition}) AS strongest"),
        F.expr(f"avg(magnitude) FILTER (WHERE {condition}) AS avg_magnitude"),
        F.expr(f"avg(depth_km) FILTER (WHERE {condition}) AS avg_depth_km"),
    ]


def aggregate_partial_kpis(
    events: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Compute partial aggregates per group, which can be merged into the KPIs of any union of groups."""
    return events.groupBy(*keys).agg(
        F.expr("count(*) AS total_events"),
        F.expr("max(magnitude) AS strongest"),
        F.expr("sum(magnitude) AS magnitude_sum"),
        F.expr("sum(depth_km) AS depth_sum"),
        F.expr("count(depth_km) AS depth_count"),
        *extra_aggs,
    )


def merge_partials(
    partials: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Roll up partial aggregates to the coarser grain given by ``keys``."""
    return partials.groupBy(*keys).agg(
        F.expr("coalesce(sum(total_events), 0) AS total_events"),
        F.expr("max(strongest) AS strongest"),
        F.expr("sum(magnitude_sum) AS magnitude_sum"),
        F.expr("sum(depth_sum) AS depth_sum"),
        F.expr("sum(depth_count) AS depth_count"),
        *extra_aggs,
    )


def final_kpi_columns() -> list[ColumnOrName]:
    """Return the four KPI columns derived from partial aggregates. Averages are over events, not groups."""
    return [
        "total_events",
        "strongest",
        F.expr("try_divide(magnitude_sum, total_events) AS avg_magnitude"),
        F.expr("try_divide(depth_sum, depth_count) AS avg_depth_km"),
    ]


def compute_kpis_from_hourly(
    hourly_partials: DataFrame,
    events: DataFrame,
    as_of: datetime,
    window_hours: Sequence[int],
) -> DataFrame:
    """Compute the KPIs of each trailing window from partial aggregates per ``hour_start``.

    Windows rarely start on an hour boundary. Raw ``events`` are only read for the interval before a
    window's first full hour, so a one-week window costs no more than a one-hour window.
    """
    hour_floor = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    hour_ceil = (
        hour_floor if hour_floor == as_utc(as_of) else hour_floor + timedelta(hours=1)
    )
    event_time = F.col("event_time")
    boundary_filters = {
        hours: (event_time >= hours_before(as_of, hours))
        & (event_time < hours_before(hour_ceil, hours))
        for hours in window_hours
    }
    boundary_window = F.coalesce(
        *(F.when(condition, hours) for hours, condition in boundary_filters.items())
    )
    boundary_partials = aggregate_partial_kpis(
        events.filter(reduce(or_, boundary_filters.values())),
        [boundary_window.alias("window_hours")],
    )

    exploded_windows = F.explode(F.lit(list(boundary_filters))).alias("window_hours")
    full_hour_partials = hourly_partials.select("*", exploded_windows).filter(
        F.col("hour_start")
        >= F.lit(hour_ceil) - F.make_dt_interval(hours=F.col("window_hours"))
    )
    empty_windows = events.sparkSession.range(1).select(exploded_windows)
    partials = (
        full_hour_partials.drop("hour_start")
        .unionByName(boundary_partials)
        .unionByName(empty_windows, allowMissingColumns=True)
    )
    return merge_partials(partials, ["window_hours"]).select(
        "window_hours", *final_kpi_columns()
    )
