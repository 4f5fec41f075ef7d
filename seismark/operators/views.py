"""Point-in-time replay of past dashboard views, using the rows ingested by the time of each view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS, with_cells
from seismark.functions.times import epoch_hour
from seismark.operators.figures import KPI_COLUMNS, figures
from seismark.operators.keys import join_lookup
from seismark.operators.swarms import (
    SWARM_METRICS,
    cell_columns_with_centre,
    swarm_aggregates,
)

_VISIBLE_CONDITION = "(ingested_at IS NULL OR ingested_at <= viewed_at)"

# Join key for events that were ingested before their event hour began, or have no ingestion time.
_ANY_HOUR_SENTINEL = -(2**62)


def _join_views_to_events(
    events: DataFrame, views: DataFrame, hours_col: str
) -> DataFrame:
    """Join each view to the events in its window that were visible or had occurred at view time.

    A window has no upper bound, but a future-dated event is only visible if it was ingested before its
    event time. All other events can therefore join on their hour, matching only the views that cover it.
    """
    windows = views.selectExpr(
        "*", f"viewed_at - make_dt_interval(0, {hours_col}) AS window_start"
    )
    covered_hours = F.sequence(epoch_hour("window_start"), epoch_hour("viewed_at"))
    view_hours = windows.withColumn(
        "hour", F.explode(F.array_append(covered_hours, F.lit(_ANY_HOUR_SENTINEL)))
    )
    # Collect the earliest window start as a literal so that predicate pushdown can skip older files.
    earliest_start = F.timestamp_micros(
        F.lit(windows.agg(F.min(F.unix_micros("window_start"))).first()[0]).cast(
            "bigint"
        )
    )
    hour = epoch_hour("event_time")
    recent_events = events.filter(F.col("event_time") >= earliest_start)
    event_hours = recent_events.withColumn(
        "hour",
        F.when(epoch_hour("ingested_at") >= hour, hour).otherwise(_ANY_HOUR_SENTINEL),
    )
    return join_lookup(event_hours, view_hours, ["hour"]).filter(
        "event_time >= window_start"
    )


def replay_view_kpis(events: DataFrame, views: DataFrame) -> DataFrame:
    """Recompute each view's KPIs, and count its late-arriving events as ``missed_events``."""
    view_kpis = (
        _join_views_to_events(events, views, "window_hours")
        .groupBy("view_id")
        .agg(
            *figures(_VISIBLE_CONDITION),
            F.expr(
                f"count_if(event_time <= viewed_at AND NOT {_VISIBLE_CONDITION}) AS missed_events"
            ),
        )
    )
    return (
        views.join(view_kpis, "view_id", "left")
        .select("view_id", *KPI_COLUMNS, "missed_events")
        .fillna({"total_events": 0, "missed_events": 0})
    )


def replay_view_swarms(events: DataFrame, views: DataFrame) -> DataFrame:
    """Recompute each view's swarm table using that view's timestamp, window, grid and threshold."""
    radius_km = F.col("radius_km")
    return (
        with_cells(
            _join_views_to_events(events, views, "swarm_hours").filter(
                _VISIBLE_CONDITION
            ),
            radius_km,
        )
        .groupBy("view_id", "radius_km", "min_events", *CELL_COLUMNS)
        .agg(*swarm_aggregates())
        .filter("event_count >= min_events")
        .select("view_id", *cell_columns_with_centre(radius_km), *SWARM_METRICS)
    )
