"""Queries that build, publish and refresh the dashboard tables."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from seismark.jobs.dashboard import refresh_dashboard
from seismark.operators import dashboard, swarms, views
from seismark.operators.figures import KPI_COLUMNS
from seismark.plans import CAPTURE_CLOCK, new_store
from seismark.session import materialize
from seismark.settings import WINDOW_HOURS, DashboardSettings
from seismark.sources.batches import VersionedTables
from seismark.sources.captures import capture_path, read_capture
from seismark.sources.events import EventTable
from seismark.streaming.refresh import start_refreshing


def _read_event_window(
    spark: SparkSession, data_dir: str, as_of: datetime, hours: int
) -> DataFrame:
    return dashboard.trailing(read_capture(spark, data_dir, "quakes"), as_of, hours)


def events_in_window(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_CLOCK, hours: int = 24
) -> DataFrame:
    """List the events in the trailing window (24 hours by default), numbered newest first."""
    return dashboard.list_events(_read_event_window(spark, data_dir, as_of, hours))


def kpi_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_CLOCK
) -> DataFrame:
    """Compute the KPIs and their display labels for each of the four event windows."""
    events = read_capture(spark, data_dir, "quakes")
    return dashboard.compute_window_kpis(
        events, swarms.find_swarm_cells(events, as_of), as_of, WINDOW_HOURS
    )


def magnitude_histogram(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    hours: int = 168,
) -> DataFrame:
    """Count the last week's events in at most 28 magnitude bins, using a round-number bin width."""
    return dashboard.magnitude_histogram(
        _read_event_window(spark, data_dir, as_of, hours)
    )


def recent_events(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_CLOCK, hours: int = 24
) -> DataFrame:
    """Format the latest 100 events and publish them with the dashboard's column headings."""
    table = materialize(
        dashboard.build_recent_table(
            dashboard.latest_events(_read_event_window(spark, data_dir, as_of, hours))
        )
    )
    display_table = dashboard.apply_headings(table, dashboard.RECENT_HEADINGS)
    new_store(spark, "recent-events").publish_table("recent_events", display_table)
    return table


def recent_events_resorted(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_CLOCK, hours: int = 24
) -> DataFrame:
    """Compute the latest 100 events' sort positions for each displayed column, ascending and descending."""
    return dashboard.compute_sort_positions(
        dashboard.latest_events(_read_event_window(spark, data_dir, as_of, hours))
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a globe marker (colour, sizes, position and tooltip) for every stored event."""
    return dashboard.build_map_markers(read_capture(spark, data_dir, "quakes"))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    settings: DashboardSettings = DashboardSettings(),
) -> DataFrame:
    """Publish all dashboard tables, then read them back and return one row of validation metrics."""
    events = EventTable(spark, capture_path(data_dir, "quakes"))
    results = refresh_dashboard(events, new_store(spark, "dashboard"), as_of, settings)

    def aggregate_scalar(table: str, agg_expr: str) -> Column:
        return results.read(table).selectExpr(f"coalesce({agg_expr}, 0)").scalar()

    return results.read("figures").select(
        "state",
        *KPI_COLUMNS,
        aggregate_scalar("swarms", "count(*)").alias("active_swarms"),
        aggregate_scalar("markers", "count(*)").alias("marker_rows"),
        aggregate_scalar("histogram", "sum(event_count)").alias("histogram_total"),
        aggregate_scalar("recent", "count(*)").alias("recent_rows"),
        "updated_label",
    )


def periodic_view_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    after_minutes: Sequence[int] = (0, 30, 60, 360, 1440, 1500),
) -> DataFrame:
    """Run the periodic refresh on a simulated clock and return the KPIs published by each refresh."""
    refresh_times = iter(
        as_of + timedelta(minutes=minutes) for minutes in after_minutes
    )
    kpi_snapshots: list[DataFrame] = []
    finished = threading.Event()

    def snapshot_kpis(results: VersionedTables) -> None:
        # Materialize the KPIs now, because later refreshes expire this version.
        kpi_snapshots.append(
            materialize(
                results.read("figures").select("as_of", *KPI_COLUMNS, "active_swarms")
            )
        )
        if len(kpi_snapshots) == len(after_minutes):
            finished.set()

    refresh_query = start_refreshing(
        EventTable(spark, capture_path(data_dir, "quakes")),
        new_store(spark, "dashboard"),
        interval=0,
        clock=lambda: next(refresh_times, None),
        on_refresh=snapshot_kpis,
        wait_for_table=False,
    )
    try:
        while not finished.is_set():
            refresh_query.awaitTermination(0.1)
    finally:
        refresh_query.stop()
    return reduce(DataFrame.union, kpi_snapshots)


def view_replay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the KPIs of each past dashboard view and count its late-arriving events."""
    return views.replay_view_kpis(
        read_capture(spark, data_dir, "quakes"),
        read_capture(spark, data_dir, "dashboard_views"),
    )


def view_replay_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the swarm table of each past dashboard view."""
    return views.replay_view_swarms(
        read_capture(spark, data_dir, "quakes"),
        read_capture(spark, data_dir, "dashboard_views"),
    )
