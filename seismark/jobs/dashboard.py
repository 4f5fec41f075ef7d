"""Batch job that publishes the dashboard tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from seismark.functions.times import as_utc, hours_before
from seismark.operators import dashboard, swarms
from seismark.session import cached
from seismark.settings import DashboardSettings
from seismark.sources.batches import VersionedTables
from seismark.sources.events import StoredEvents
from seismark.sources.store import EventStore

DASHBOARD_DATASET = "dashboard"


class EventTableMissing(RuntimeError):
    """Raised when a refresh is attempted before the event table exists."""


def refresh_dashboard(
    events: StoredEvents,
    store: EventStore,
    as_of: datetime,
    settings: DashboardSettings = DashboardSettings(),
) -> VersionedTables:
    """Replace the five dashboard tables in the store's analytics area, all computed for the same ``as_of``.

    Empty windows are published too, so stale results are always replaced.
    """
    if not events.exists():
        raise EventTableMissing(f"No event table at {events}")
    rule = settings.swarms
    recent_df = events.snapshot(
        since=hours_before(as_of, max(settings.window_hours, rule.hours))
    )
    window_df = dashboard.trailing(recent_df, as_of, settings.window_hours)
    swarms_df = swarms.detect_swarms(recent_df, as_of, rule)
    kpis_df = dashboard.compute_window_kpis(
        recent_df, swarms_df, as_of, [settings.window_hours]
    )
    metadata_cols = {
        "as_of": F.lit(as_utc(as_of)),
        "state": F.expr("if(total_events > 0, 'ready', 'empty')"),
        "updated_label": F.lit(f"{as_utc(as_of):%H:%M}"),
    }
    tables = {
        "figures": kpis_df.withColumns(metadata_cols),
        "swarms": swarms.with_zone_radius(swarms.sort_by_size(swarms_df), rule),
        "histogram": dashboard.magnitude_histogram(window_df, settings.max_bins),
        "markers": dashboard.build_map_markers(window_df),
        "recent": dashboard.build_recent_table(
            dashboard.latest_events(window_df, settings.recent_rows)
        ),
    }
    with cached(swarms_df):
        return store.publish(DASHBOARD_DATASET, tables)
