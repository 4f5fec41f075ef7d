"""Periodic refresh of the dashboard tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql.streaming import StreamingQuery

from seismark.jobs.dashboard import refresh_dashboard
from seismark.settings import REFRESH_INTERVAL_SECONDS, DashboardSettings
from seismark.sources.batches import VersionedTables
from seismark.sources.events import StoredEvents
from seismark.sources.store import EventStore
from seismark.streaming.runner import start_timer


def start_refreshing(
    events: StoredEvents,
    store: EventStore,
    settings: DashboardSettings = DashboardSettings(),
    interval: float = REFRESH_INTERVAL_SECONDS,
    clock: Callable[[], datetime | None] = lambda: datetime.now(UTC),
    on_refresh: Callable[[VersionedTables], None] = lambda results: None,
    wait_for_table: bool = True,
) -> StreamingQuery:
    """Refresh the dashboard every ``interval`` seconds, so events and swarms age out even without new data.

    A refresh is skipped if ``clock`` returns None. If the event table is missing, the job waits
    for it, or fails when ``wait_for_table`` is False.
    """

    def refresh() -> None:
        if wait_for_table and not events.exists():
            return
        if (as_of := clock()) is not None:
            on_refresh(refresh_dashboard(events, store, as_of, settings))

    return start_timer(store.spark, refresh, interval)
