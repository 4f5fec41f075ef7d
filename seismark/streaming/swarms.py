"""Streaming swarm detection over events that may arrive out of order.

Both tables grow with the event history, so they are stored as changelogs partitioned by day. Each
batch appends only its own changes, which are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark.functions.grid import CELL_COLUMNS, with_cells
from seismark.functions.times import epoch_day
from seismark.operators import activity
from seismark.operators.keys import last_per_key
from seismark.operators.swarms import swarm_aggregates
from seismark.settings import INGEST_INTERVAL_SECONDS, SwarmRule
from seismark.sources.batches import PartitionedLog
from seismark.streaming.runner import TableJob, start

_WINDOW_SCHEMA = """
    window_start timestamp, lat_cell bigint, lon_cell bigint, event_count bigint,
    max_magnitude double, avg_magnitude double, duration_minutes bigint
"""
_SESSION_SCHEMA = f"lat_cell bigint, lon_cell bigint, {activity.ACTIVITY_SCHEMA}"


class SlidingSwarms(TableJob):
    """Detects swarms in sliding windows that last ``rule.hours`` and start every ``slide_minutes``.

    Windows stay in state indefinitely to accept late events, unless ``max_late_days`` sets a watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: SwarmRule = SwarmRule(),
        slide_minutes: int = 15,
        max_late_days: int | None = None,
    ):
        super().__init__(spark, path)
        self._changes = PartitionedLog(
            spark, f"{path}/changes", _WINDOW_SCHEMA, _get_latest_windows
        )
        self._rule = rule
        self._slide_minutes = slide_minutes
        self._max_late_days = max_late_days

    def start(
        self, events: DataFrame, interval: float | None = INGEST_INTERVAL_SECONDS
    ) -> StreamingQuery:
        if self._max_late_days is not None:
            events = events.withWatermark("event_time", f"{self._max_late_days} days")
        window = F.window(
            "event_time", f"{self._rule.hours} hours", f"{self._slide_minutes} minutes"
        )
        swarms = (
            with_cells(events, self._rule.radius_km)
            .groupBy(window, *CELL_COLUMNS)
            .agg(*swarm_aggregates())
            .filter(F.col("event_count") >= self._rule.min_events)
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )

        def append_changes(changes: DataFrame, batch_id: int) -> None:
            self._changes.append(batch_id, changes, epoch_day("window_start"))

        return start(
            swarms, append_changes, self.checkpoint, interval, self._changes.has
        )

    def read(self) -> DataFrame:
        return _get_latest_windows(self._changes.read())


def _get_latest_windows(changes: DataFrame) -> DataFrame:
    """Return the latest row per window and cell. ``event_count`` only increases, so the highest is the latest."""
    return last_per_key(changes, ["window_start", *CELL_COLUMNS], ["event_count"])


class SwarmSessions(TableJob):
    """Sessionizes events per cell, ending a session after an inactivity gap longer than ``rule.hours``.

    Spark's session windows do not support update mode, and either drop late events or rewrite all
    sessions in every batch. Here each batch writes partial sessions for its own events, split at midnight.
    Partial sessions can be merged in any order, so a late batch does not need to read earlier ones, and
    a cell that has been active for years costs no more than a new one.
    """

    def __init__(self, spark: SparkSession, path: str, rule: SwarmRule = SwarmRule()):
        super().__init__(spark, path)
        self._pieces = PartitionedLog(
            spark, f"{path}/pieces", _SESSION_SCHEMA, self._merged_by_day
        )
        self._rule = rule
        self._gap_seconds = rule.hours * 3600

    def start(
        self, events: DataFrame, interval: float | None = INGEST_INTERVAL_SECONDS
    ) -> StreamingQuery:
        cell_events = with_cells(events, self._rule.radius_km).select(
            *CELL_COLUMNS, "event_time", "magnitude"
        )
        return start(
            cell_events, self._extend, self.checkpoint, interval, self._pieces.has
        )

    def read(self) -> DataFrame:
        """Return the sessions with at least ``rule.min_events`` events, including open sessions."""
        sessions = activity.sessionize(
            self._merged_by_day(self._pieces.read()), CELL_COLUMNS, self._gap_seconds
        )
        return sessions.filter(
            F.col("event_count") >= self._rule.min_events
        ).selectExpr(
            *CELL_COLUMNS,
            "first_time",
            "last_time",
            "event_count",
            "max_magnitude",
            activity.AVG_MAGNITUDE_EXPR,
        )

    def _extend(self, events: DataFrame, batch_id: int) -> None:
        self._pieces.append(
            batch_id,
            self._merged_by_day(activity.aggregate_hourly_activity(events)),
            epoch_day("first_time"),
        )

    def _merged_by_day(self, partial_sessions: DataFrame) -> DataFrame:
        with_day = partial_sessions.withColumn("day", epoch_day("first_time"))
        return activity.sessionize(
            with_day, [*CELL_COLUMNS, "day"], self._gap_seconds
        ).drop("day")
