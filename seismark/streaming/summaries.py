"""Summary tables maintained incrementally from a stream, counting each event once.

Streaming state tracks which ids have been counted. The summary is small, with one row per hour
or per cell, and each batch merges in its new events to produce the next version.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seismark.functions.grid import CELL_COLUMNS, with_cells
from seismark.functions.times import epoch_hour, hour_start
from seismark.operators import figures
from seismark.operators.activity import (
    ACTIVITY_SCHEMA,
    AVG_MAGNITUDE_EXPR,
    to_activity,
    merge_activity,
)
from seismark.operators.messages import decode_valid_messages
from seismark.operators.staging import ARRIVAL
from seismark.operators.validation import normalize_events, filter_valid_events
from seismark.settings import INGEST_INTERVAL_SECONDS, WINDOW_HOURS
from seismark.sources.batches import VersionedTables
from seismark.streaming.runner import TableJob, deduplicate_by_arrival, start


class _SummaryJob(TableJob):
    """A job that merges each batch's new events into a small summary table."""

    _schema: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._versions = VersionedTables(spark, f"{path}/versions")

    @abstractmethod
    def _new_events(self, stream: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _merged(self, summary: DataFrame, events: DataFrame) -> DataFrame: ...

    def _summary(self) -> DataFrame:
        return self._versions.read("summary", self._schema)

    def start(
        self, stream: DataFrame, interval: float | None = INGEST_INTERVAL_SECONDS
    ) -> StreamingQuery:
        def merge_batch(events: DataFrame, batch_id: int) -> None:
            self._versions.publish(
                {"summary": self._merged(self._summary(), events)}, batch_id
            )

        return start(
            self._new_events(stream),
            merge_batch,
            self.checkpoint,
            interval,
            self._versions.has,
        )


class HourlyRollup(_SummaryJob):
    """Aggregates KPIs per event-time hour from a stream of stored events.

    Their ids are already unique, so this job needs no state besides the summary. Stream a live table
    through ``TableChangeFeed`` rather than a file source, which would treat compacted files as new data.
    """

    _schema = f"hour_start timestamp, {figures.PARTIALS_SCHEMA}"

    def _new_events(self, stream: DataFrame) -> DataFrame:
        return stream.select("event_time", "magnitude", "depth_km")

    def _merged(self, summary: DataFrame, events: DataFrame) -> DataFrame:
        partials = figures.aggregate_partial_kpis(
            events, [hour_start(epoch_hour("event_time")).alias("hour_start")]
        )
        return figures.merge_partials(partials.unionByName(summary), ["hour_start"])

    def read(self) -> DataFrame:
        return self._summary().select("hour_start", *figures.final_kpi_columns())

    def trailing(
        self,
        events: DataFrame,
        as_of: datetime,
        window_hours: Sequence[int] = WINDOW_HOURS,
    ) -> DataFrame:
        """Compute trailing-window KPIs, reading less than an hour of the underlying ``events`` per window."""
        return figures.compute_kpis_from_hourly(
            self._summary(), events, as_of, window_hours
        )


class HourlyFigures(HourlyRollup):
    """Builds the hourly rollup directly from a message stream, using each event's first valid message."""

    def _new_events(self, stream: DataFrame) -> DataFrame:
        events = normalize_events(decode_valid_messages(stream, ["depth_km"]))
        projected = events.select(
            "event_id", "msg_offset", "event_time", "magnitude", "depth_km"
        )
        return deduplicate_by_arrival(projected, "event_id", ["msg_offset"])


class CellTotals(_SummaryJob):
    """Aggregates all-time activity per grid cell from a stream of staged rows."""

    _schema = f"lat_cell bigint, lon_cell bigint, {ACTIVITY_SCHEMA}"

    def _new_events(self, stream: DataFrame) -> DataFrame:
        projected = with_cells(filter_valid_events(stream)).select(
            "event_id", *ARRIVAL, *CELL_COLUMNS, "event_time", "magnitude"
        )
        return deduplicate_by_arrival(projected, "event_id", ARRIVAL)

    def _merged(self, summary: DataFrame, events: DataFrame) -> DataFrame:
        return merge_activity(
            to_activity(events, CELL_COLUMNS).unionByName(summary), CELL_COLUMNS
        )

    def read(self) -> DataFrame:
        return self._summary().selectExpr(
            *CELL_COLUMNS,
            "event_count",
            "max_magnitude",
            AVG_MAGNITUDE_EXPR,
            "first_time",
            "last_time",
        )
