"""Readers for stored events."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from seismark import schemas
from seismark.functions.times import as_utc, hours_before, utc_date
from seismark.session import empty_dataframe
from seismark.sources.folders import Folder

DATE_PREFIX = "event_date="


class TableReadiness(NamedTuple):
    """Result of a readiness check. ``states`` holds 'missing', 'empty' or 'ready' for each requested window."""

    states: list[str]
    stored_rows: int | None


class StoredEvents(ABC):
    """Base class for event tables backed by files or a database."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def count(self) -> int:
        """Return the number of events without loading them."""

    @abstractmethod
    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the thirteen stored columns, optionally filtered to events at or after ``since``."""

    @abstractmethod
    def snapshot(self, since: datetime) -> DataFrame:
        """Like ``read``, but every action sees the same rows, even during concurrent writes."""

    def readiness(self, windows: Sequence[tuple[datetime, int]]) -> TableReadiness:
        """Check each trailing window, given as (reference time, hours), for events without reading older data."""
        if not self.exists():
            return TableReadiness(["missing"] * len(windows), None)
        starts = [hours_before(*window) for window in windows]
        ready_flags = (
            self.read(since=min(starts))
            .agg(*(F.max("event_time") >= start for start in starts))
            .first()
        )
        return TableReadiness(
            ["ready" if is_ready else "empty" for is_ready in ready_flags], self.count()
        )


class EventTable(StoredEvents):
    """A Parquet event table, optionally partitioned by ``event_date``.

    Spark lists every file in a table before pruning partitions. Date-filtered reads therefore pass
    explicit partition paths to avoid listing the files of the entire history.
    """

    def __init__(self, spark: SparkSession, path: str, by_date: bool = False):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._by_date = by_date
        self._schema = schemas.STORED_EVENT_SCHEMA + (
            ", event_date date" if by_date else ""
        )

    def __str__(self) -> str:
        return self.folder.path

    def exists(self) -> bool:
        return self.folder.exists()

    def count(self) -> int:
        return self.read().count()

    def read(self, since: datetime | None = None) -> DataFrame:
        if since is None:
            return self._reader().parquet(self.folder.path).drop("event_date")
        start_date = as_utc(since).date()
        events = self._in_dates(lambda day: day >= start_date).filter(
            F.col("event_date") >= start_date
        )
        return events.filter(F.col("event_time") >= as_utc(since)).drop("event_date")

    def snapshot(self, since: datetime) -> DataFrame:
        # Files are immutable and listed once per read, so a read is already a snapshot.
        return self.read(since)

    def read_with_commits(
        self, partitions: Collection[str], file_pattern: str = "*"
    ) -> DataFrame:
        """Read the given date partitions, including the ``commit_id`` of the append that wrote each event."""
        reader = self.spark.read.schema(
            f"{schemas.STORED_EVENT_SCHEMA}, commit_id bigint"
        )
        return reader.parquet(
            *(f"{self.folder.path}/{name}" for name in partitions),
            pathGlobFilter=file_pattern,
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self._schema)

    def _in_dates(self, predicate: Callable[[date], bool]) -> DataFrame:
        """Read events, with ``event_date``, for the dates matching ``predicate``. May also include other dates."""
        if not self._by_date:
            return (
                self._reader()
                .parquet(self.folder.path)
                .withColumn("event_date", utc_date("event_time"))
            )
        paths = [
            f"{self.folder.path}/{name}"
            for name in date_folders(self.folder)
            if _may_match_date_filter(name, predicate)
        ]
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        return self._reader().option("basePath", self.folder.path).parquet(*paths)


def date_folders(folder: Folder) -> list[str]:
    """Return the sorted names of the date partition folders."""
    return sorted(name for name in folder.child_names() if name.startswith(DATE_PREFIX))


def _may_match_date_filter(folder_name: str, predicate: Callable[[date], bool]) -> bool:
    try:
        return predicate(date.fromisoformat(folder_name.removeprefix(DATE_PREFIX)))
    except ValueError:
        # Dates are not range-checked at ingestion, so the year may be outside Python's supported range.
        return True
