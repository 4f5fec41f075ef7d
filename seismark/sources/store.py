"""The event store: an insert-only event table in ``raw`` and published results in ``analytics``."""

from __future__ import annotations

import copy
import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark import schemas
from seismark.functions.times import as_utc, utc_date
from seismark.operators.keys import (
    first_per_key,
    materialize_with_size,
    exclude_existing_keys,
)
from seismark.operators.validation import REJECT_REASON_EXPR, is_valid
from seismark.session import default_settings
from seismark.sources.batches import BatchLog, VersionedTables
from seismark.sources.commits import Commit, CommitLog
from seismark.sources.compaction import Compaction
from seismark.sources.events import DATE_PREFIX, EventTable
from seismark.sources.folders import Folder
from seismark.sources.layout import ROWS_PER_FILE
from seismark.sources.leases import WriterLease

_EVENT_TABLE_PATH = "/raw/events"


class EventStore:
    """Manages all data that a deployment stores under ``root``.

    The files are the source of truth, so separate jobs do not need a shared metastore. For SQL access,
    the store is also registered in the session catalog as the namespaces ``<name>_raw`` and
    ``<name>_analytics``.

    Only one job at a time may write to the event table. A concurrent writer gets a
    ``WriterConflict`` before it modifies any file. Readers are never blocked.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root).path
        name = name or f"seismic_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}"
        self.raw_namespace = f"{name}_raw"
        self.analytics_namespace = f"{name}_analytics"
        self.table_name = f"{self.raw_namespace}.events"
        self.events = EventTable(spark, self.root + _EVENT_TABLE_PATH, by_date=True)
        self.commits = CommitLog(self.events, Folder(spark, f"{self.root}/raw/commits"))
        self.lease: WriterLease | None = None
        self._results: dict[str, VersionedTables] = {}
        self._revisions = Folder(spark, f"{self.root}/raw/revisions")

    @classmethod
    def holding(cls, spark: SparkSession, table_path: str) -> EventStore | None:
        """Return the store whose event table is at ``table_path``, or None if the path does not fit the layout."""
        path = Folder(spark, table_path).path
        return (
            cls(spark, path.removesuffix(_EVENT_TABLE_PATH))
            if path.endswith(_EVENT_TABLE_PATH)
            else None
        )

    def as_writer(self) -> EventStore:
        """Return a copy of this store that has exclusive write access until its ``lease`` is released."""
        writer = copy.copy(self)
        writer.lease = WriterLease(self.spark, f"{self.root}/raw/writers")
        try:
            writer._compaction().finish()
            writer._register(writer.commits.finish())
        except BaseException:
            writer.lease.release()
            raise
        return writer

    @contextmanager
    def writing(self) -> Iterator[EventStore]:
        """Hold the writer lease for the duration of a block. An existing lease is reused and not released."""
        writer = self if self.lease else self.as_writer()
        try:
            yield writer
        finally:
            if writer is not self:
                writer.lease.release()

    def revision(self) -> int:
        """Return the current revision number, which changes whenever a job starts adding events."""
        return max(self._revisions.numbered_children(), default=-1)

    def next_revision(self) -> int:
        """Increment and return the revision number to signal that events are about to be added."""
        revision = self.revision() + 1
        self._revisions.child(revision).create()
        return revision

    def create(self) -> EventStore:
        """Create the namespaces and the event table if they do not exist. Existing data is preserved."""
        self._create_namespace(self.raw_namespace, "raw")
        self._create_namespace(self.analytics_namespace, "analytics")
        self.events.folder.create()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schemas.STORED_EVENT_SCHEMA}, event_date date)
                USING parquet PARTITIONED BY (event_date) LOCATION :location""",
            {"name": self.table_name, "location": self.events.folder.path},
        )
        with default_settings(self.spark, {"spark.sql.hive.gatherFastStats": "false"}):
            self.spark.catalog.recoverPartitions(self.table_name)
        return self

    def load(self, stored_events: DataFrame) -> None:
        """Populate the empty table from a copy of an event table whose ids are already unique."""
        with self.writing() as writer:
            if not self.events.read().isEmpty():
                raise ValueError(
                    f"{self.table_name} already holds events; use insert_if_absent"
                )
            writer._append(stored_events, announce=True)

    def absent(self, events: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the first row, by ``order_by``, for each event id not currently in the table's files.

        Ids are checked against the whole table, because a revised event can fall in another date partition.
        """
        candidates = materialize_with_size(
            first_per_key(events, ["event_id"], order_by), ["event_id"]
        )
        return exclude_existing_keys(
            candidates.table, self.events.read(), ["event_id"], candidates.small
        )

    def insert(self, new_events: DataFrame, loaded_at: datetime | None = None) -> int:
        """Insert rows returned by ``absent`` within the same ``writing`` block; return the row count."""
        return self._append(_add_ingested_at(new_events, loaded_at), announce=True)

    def insert_if_absent(
        self,
        events: DataFrame,
        order_by: Sequence[str],
        loaded_at: datetime | None = None,
    ) -> int:
        """Insert validated ``events`` whose ids are not yet stored. Existing rows are never updated.

        The load is atomic and idempotent.
        """
        with self.writing() as writer:
            return writer.insert(writer.absent(events, order_by), loaded_at)

    def append_unseen(
        self, new_events: DataFrame, loaded_at: datetime | None = None
    ) -> None:
        """Append events known to be new, with the load time, without scanning the table. Requires the writer lease."""
        self._append(_add_ingested_at(new_events, loaded_at), announce=False)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Compact date partitions that have too many files; return the number of partitions rewritten."""
        with self.writing() as writer:
            num_rewritten = writer._compaction().run(rows_per_file)
        if self.spark.catalog.tableExists(self.table_name):
            self.spark.catalog.refreshTable(self.table_name)
        return num_rewritten

    def results(self, name: str, versions_to_keep: int = 3) -> VersionedTables:
        """Return the named set of result tables in the analytics layer."""
        if name not in self._results:
            self._results[name] = VersionedTables(
                self.spark, f"{self.root}/analytics/{name}", versions_to_keep
            )
        return self._results[name]

    def publish(self, name: str, tables: Mapping[str, DataFrame]) -> VersionedTables:
        """Replace a set of results, and point the analytics namespace at the new tables."""
        results = self.results(name)
        results.publish(tables)
        self._create_namespace(self.analytics_namespace, "analytics")
        for table, df in tables.items():
            entry = {
                "name": f"{self.analytics_namespace}.{table}",
                "location": results.path_of(table),
            }
            if self.spark.catalog.tableExists(entry["name"]):
                self.spark.sql(
                    "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", entry
                )
            else:
                self.spark.catalog.createTable(
                    entry["name"], entry["location"], "parquet", df.schema
                )
        return results

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a single table and read it back."""
        return self.publish(name, {name: df}).read(name)

    def quarantine(self, name: str, rejects: DataFrame) -> DataFrame:
        """Append the ``rejects`` not quarantined by earlier loads; return all rows quarantined under ``name``."""
        log = BatchLog(self.spark, self.quarantine_path(name), rejects.schema.toDDL())
        batch_ids = log.folder.numbered_children()
        log.append(
            max(batch_ids, default=-1) + 1,
            rejects.exceptAll(log.read()) if batch_ids else rejects,
        )
        return log.read()

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def progress_path(self, job: str) -> str:
        return f"{self.root}/progress/{job}"

    def _create_namespace(self, namespace: str, folder: str) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": namespace, "location": f"{self.root}/{folder}"},
        )

    def _append(self, events: DataFrame, announce: bool) -> int:
        if self.lease is None:
            raise RuntimeError("Events can only be added inside a writing block")
        self.lease.confirm()
        cast_exprs = (
            f"CAST({name} AS {data_type})"
            for name, data_type in schemas.STORED_TYPES.items()
        )
        error_expr = F.expr(
            f"raise_error('An event cannot be stored: ' || {REJECT_REASON_EXPR})"
        )
        events_with_date = events.selectExpr(*cast_exprs).withColumn(
            "event_date",
            F.when(is_valid(), utc_date("event_time")).otherwise(error_expr),
        )

        def before_commit() -> None:
            self.lease.confirm()
            if announce:
                self.next_revision()

        commit = self.commits.append(events_with_date, before_commit)
        self._register(commit)
        return commit.rows if commit else 0

    def _register(self, commit: Commit | None) -> None:
        """Register the date partitions written by ``commit`` in the catalog."""
        if commit and self.spark.catalog.tableExists(self.table_name):
            partitions = " ".join(
                f"PARTITION (event_date = '{name[len(DATE_PREFIX) :]}')"
                for name in commit.dates
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partitions}",
                {"name": self.table_name},
            )
            self.spark.catalog.refreshTable(self.table_name)

    def _compaction(self) -> Compaction:
        return Compaction(
            self.events,
            Folder(self.spark, f"{self.root}/raw/compactions"),
            self.lease.confirm,
        )


def _add_ingested_at(events: DataFrame, loaded_at: datetime | None) -> DataFrame:
    return events.withColumn(
        "ingested_at", F.lit(as_utc(loaded_at or datetime.now(UTC)))
    )
