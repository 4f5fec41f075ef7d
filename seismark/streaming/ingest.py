"""Streaming ingestion of messages into the event table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seismark.operators import messages as codec
from seismark.operators.keys import materialize_with_size, exclude_existing_keys
from seismark.operators.validation import (
    QUARANTINE_REASONS,
    ConstraintViolation,
    normalize_events,
)
from seismark.schemas import EVENT_FIELDS
from seismark.session import cached, default_settings, run_writes_concurrently
from seismark.settings import INGEST_INTERVAL_SECONDS
from seismark.sources.batches import BatchLog, BatchMetricsLog
from seismark.sources.database import EventDatabase
from seismark.sources.folders import Folder
from seismark.sources.store import EventStore
from seismark.streaming.runner import (
    BULK_STATE_DEFAULTS,
    validate_checkpoint_matches_log,
    start,
)
from seismark.streaming.sieve import DeduplicatedBatch, deduplicate_stream, sifted

logger = logging.getLogger(__name__)

MESSAGE_REJECT_SCHEMA = "msg_offset bigint, sent_at timestamp, event_id string, reason string, action string, payload binary"

# Deduplicate rejected messages so that a redelivery is not quarantined again.
_MESSAGE_DEDUP_KEY = ("msg_offset", "sent_at", "payload")

# SQL predicates for the report counters that depend only on a message's reject reason.
_COUNTERS = {
    "received": "true",
    "dropped": f"reason NOT IN {QUARANTINE_REASONS}",
    "quarantined": f"reason IN {QUARANTINE_REASONS}",
}


class BatchReport(NamedTuple):
    """Message counts by outcome for one batch. ``received`` is the sum of the four outcomes."""

    batch_id: int
    received: int
    dropped: int
    quarantined: int
    duplicate: int
    inserted: int

    @classmethod
    def of(cls, batch_id: int, counts: Mapping[str, int], inserted: int) -> BatchReport:
        valid_count = counts["received"] - counts["dropped"] - counts["quarantined"]
        return cls(
            batch_id, **counts, duplicate=valid_count - inserted, inserted=inserted
        )


def log_report(report: BatchReport) -> None:
    logger.info("%s", report)


def open_ingest_log(spark: SparkSession, checkpoint: str) -> BatchMetricsLog:
    """Open the checkpoint's metrics log, which holds the ``BatchReport`` from each batch's first attempt."""
    return BatchMetricsLog(spark, f"{checkpoint}/counts", BatchReport._fields)


def start_ingestion(
    messages: DataFrame,
    target: EventStore | EventDatabase,
    quarantine_path: str,
    checkpoint: str,
    interval: float | None = INGEST_INTERVAL_SECONDS,
    strict: bool = False,
    on_batch: Callable[[BatchReport], None] = log_report,
    arrival: Sequence[str] = ("msg_offset",),
) -> StreamingQuery:
    """Insert the first valid version of each event in ``arrival`` order, creating the table if needed.

    Rejected messages are quarantined with their raw payload. With ``strict``, an event missing its time
    or position instead fails the batch before anything is written. Batch metrics are recorded (see
    ``open_ingest_log``), and ``on_batch`` is called after the writes and before the checkpoint commit.

    A database target deduplicates on its key. For an ``EventStore``, known ids are kept in streaming state,
    so the cost of a batch depends only on its size; the job is the store's exclusive writer until it stops.
    """
    spark = messages.sparkSession
    quarantine = BatchLog(spark, quarantine_path, MESSAGE_REJECT_SCHEMA)
    metrics = open_ingest_log(spark, checkpoint)
    validate_checkpoint_matches_log(quarantine, checkpoint)
    # Only rejected messages need their raw payload after decoding.
    envelope_columns = dict.fromkeys(["msg_offset", "sent_at", *arrival])
    validated = normalize_events(
        codec.with_reject_reason(codec.decode(messages))
    ).selectExpr(
        *envelope_columns,
        *EVENT_FIELDS,
        "reason",
        "if(reason IS NULL, NULL, payload) AS payload",
    )

    def enforce_strict_mode(batch_id: int, counts: Mapping[str, int]) -> None:
        if strict and counts["quarantined"]:
            raise ConstraintViolation(
                f"Batch {batch_id} has {counts['quarantined']} events without time or position"
            )

    def write_to_database(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            count_exprs = (
                f"count_if({predicate}) AS {name}"
                for name, predicate in _COUNTERS.items()
            )
            counts = batch.selectExpr(*count_exprs).first().asDict()
            enforce_strict_mode(batch_id, counts)
            if rejected_count := counts["dropped"] + counts["quarantined"]:
                quarantine.append(batch_id, codec.rejects(batch))
            events = batch.filter("reason IS NULL").select(*arrival, *EVENT_FIELDS)
            inserted_count = (
                target.insert_if_absent(events, arrival)
                if counts["received"] > rejected_count
                else 0
            )
        report = BatchReport.of(batch_id, counts, inserted_count)
        metrics.record(report._asdict())
        on_batch(report)

    def write_to_store(batch: DataFrame, batch_id: int) -> None:
        with sifted(batch, arrival, _COUNTERS) as deduplicated:
            enforce_strict_mode(batch_id, deduplicated.counts)
            new_events, new_event_count = id_index.unstored(batch_id, deduplicated)
            report = BatchReport.of(batch_id, deduplicated.counts, new_event_count)
            metrics.record(report._asdict())
            writes = (
                [partial(writer.append_unseen, new_events)] if new_event_count else []
            )
            if deduplicated.new_rejects:
                writes.append(
                    partial(
                        quarantine.append,
                        batch_id,
                        codec.to_rejects(deduplicated.rejects),
                    )
                )
            run_writes_concurrently(batch.sparkSession, *writes)
        id_index.note_written(batch_id)
        if report.received:
            on_batch(report)

    if isinstance(target, EventDatabase):
        target.create()
        return start(validated, write_to_database, checkpoint, interval)
    writer = target.as_writer()
    try:
        id_index = _IdIndex(writer.create(), checkpoint)
        with default_settings(
            spark, BULK_STATE_DEFAULTS if id_index.feeds_whole_table else {}
        ):
            query = start(
                deduplicate_stream(validated, _MESSAGE_DEDUP_KEY, id_index.seeds()),
                write_to_store,
                checkpoint,
                interval,
            )
    except BaseException:
        writer.lease.release()
        raise
    writer.lease.hold_while(lambda: query.isActive)
    return query


class _IdIndex:
    """Keeps the event ids in a job's streaming state in sync with the table.

    They can diverge only while the job is down: another job adds events, or a crash leaves a batch
    partially written. On restart, the state is seeded from a second stream of ids: the full table after
    another job's writes, or only the last commit after a crash, since a batch makes at most one commit.
    A replayed batch is checked against the table instead, because its input is already fixed.
    Otherwise the table is never read.
    """

    def __init__(self, writer: EventStore, checkpoint: str):
        spark = writer.spark
        checkpoint_dir = Folder(writer.spark, checkpoint)
        last_started, last_committed = (
            max(checkpoint_dir.child(log).numbered_children(), default=-1)
            for log in ("offsets", "commits")
        )
        self._table = writer.events
        self._in_step = checkpoint_dir.child("in-step")
        self._seeds = BatchLog(spark, f"{checkpoint}/seeds", "event_id string")
        was_in_sync = (
            self._in_step.child(writer.revision()).exists()
            and last_started <= last_committed + 1
        )
        is_stale = last_started > last_committed or not was_in_sync
        self._revision = writer.next_revision()
        self._seeded_in = (
            last_started + 1 if is_stale and not self._table.read().isEmpty() else -1
        )
        self.feeds_whole_table = self._seeded_in >= 0 and not was_in_sync
        if self._seeded_in >= 0:
            seed_events = (
                self._table.read()
                if self.feeds_whole_table
                else writer.commits.last_rows()
            )
            self._seeds.append(self._revision, seed_events.select("event_id"))
        self.note_written(-1)

    def seeds(self) -> DataFrame:
        return self._seeds.stream(bounded=False)

    def unstored(
        self, batch_id: int, deduplicated: DeduplicatedBatch
    ) -> tuple[DataFrame, int]:
        """Return the batch's new events that are not yet in the table, and their count."""
        if batch_id >= self._seeded_in or not deduplicated.new_events:
            return deduplicated.events, deduplicated.new_events
        missing = materialize_with_size(
            exclude_existing_keys(deduplicated.events, self._table.read(), ["event_id"])
        )
        return missing.table, missing.rows

    def note_written(self, batch_id: int) -> None:
        if batch_id == self._seeded_in:
            self._in_step.child(self._revision).create()
