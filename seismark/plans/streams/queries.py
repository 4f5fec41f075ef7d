"""Queries that run the streaming jobs against replayed captures.

Each query replays a capture in two chunks, stopping and restarting the job between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.documents import decode_utf8, with_parsed_json
from seismark.jobs import loads
from seismark.plans import CAPTURE_CLOCK, copy_event_store, new_store
from seismark.schemas import EVENT_FIELDS, EVENT_TYPES, to_ddl
from seismark.session import new_run_dir
from seismark.settings import SwarmRule
from seismark.sources.captures import CaptureReplay, read_capture
from seismark.sources.leases import WriterConflict
from seismark.sources.store import EventStore
from seismark.sources.topics import FolderTopic
from seismark.streaming.alerts import StrongAlerts
from seismark.streaming.delays import PublishDelays
from seismark.streaming.ingest import (
    BatchReport,
    open_ingest_log,
    log_report,
    start_ingestion,
)
from seismark.streaming.log_order import ExpiringDedup, Lateness
from seismark.streaming.publish import open_publish_log, start_publishing
from seismark.streaming.runner import TableJob, finish
from seismark.streaming.summaries import CellTotals, HourlyFigures, HourlyRollup
from seismark.streaming.swarms import SlidingSwarms, SwarmSessions
from seismark.streaming.system import catch_up

Job = TypeVar("Job", bound=TableJob)


def _run_until_caught_up(
    spark: SparkSession, data_dir: str, job_type: type[Job], *captures: str
) -> Job:
    run_dir = new_run_dir(spark, job_type.__name__)
    replays = [
        CaptureReplay(spark, data_dir, name, f"{run_dir}/inbox/{name}")
        for name in captures
    ]
    job = job_type(spark, f"{run_dir}/job")
    for _ in zip(*(replay.deliveries() for replay in replays)):
        finish(job.start(*(replay.inbox.stream() for replay in replays), interval=None))
    return job


def _replay_and_read(
    spark: SparkSession, data_dir: str, job_type: type[TableJob], *captures: str
) -> DataFrame:
    return _run_until_caught_up(spark, data_dir, job_type, *captures).read()


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly KPIs by event time over deduplicated events."""
    return _replay_and_read(spark, data_dir, HourlyFigures, "quake_messages")


def stream_window_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK - timedelta(minutes=20),
) -> DataFrame:
    """Compute KPIs for the four trailing windows from an hourly rollup, as of a mid-hour timestamp."""
    rollup = _run_until_caught_up(spark, data_dir, HourlyRollup, "quakes")
    return rollup.trailing(read_capture(spark, data_dir, "quakes"), as_of)


def stream_cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per grid cell from the staged batches."""
    return _replay_and_read(spark, data_dir, CellTotals, "staged_quakes")


def stream_sliding_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swarms in one-hour windows that slide every 15 minutes."""
    return _replay_and_read(spark, data_dir, SlidingSwarms, "quakes")


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per grid cell with a one-hour inactivity gap."""
    return _replay_and_read(spark, data_dir, SwarmSessions, "quakes")


def stream_strong_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when an event reaches magnitude 5, and again only for a higher magnitude band."""
    return _replay_and_read(spark, data_dir, StrongAlerts, "quake_messages")


def stream_expiring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by event ID with a 24-hour state TTL."""
    return _replay_and_read(spark, data_dir, ExpiringDedup, "quake_messages").select(
        "msg_offset", "event_id", "sent_at"
    )


def stream_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each allowed-lateness threshold would drop."""
    return _replay_and_read(spark, data_dir, Lateness, "quake_messages")


def stream_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match polls to messages to check whether each event was published within ten minutes."""
    return _replay_and_read(
        spark, data_dir, PublishDelays, "feed_polls", "quake_messages"
    )


def _publish_to_topic(
    spark: SparkSession, data_dir: str, store: EventStore
) -> FolderTopic:
    polls = CaptureReplay(spark, data_dir, "feed_polls", f"{store.root}/inbox")
    topic = FolderTopic(spark, f"{store.root}/published")
    quarantine = store.quarantine_path("feed")
    checkpoint = store.progress_path("publish")
    for _ in polls.deliveries():
        finish(
            start_publishing(
                polls.inbox.stream(), topic, quarantine, checkpoint, interval=None
            )
        )
    return topic


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per event from overlapping polls, and return the parsed messages."""
    topic = _publish_to_topic(spark, data_dir, new_store(spark, "publish"))
    payload_schema = to_ddl({**EVENT_TYPES, "event_time": "string"})
    return with_parsed_json(
        topic.read(), "message", decode_utf8(F.col("payload")), payload_schema
    ).select("message.*")


def _ingest(
    store: EventStore,
    topic: FolderTopic,
    on_batch: Callable[[BatchReport], None] = log_report,
) -> None:
    quarantine = store.quarantine_path("messages")
    checkpoint = store.progress_path("ingest")
    finish(
        start_ingestion(
            topic.stream(),
            store,
            quarantine,
            checkpoint,
            interval=None,
            on_batch=on_batch,
        )
    )


def _create_replay_topic(
    spark: SparkSession, data_dir: str, store: EventStore
) -> tuple[FolderTopic, Iterator[int]]:
    path = f"{store.root}/topic"
    return (
        FolderTopic(spark, path),
        CaptureReplay(spark, data_dir, "quake_messages", path).deliveries(),
    )


def _read_events_with_new_flag(
    spark: SparkSession, data_dir: str, store: EventStore
) -> DataFrame:
    original = read_capture(spark, data_dir, "quakes").selectExpr(
        "event_id", "false AS is_new"
    )
    return (
        store.events.read()
        .select(
            "event_id", "magnitude", "event_time", "latitude", "longitude", "depth_km"
        )
        .join(original, "event_id", "left")
        .fillna({"is_new": True})
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages into an empty event table, keeping each event's first valid version."""
    store = new_store(spark, "ingest")
    topic, chunks = _create_replay_topic(spark, data_dir, store)
    for _ in chunks:
        _ingest(store, topic)
    return store.events.read().select(*EVENT_FIELDS)


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: ingest into a populated table, fail right after a write, and restart.

    The first batch is checkpointed normally. The second is written but not checkpointed, so the
    restart must replay only that batch.
    """
    store = copy_event_store(spark, data_dir, "resume")
    topic, chunks = _create_replay_topic(spark, data_dir, store)
    interrupted_batches: list[BatchReport] = []

    def simulate_crash(report: BatchReport) -> None:
        interrupted_batches.append(report)
        raise InterruptedError(
            f"Recovery drill: stopping after the write of batch {report.batch_id}"
        )

    next(chunks)
    _ingest(store, topic)
    next(chunks)
    try:
        _ingest(store, topic, on_batch=simulate_crash)
    except StreamingQueryException:
        if not interrupted_batches:
            raise
    _ingest(store, topic)
    return _read_events_with_new_flag(spark, data_dir, store)


def stream_ingest_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a populated table, keeping its IDs in streaming state to avoid a scan per batch."""
    store = copy_event_store(spark, data_dir, "indexed")
    topic, chunks = _create_replay_topic(spark, data_dir, store)
    for _ in chunks:
        _ingest(store, topic)
    return _read_events_with_new_flag(spark, data_dir, store)


def overlapping_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that a batch load is rejected during ingestion, retry it afterwards, and return the table."""
    store = copy_event_store(spark, data_dir, "overlap")
    topic, chunks = _create_replay_topic(spark, data_dir, store)
    staged = read_capture(spark, data_dir, "staged_quakes")
    quarantine = store.quarantine_path("messages")
    checkpoint = store.progress_path("ingest")
    ingest_query = start_ingestion(
        topic.stream(), store, quarantine, checkpoint, interval=0.1
    )
    try:
        next(chunks)
        with suppress(WriterConflict):
            loads.load_staged(store, staged)
            raise RuntimeError("The load was let in beside the ingestion")
        next(chunks)
        ingest_query.processAllAvailable()
    finally:
        ingest_query.stop()

    ingested = store.events.read().selectExpr("event_id", "'messages' AS ingested")
    loads.load_staged(store, staged)
    original = read_capture(spark, data_dir, "quakes").selectExpr(
        "event_id", "'stored' AS original"
    )
    joined = (
        store.events.read()
        .join(original, "event_id", "left")
        .join(ingested, "event_id", "left")
    )
    source_expr = "coalesce(original, ingested, 'staged') AS source"
    return joined.selectExpr(
        "event_id", source_expr, "magnitude", "event_time", "latitude", "longitude"
    )


def stream_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish and ingest jobs, and sum the batch metrics logged by each."""
    store = copy_event_store(spark, data_dir, "counts")
    _publish_to_topic(spark, data_dir, store)
    topic, chunks = _create_replay_topic(spark, data_dir, store)
    for _ in chunks:
        _ingest(store, topic)

    def sum_counters(job_name: str, metrics: DataFrame) -> DataFrame:
        counters = [
            name for name in metrics.columns if name not in ("batch_id", "ids_seen")
        ]
        totals = metrics.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counters)
        )
        return totals.unpivot([], counters, "counter", "total").select(
            F.lit(job_name).alias("job"), "counter", "total"
        )

    publish_totals = sum_counters(
        "publish", open_publish_log(spark, store.progress_path("publish")).read()
    )
    return publish_totals.union(
        sum_counters(
            "ingest", open_ingest_log(spark, store.progress_path("ingest")).read()
        )
    )


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    rule: SwarmRule = SwarmRule(hours=24, min_events=3),
) -> DataFrame:
    """Run the pipeline end to end, from raw polls to the last day's swarms."""
    store = new_store(spark, "system")
    polls = CaptureReplay(spark, data_dir, "feed_polls", f"{store.root}/inbox")
    topic = FolderTopic(spark, f"{store.root}/topic")
    published = [
        catch_up(polls.inbox.stream(), topic, store, as_of, rule)
        for _ in polls.deliveries()
    ]
    return published[-1]
