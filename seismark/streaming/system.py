"""Pipeline stages that process all available input and then stop."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.documents import decode_utf8, with_parsed_json
from seismark.functions.times import hours_before, parse_iso_timestamp
from seismark.operators import swarms
from seismark.schemas import EVENT_TYPES, MESSAGE_SCHEMA, to_ddl
from seismark.settings import SwarmRule
from seismark.sources.batches import BatchLog
from seismark.sources.intake import FeedFileIntake, MessageFiles
from seismark.sources.store import EventStore
from seismark.sources.topics import FolderTopic, Topic
from seismark.streaming.backlog import SortedBacklog
from seismark.streaming.ingest import start_ingestion
from seismark.streaming.publish import start_publishing
from seismark.streaming.runner import finish


def feed_files(
    folder: str, store: EventStore, batch_bytes: int | None = None
) -> FeedFileIntake:
    """Return the store's file intake for feed responses."""
    return FeedFileIntake(
        store.spark, folder, store.progress_path("feed-files"), batch_bytes
    )


def message_files(
    folder: str, store: EventStore, batch_bytes: int | None = None
) -> MessageFiles:
    """Return the store's file intake for saved messages."""
    return MessageFiles(
        store.spark, folder, store.progress_path("topic-files"), batch_bytes
    )


def read_intake_ledger(store: EventStore) -> DataFrame:
    """Return all files processed by the store's intakes, with ``source`` set to 'feed' or 'topic'."""
    feed_ledger, topic_ledger = (
        intake_cls.ledger_at(
            store.spark, store.progress_path(f"{source}-files")
        ).select(F.lit(source).alias("source"), "*")
        for source, intake_cls in (("feed", FeedFileIntake), ("topic", MessageFiles))
    )
    return feed_ledger.union(topic_ledger)


def ingest_message_files(
    folder: str, store: EventStore, batch_bytes: int | None = None
) -> None:
    """Ingest events from the new message files in ``folder``."""
    intake = message_files(folder, store, batch_bytes)
    intake.catch_up()
    quarantine_path = store.quarantine_path("messages-files")
    checkpoint = store.progress_path("ingest-files")
    finish(
        start_ingestion(
            intake.stream(),
            store,
            quarantine_path,
            checkpoint,
            None,
            arrival=intake.ARRIVAL,
        )
    )


def ingest_restored_topic(folder: str, store: EventStore) -> None:
    """Ingest events from a topic's new Parquet files in offset order, regardless of file layout."""
    checkpoint = store.progress_path("ingest")
    backlog = SortedBacklog(
        BatchLog(store.spark, folder, MESSAGE_SCHEMA),
        ["msg_offset"],
        f"{checkpoint}-sorted/topic",
    )
    backlog.start()
    finish(
        start_ingestion(
            backlog.stream(), store, store.quarantine_path("messages"), checkpoint, None
        )
    )


def publish_documents(
    folder: str, topic: FolderTopic, store: EventStore, batch_bytes: int | None = None
) -> DataFrame:
    """Publish events from the new feed response files in ``folder``.

    Returns every event published so far, read back from the topic, with its source ``file_name``
    and ``feature_index``.
    """
    intake = feed_files(folder, store, batch_bytes)
    intake.catch_up()
    checkpoint = store.progress_path("publish-documents")
    polls = intake.stream()
    lineage_log = BatchLog(
        store.spark,
        f"{checkpoint}/origins",
        "event_id string, poll_id string, feature_index int",
    )
    finish(
        start_publishing(
            polls,
            topic,
            store.quarantine_path("documents"),
            checkpoint,
            None,
            lineage_log,
        )
    )
    published = with_parsed_json(
        topic.read(),
        "event",
        decode_utf8(F.col("payload")),
        to_ddl({**EVENT_TYPES, "event_time": "string"}),
    )
    events = published.select("event.*").withColumn(
        "event_time", parse_iso_timestamp(F.col("event_time"))
    )
    return (
        lineage_log.read()
        .withColumnRenamed("poll_id", "file_name")
        .join(events, "event_id")
    )


def catch_up(
    polls: DataFrame,
    topic: Topic,
    store: EventStore,
    as_of: datetime,
    rule: SwarmRule = SwarmRule(),
) -> DataFrame:
    """Run each stage on the data received since its last run, and return the published swarms."""
    finish(
        start_publishing(
            polls,
            topic,
            store.quarantine_path("feed"),
            store.progress_path("publish"),
            None,
        )
    )
    finish(
        start_ingestion(
            topic.stream(),
            store,
            store.quarantine_path("messages"),
            store.progress_path("ingest"),
            None,
        )
    )
    recent_events = store.events.read(since=hours_before(as_of, rule.hours))
    active_swarms = swarms.sort_by_size(
        swarms.detect_swarms(recent_events, as_of, rule)
    )
    return store.publish_table("active_swarms", active_swarms)
