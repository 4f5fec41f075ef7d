"""Deduplicate overlapping feed polls and publish one message per event."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seismark.operators import feed
from seismark.operators.messages import payload
from seismark.session import run_writes_concurrently
from seismark.settings import POLL_INTERVAL_SECONDS
from seismark.sources.batches import BatchLog, BatchMetricsLog
from seismark.sources.folders import Folder
from seismark.sources.topics import Topic
from seismark.streaming.runner import validate_checkpoint_matches_log, start
from seismark.streaming.sieve import deduplicate_stream, sifted

logger = logging.getLogger(__name__)

# ``poll_id`` is a string instead when polls are read from files.
FEED_REJECT_SCHEMA = (
    "poll_id bigint, feature_index int, event_id string, reason string, raw_text string"
)

# SQL predicates for the report counters that depend only on a listing's reject reason.
_COUNTERS = {
    "failed_polls": f"reason IN {feed.POLL_ERRORS}",
    "listed": f"reason IS NULL OR reason NOT IN {feed.POLL_ERRORS}",
    "malformed": f"reason NOT IN {feed.POLL_ERRORS}",
}


class PublishReport(NamedTuple):
    """Metrics for one batch of polls. ``listed`` is the sum of ``malformed``, ``published`` and ``repeated``."""

    batch_id: int
    failed_polls: int
    listed: int
    malformed: int
    published: int
    repeated: int
    ids_seen: int


def open_publish_log(spark: SparkSession, checkpoint: str) -> BatchMetricsLog:
    """Open the checkpoint's metrics log, which holds the ``PublishReport`` for each batch."""
    return BatchMetricsLog(spark, f"{checkpoint}/counts", PublishReport._fields)


def start_publishing(
    polls: DataFrame,
    topic: Topic,
    quarantine_path: str,
    checkpoint: str,
    interval: float | None = POLL_INTERVAL_SECONDS,
    lineage_log: BatchLog | None = None,
) -> StreamingQuery:
    """Publish each id's first well-formed feature, and quarantine failed polls and malformed features.

    An event is published as first listed, even without a magnitude, and only once, even if an earlier poll
    arrives late. Seen ids survive restarts and never expire, so the state holds only ids. Batch metrics are
    recorded (see ``open_publish_log``). ``lineage_log`` records each published event's poll and feature index.
    """
    spark = polls.sparkSession
    quarantine = BatchLog(spark, quarantine_path, FEED_REJECT_SCHEMA)
    metrics = open_publish_log(spark, checkpoint)
    if not Folder(spark, checkpoint).exists() and topic.knows_batches():
        raise ValueError(
            f"The topic was filled under other progress than {checkpoint}; use that, or a new topic"
        )
    validate_checkpoint_matches_log(quarantine, checkpoint)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        previous_total = metrics.get(batch_id - 1).get("ids_seen", 0)
        with sifted(batch, feed.POLL_ORDER, _COUNTERS) as (
            events,
            rejects,
            event_count,
            reject_count,
            counts,
        ):
            duplicate_count = counts["listed"] - counts["malformed"] - event_count
            report = PublishReport(
                batch_id,
                **counts,
                published=event_count,
                repeated=duplicate_count,
                ids_seen=previous_total + event_count,
            )
            metrics.record(report._asdict())
            messages = events.select(
                *feed.POLL_ORDER, "event_id", payload().alias("payload")
            )
            writes = []
            if reject_count:
                writes.append(
                    partial(quarantine.append, batch_id, feed.rejected(rejects))
                )
            if event_count and lineage_log is not None:
                writes.append(
                    partial(
                        lineage_log.append,
                        batch_id,
                        events.select("event_id", *feed.POLL_ORDER),
                    )
                )
            if event_count and not topic.has_published(batch_id):
                writes.append(
                    partial(
                        topic.publish,
                        batch_id,
                        messages,
                        feed.POLL_ORDER,
                        previous_total,
                    )
                )
            run_writes_concurrently(batch.sparkSession, *writes)
        logger.info("%s", report)

    listings = deduplicate_stream(
        feed.get_poll_listings(polls), [*feed.POLL_ORDER, "reason", "raw_text"]
    )
    return start(listings, publish_batch, checkpoint, interval)
