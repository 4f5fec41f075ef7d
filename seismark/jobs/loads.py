"""Batch jobs that load staged rows, archived snapshots and repaired messages into an event store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.operators import feed, repairs, staging
from seismark.operators.keys import filter_by_keys
from seismark.operators.validation import validate_events, filter_valid_events
from seismark.session import materialize
from seismark.sources.store import EventStore

LATEST_EVENTS = "latest_events"


def load_staged(
    store: EventStore, staged_df: DataFrame, loaded_at: datetime | None = None
) -> int:
    """Add each unseen id's first valid row, and quarantine events without time or position.

    Returns the number of rows added.
    """
    with store.writing() as writer:
        writer.create().quarantine(
            "staged", validate_events(staged_df).filter("action = 'quarantined'")
        )
        return writer.insert_if_absent(
            filter_valid_events(staged_df), staging.ARRIVAL, loaded_at
        )


def load_complete_batches(store: EventStore, staged_df: DataFrame) -> DataFrame:
    """Load only the batches in which every event is complete, and publish each batch's outcome.

    All batches are validated before any row is written, so no rollback is needed.
    """
    with store.writing() as writer:
        batch_status_df = materialize(staging.batch_verdicts(staged_df))
        new_events_df = materialize(
            writer.create().absent(
                staging.committed_rows(staged_df, batch_status_df), staging.ARRIVAL
            )
        )
        writer.insert(new_events_df)
    insert_counts_df = new_events_df.groupBy("batch_id").agg(
        F.count("*").alias("inserted")
    )
    return store.publish_table(
        "batch_outcomes",
        batch_status_df.join(insert_counts_df, "batch_id", "left").fillna(
            {"inserted": 0}
        ),
    )


def backfill(store: EventStore, snapshots_df: DataFrame) -> DataFrame:
    """Insert archived events missing from the table, and return them as stored.

    Unlike the publish job, this uses the first *complete* record of each event.
    """
    features_df = feed.explode_snapshot_features(snapshots_df)
    with store.writing() as writer:
        writer.create().quarantine("archive", feed.get_snapshot_rejects(features_df))
        valid_df = filter_valid_events(
            feed.filter_well_formed(features_df, feed.SNAPSHOT_ORDER)
        )
        new_events_df = materialize(writer.absent(valid_df, feed.SNAPSHOT_ORDER))
        writer.insert(new_events_df)
    return filter_by_keys(store.events.read(), new_events_df, ["event_id"])


def load_repaired(store: EventStore, rejects_df: DataFrame) -> int:
    """Insert missing events recovered from repairable quarantined messages, and return the number inserted."""
    with store.writing() as writer:
        return writer.create().insert_if_absent(
            repairs.repair_rejects(rejects_df), ["msg_offset"]
        )


def merge_revisions(
    store: EventStore, events_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Upsert the latest staged revisions into ``latest_events``, which is seeded from ``events_df``.

    The result is written as a new version, so the previous one stays readable even if the merge fails.
    """
    versions = store.results(LATEST_EVENTS)
    current_df = (
        events_df if versions.latest() is None else versions.read(LATEST_EVENTS)
    )
    return store.publish_table(
        LATEST_EVENTS, staging.merge_latest(current_df, staged_df)
    )
