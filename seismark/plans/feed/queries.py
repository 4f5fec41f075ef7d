"""Queries that flatten the feed and audit its collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark.jobs import loads
from seismark.operators import feed, feed_audit, revisions
from seismark.plans import copy_event_store, new_store
from seismark.schemas import EVENT_FIELDS
from seismark.sources.captures import read_capture


def _read_archived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.explode_snapshot_features(read_capture(spark, data_dir, "feed_archive"))


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every well-formed feature of the archived snapshots into the twelve event fields."""
    return feed.filter_well_formed(
        _read_archived_features(spark, data_dir), feed.SNAPSHOT_ORDER
    )


def feed_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the overlapping snapshots, keeping the first-seen version of each event."""
    return feed.get_first_seen_events(
        _read_archived_features(spark, data_dir), feed.SNAPSHOT_ORDER
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed polls and malformed features with their raw text, and return the reject reasons."""
    rejects = feed.get_poll_rejects(read_capture(spark, data_dir, "feed_polls"))
    return new_store(spark, "feed").quarantine("feed", rejects).drop("raw_text")


def feed_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new events and the cumulative distinct events for each poll."""
    return feed_audit.count_new_ids_per_poll(
        read_capture(spark, data_dir, "feed_polls")
    )


def feed_restart_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that each collector run would send if a restart cleared its set of seen ids."""
    return feed_audit.count_restart_duplicates(
        read_capture(spark, data_dir, "feed_polls")
    )


def feed_listing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between event time and first appearance in the feed, per day."""
    return feed_audit.compute_listing_lag(read_capture(spark, data_dir, "feed_polls"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a collector run received no usable response."""
    return feed_audit.find_outages(read_capture(spark, data_dir, "feed_polls"))


def feed_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each archived event, with the snapshots in which it was current."""
    history = revisions.build_version_history(_read_archived_features(spark, data_dir))
    return new_store(spark, "revisions").publish_table("revisions", history)


def feed_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events missing from the event table because their first-seen version was incomplete."""
    return revisions.find_lost_events(
        _read_archived_features(spark, data_dir),
        read_capture(spark, data_dir, "quakes"),
    )


def stored_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored magnitudes and colour bands with the feed's latest revisions."""
    return revisions.compute_magnitude_drift(
        _read_archived_features(spark, data_dir),
        read_capture(spark, data_dir, "quakes"),
    )


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table from the archive and return the inserted rows."""
    store = copy_event_store(spark, data_dir, "backfill")
    return loads.backfill(store, read_capture(spark, data_dir, "feed_archive")).select(
        *EVENT_FIELDS
    )
