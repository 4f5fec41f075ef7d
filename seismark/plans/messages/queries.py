"""Queries that encode, decode and audit the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark.operators import message_audit, messages, repairs
from seismark.operators.validation import REQUIRED_FIELDS
from seismark.plans import new_store
from seismark.session import new_run_dir
from seismark.sources.captures import read_capture


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored events as JSON Lines, then read the payloads back and describe them."""
    output_dir = new_run_dir(spark, "messages")
    read_capture(spark, data_dir, "quakes").select(messages.payload()).write.text(
        output_dir
    )
    return messages.describe_payloads(spark.read.text(output_dir).toDF("payload"))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw messages, keeping those that have an id and a magnitude."""
    return messages.decode_distinct_events(
        read_capture(spark, data_dir, "quake_messages")
    )


def _rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = messages.decode(
        read_capture(spark, data_dir, "quake_messages"), REQUIRED_FIELDS
    )
    return messages.rejects(messages.with_reject_reason(decoded))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their raw payloads, and return the reject reasons."""
    return (
        new_store(spark, "messages")
        .quarantine("messages", _rejects(spark, data_dir))
        .drop("payload")
    )


def message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from rejected messages whose only defect is a quoted number or an enclosing array."""
    return repairs.repair_rejects(_rejects(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the unknown, missing and mistyped fields that permissive decoding hides."""
    return message_audit.detect_schema_drift(
        read_capture(spark, data_dir, "quake_messages")
    )


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges that are missing from the message log."""
    return message_audit.find_offset_gaps(
        read_capture(spark, data_dir, "quake_messages")
    )


def topic_retention_load(
    spark: SparkSession, data_dir: str, retention_hours: int = 24
) -> DataFrame:
    """Compute the hourly message count and bytes held by a topic with the given retention period."""
    return message_audit.compute_retained_volume(
        read_capture(spark, data_dir, "quake_messages"), retention_hours
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were listed or sent but not stored, and the pipeline stage where each was lost."""
    return message_audit.find_undelivered_events(
        read_capture(spark, data_dir, "feed_polls"),
        read_capture(spark, data_dir, "quake_messages"),
        read_capture(spark, data_dir, "quakes"),
    )
