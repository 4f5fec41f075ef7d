"""Serialize and deserialize events as JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.documents import decode_utf8, with_strict_json, with_parsed_json
from seismark.functions.numbers import finite_or_null
from seismark.functions.times import format_iso_timestamp, parse_iso_timestamp
from seismark.operators.validation import (
    REJECT_REASON_EXPR,
    REQUIRED_FIELDS,
    action_for,
    is_valid,
)
from seismark.schemas import EVENT_FIELDS, MEASUREMENT_FIELDS, PAYLOAD_TYPES, to_ddl


def payload() -> Column:
    """Serialize the twelve event fields as a JSON object, including null fields."""
    fields = (
        format_iso_timestamp(name).alias(name) if name == "event_time" else name
        for name in EVENT_FIELDS
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def describe_payloads(payloads: DataFrame) -> DataFrame:
    """Extract the event id, raw timestamp string, field count and null count from each JSON ``payload``."""
    return with_parsed_json(
        payloads, "fields", F.col("payload"), "map<string, string>"
    ).selectExpr(
        "fields['event_id'] AS event_id",
        "fields['event_time'] AS event_time_text",
        "size(fields) AS field_count",
        "size(fields) - size(array_compact(map_values(fields))) AS null_fields",
        "payload",
    )


def decode(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse event ``fields`` from each ``payload`` and add a ``readable`` flag.

    If a payload is not a single complete JSON object, all fields are null. A missing field or type
    mismatch only nulls that field, and unknown fields are ignored.
    """
    schema = f"struct<{to_ddl({name: PAYLOAD_TYPES[name] for name in fields})}>"
    parsed = with_strict_json(messages, "event", decode_utf8(F.col("payload")), schema)
    decoded = parsed.selectExpr(
        "* EXCEPT (event)", "event IS NOT NULL AS readable", "event.*"
    )
    conversions = {
        name: finite_or_null(F.col(name))
        for name in fields
        if name in MEASUREMENT_FIELDS
    }
    if "event_time" in fields:
        conversions["event_time"] = parse_iso_timestamp(F.col("event_time"))
    return decoded.withColumns(conversions)


def decode_valid_messages(
    messages: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode only the required fields and ``extra_fields``, and keep the messages that pass validation."""
    return decode(messages, [*REQUIRED_FIELDS, *extra_fields]).filter(is_valid())


def decode_distinct_events(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages, decode them, and keep those with an id and a magnitude."""
    return (
        decode(messages.select("msg_offset", "payload").distinct())
        .filter("event_id IS NOT NULL AND magnitude IS NOT NULL")
        .select("msg_offset", *EVENT_FIELDS)
    )


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` to each decoded message; null for valid messages."""
    return decoded.selectExpr(
        "*", f"if(readable, {REJECT_REASON_EXPR}, 'unreadable') AS reason"
    )


def to_rejects(rejected_messages: DataFrame) -> DataFrame:
    """Project rejected messages to the quarantine schema, keeping the original payload bytes."""
    return rejected_messages.select(
        "msg_offset", "sent_at", "event_id", "reason", action_for("reason"), "payload"
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Return deduplicated quarantine records for messages with a rejection ``reason``."""
    return to_rejects(messages.filter("reason IS NOT NULL")).distinct()
