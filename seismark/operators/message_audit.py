"""Audit messages for problems that permissive ingestion silently ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.documents import decode_utf8, with_strict_json
from seismark.functions.times import epoch_hour, hour_start
from seismark.operators.feed import explode_poll_features
from seismark.operators.messages import decode
from seismark.operators.ordering import OrderedGroups
from seismark.operators.validation import REQUIRED_FIELDS, is_valid
from seismark.schemas import EVENT_FIELDS

_KNOWN_FIELDS = f"array{EVENT_FIELDS}"

# Maps the three-letter prefix of a variant type name to its JSON type.
_JSON_TYPE_EXPR = """
    CASE type WHEN 'STR' THEN 'string' WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null'
              WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' WHEN 'missing' THEN 'missing'
              ELSE 'number' END
"""


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with 'missing' for absent fields."""
    documents = with_strict_json(
        messages.select("msg_offset", "payload").distinct(),
        "document",
        decode_utf8(F.col("payload")),
        "map<string, variant>",
    )
    # Most messages share a few schemas, so aggregate first and explode the fields once per schema.
    schema_counts = (
        documents.filter("document IS NOT NULL")
        .groupBy(
            F.expr("map_keys(document) AS fields"),
            F.expr(
                "transform(map_values(document), v -> left(coalesce(schema_of_variant(v), 'VOID'), 3))"
                " AS types"
            ),
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
        )
    )
    # Use the last value of a duplicate JSON key, consistent with decoding.
    return (
        schema_counts.selectExpr(
            "*", f"explode(array_union(fields, {_KNOWN_FIELDS})) AS field"
        )
        .selectExpr(
            "*", "CAST(array_position(reverse(fields), field) AS int) AS from_end"
        )
        .selectExpr(
            "*", "if(from_end = 0, 'missing', element_at(types, -from_end)) AS type"
        )
        .groupBy(
            "field",
            F.expr(f"{_JSON_TYPE_EXPR} AS kind"),
            F.expr(f"array_contains({_KNOWN_FIELDS}, field) AS is_known"),
        )
        .agg(
            F.expr("sum(messages) AS message_count"),
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets, with the send times of the messages before and after each gap."""
    return (
        OrderedGroups.of(
            messages.select("msg_offset", "sent_at").distinct(), [], ["msg_offset"]
        )
        .accumulate(maxima={"previous": F.struct("msg_offset", "sent_at")})
        .result()
        .filter("msg_offset - previous.msg_offset > 1")
        .selectExpr(
            "previous.msg_offset + 1 AS gap_start",
            "msg_offset - 1 AS gap_end",
            "msg_offset - previous.msg_offset - 1 AS missing",
            "previous.sent_at AS sent_before",
            "sent_at AS sent_after",
        )
    )


def compute_retained_volume(messages: DataFrame, retention_hours: int) -> DataFrame:
    """Compute the messages and bytes sent in each hour and retained in the topic at the end of it.

    The peak determines the broker's disk size. It is also the consumer backlog after the longest
    outage that causes no data loss. There is a row for every hour in which the topic retains a message.
    """
    hourly_volume = (
        messages.select(
            "msg_offset",
            epoch_hour("sent_at").alias("hour"),
            F.octet_length("payload").alias("bytes"),
        )
        .distinct()
        .groupBy("hour")
        .agg(
            F.count("*").alias("messages"), F.sum(F.zeroifnull("bytes")).alias("bytes")
        )
    )
    is_send_hour = F.col("age") == 0
    return (
        hourly_volume.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(retention_hours - 1)))
        )
        .groupBy(hour_start(F.col("hour") + F.col("age")).alias("hour_start"))
        .agg(
            F.sum(F.when(is_send_hour, F.col("messages")).otherwise(0)).alias(
                "sent_messages"
            ),
            F.sum(F.when(is_send_hour, F.col("bytes")).otherwise(0)).alias(
                "sent_bytes"
            ),
            F.sum("messages").alias("held_messages"),
            F.sum("bytes").alias("held_bytes"),
        )
    )


def find_undelivered_events(
    polls: DataFrame, messages: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Find event ids that were polled or published but not stored, with the ``stage`` where each stopped."""
    polled = explode_poll_features(polls).selectExpr(
        "event_id", "true AS is_poll", "poll_id AS seen_in", "false AS valid"
    )
    published = decode(messages, REQUIRED_FIELDS).select(
        "event_id", F.lit(False), "msg_offset", is_valid()
    )
    delivery_stats = (
        polled.union(published)
        .filter("event_id IS NOT NULL")
        .distinct()
        .groupBy("event_id")
        .agg(
            F.expr("count_if(is_poll) AS polls"),
            F.expr("count_if(NOT is_poll) AS messages"),
            F.expr("bool_or(valid) AS any_valid"),
        )
    )
    return delivery_stats.join(
        stored_events.select("event_id"), "event_id", "left_anti"
    ).selectExpr(
        "event_id",
        "polls",
        "messages",
        "CASE WHEN messages = 0 THEN 'unpublished' WHEN any_valid THEN 'pending' "
        "ELSE 'rejected' END AS stage",
    )
