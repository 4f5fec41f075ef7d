"""DDL schemas for each pipeline stage, from the feed to the event table."""

from __future__ import annotations

from collections.abc import Mapping

# The twelve event fields, in message order, with their stored types.
EVENT_TYPES = {
    "event_id": "string",
    "magnitude": "double",
    "place": "string",
    "event_time": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "depth_km": "double",
    "alert": "string",
    "tsunami": "boolean",
    "sig": "int",
    "mag_type": "string",
    "title": "string",
}
EVENT_FIELDS = tuple(EVENT_TYPES)

# Measurements are decoded as 32-bit floats and widened when stored: 4.6 is stored as 4.5999999.
MEASUREMENT_FIELDS = ("magnitude", "latitude", "longitude", "depth_km")

DECODED_TYPES = {**EVENT_TYPES, **dict.fromkeys(MEASUREMENT_FIELDS, "float")}
PAYLOAD_TYPES = {**DECODED_TYPES, "event_time": "string"}
STORED_TYPES = {**EVENT_TYPES, "ingested_at": "timestamp"}
STORED_FIELDS = tuple(STORED_TYPES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


STORED_EVENT_SCHEMA = to_ddl(STORED_TYPES)
STAGED_EVENT_SCHEMA = f"row_id bigint, batch_id bigint, {to_ddl(DECODED_TYPES)}"
MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp, payload binary"
POLL_SCHEMA = (
    "poll_id bigint, run_id bigint, polled_at timestamp, http_status int, body string"
)
SNAPSHOT_SCHEMA = """
    snapshot_id bigint,
    polled_at timestamp,
    features array<struct<
        id string,
        properties struct<mag double, place string, time bigint, alert string,
                          tsunami int, sig int, magtype string, title string>,
        geometry struct<coordinates array<double>>>>
"""
DASHBOARD_VIEW_SCHEMA = """
    view_id bigint, viewed_at timestamp, window_hours int,
    min_events int, radius_km int, swarm_hours int
"""
