import json

import pytest

from seismark import schemas
from seismark.operators import message_audit, messages
from seismark.plans.messages.queries import message_encode
from seismark.sources.captures import read_capture
from seismark.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import (
    NOW,
    at,
    event,
    events,
    feature,
    make_df,
    message,
    poll,
    records,
    collect_tuples,
    write_captures,
)

VALID_PAYLOAD = message(0, event("a"))["payload"]


def log(spark, *contents):
    return make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [message(offset, content) for offset, content in enumerate(contents)],
    )


def get_reject_reasons(spark, *contents):
    validated_df = messages.with_reject_reason(messages.decode(log(spark, *contents)))
    return [
        reason for _, reason in collect_tuples(validated_df, "msg_offset", "reason")
    ]


def test_payload_must_be_single_complete_json_object(spark):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        None,
        b"",
        b"null",
        b"plain words",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + b" x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + b"," + VALID_PAYLOAD,
        b"[" + VALID_PAYLOAD + b"]",
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"3.0", b"NaN"),
        VALID_PAYLOAD.replace(b'"a"', b'"\xff"'),
    ]
    assert get_reject_reasons(spark, *malformed, b" \n" + VALID_PAYLOAD + b"\n") == [
        "unreadable"
    ] * len(malformed) + [None]


def test_reject_reason_is_first_failed_rule(spark):
    assert get_reject_reasons(
        spark,
        {},
        event(None, magnitude=None),
        event("a", magnitude="4.5", latitude=None),
        event("a", magnitude=1e39),
        event("a", event_time="unknown", latitude=None),
        event("a", event_time=1706659200),
        event("a", latitude="NaN", longitude=None),
        event("a", longitude=[1]),
        event("", latitude=999, magnitude=-3),
    ) == [
        "no_id",
        "no_id",
        "no_magnitude",
        "no_magnitude",
        "no_time",
        "no_time",
        "no_latitude",
        "no_longitude",
        None,
    ]


def test_type_mismatch_nulls_only_affected_fields(spark):
    content = {
        **event(
            "x", magnitude=4.6, tsunami=1, sig=1.5, depth_km="7", place=" P ", felt=3
        ),
        "event_id": 7,
    }
    [row] = records(messages.decode_distinct_events(log(spark, content)))
    fields = (
        "event_id",
        "magnitude",
        "tsunami",
        "sig",
        "depth_km",
        "place",
        "event_time",
    )
    assert [row[name] for name in fields] == [
        "7",
        4.599999904632568,
        None,
        None,
        None,
        " P ",
        NOW,
    ]


def test_redelivered_reject_is_deduplicated_and_keeps_raw_payload(spark):
    redelivered = message(2, event("b", latitude=None))
    messages_df = make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [message(1, b"\xff"), redelivered, redelivered, message(3, VALID_PAYLOAD)],
    )
    rejects_df = messages.rejects(
        messages.with_reject_reason(messages.decode(messages_df))
    )
    assert collect_tuples(
        rejects_df, "msg_offset", "event_id", "action", "payload"
    ) == [
        (1, None, "dropped", b"\xff"),
        (2, "b", "quarantined", redelivered["payload"]),
    ]


def assert_round_trip(spark, data_dir):
    events_by_id = {
        row["event_id"]: row
        for row in records(read_capture(spark, data_dir, "quakes").drop("ingested_at"))
    }
    encoded_rows = records(message_encode(spark, data_dir))
    assert sorted(row["event_id"] for row in encoded_rows) == sorted(events_by_id)
    for row in encoded_rows:
        expected = {
            **events_by_id[row["event_id"]],
            "event_time": events_by_id[row["event_id"]]["event_time"].isoformat(),
        }
        assert json.loads(row["payload"]) == expected
        assert row["event_time_text"] == expected["event_time"]
        assert (row["field_count"], row["null_fields"]) == (
            12,
            list(expected.values()).count(None),
        )


def test_encoding_is_lossless(spark, data_dir):
    assert_round_trip(spark, data_dir)


def test_encoding_preserves_special_characters_and_numeric_edge_cases(spark, tmp_path):
    rows = [
        event(
            "quotes",
            place='a "b"\\\r\n\t \x00',
            title="",
            event_time=at(microseconds=1),
        ),
        event(
            " 地震 🌋",
            place="null",
            magnitude=1e-30,
            depth_km=-0.0,
            tsunami=False,
            sig=-(2**31),
        ),
    ]
    assert_round_trip(spark, write_captures(tmp_path, quakes=rows))


def test_schema_drift_counts_each_key_once_per_message(spark):
    first = message(
        1,
        b'{"event_id": 1, "event_id": "a", "Sig": null, "extra": {"sig": 1}, "sig": "3"}',
    )
    messages_df = make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [first, first, message(5, b'{"extra": [], "sig": 1e3}'), message(9, b"[]")],
    )
    drift = {
        (row[0], row[1]): row[2:]
        for row in collect_tuples(message_audit.detect_schema_drift(messages_df))
    }
    assert {key: value for key, value in drift.items() if value != (True, 2, 1, 5)} == {
        ("event_id", "string"): (True, 1, 1, 1),
        ("event_id", "missing"): (True, 1, 5, 5),
        ("Sig", "null"): (False, 1, 1, 1),
        ("extra", "object"): (False, 1, 1, 1),
        ("extra", "array"): (False, 1, 5, 5),
        ("sig", "string"): (True, 1, 1, 1),
        ("sig", "number"): (True, 1, 5, 5),
    }
    assert len(drift) == 17


@pytest.mark.usefixtures("many_partitions")
def test_offset_gaps(spark):
    offsets = [3, 4, 4, 6, 7, 8, 9, 10, 11, 2**40, 2**40 + 1]
    messages_df = make_df(
        spark,
        schemas.MESSAGE_SCHEMA,
        [message(offset, None, at(seconds=-(offset % 100))) for offset in offsets],
    )
    assert collect_tuples(message_audit.find_offset_gaps(messages_df)) == [
        (5, 5, 1, at(seconds=-4), at(seconds=-6)),
        (12, 2**40 - 1, 2**40 - 12, at(seconds=-11), at(seconds=-76)),
    ]


def test_undelivered_events_report_pipeline_stage(spark):
    features = [
        feature("listed", []),
        feature("listed"),
        feature("stored"),
        feature("sent"),
    ]
    polls_df = make_df(
        spark,
        schemas.POLL_SCHEMA,
        [
            poll(1, features),
            poll(2, features),
            poll(3, [feature("x")], http_status=500),
        ],
    )
    messages_df = log(
        spark,
        event("sent", latitude=None),
        event("sent"),
        event("bad", magnitude=None),
        event("stored"),
    )
    assert collect_tuples(
        message_audit.find_undelivered_events(
            polls_df, messages_df.union(messages_df), events(spark, [event("stored")])
        )
    ) == [
        ("bad", 0, 1, "rejected"),
        ("listed", 2, 0, "unpublished"),
        ("sent", 2, 2, "pending"),
    ]


def make_outgoing_df(spark, *ids):
    rows = [
        {"event_id": event_id, "turn": -i, "payload": event_id}
        for i, event_id in enumerate(ids)
    ]
    return make_df(spark, "event_id string, turn int, payload string", rows)


def test_folder_topic_assigns_contiguous_offsets_and_ignores_replayed_batch(
    spark, tmp_path
):
    topic = open_topic(spark, str(tmp_path))
    assert isinstance(topic, FolderTopic)
    for batch_id, ids in [(0, "ba"), (1, ""), (2, "c"), (2, "x")]:
        topic.publish(batch_id, make_outgoing_df(spark, *ids), ["turn"])
    assert collect_tuples(topic.read(), "msg_offset", "payload") == [
        (1, b"a"),
        (2, b"b"),
        (3, b"c"),
    ]


def test_kafka_topic_options_and_record_schemas(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/events")
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "events",
    }
    assert topic.source_options().items() >= {
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
    }
    assert collect_tuples(
        KafkaTopic.to_records(make_outgoing_df(spark, "a"), ["turn"])
    ) == [("a", b"a")]
    kafka_df = make_df(
        spark,
        "key binary, value binary, offset bigint, timestamp timestamp, partition int",
        [],
    )
    assert (
        KafkaTopic.from_records(kafka_df).dtypes
        == make_df(spark, f"{schemas.MESSAGE_SCHEMA}, partition int", []).dtypes
    )
    assert int(topic.source_options()["maxOffsetsPerTrigger"]) > 0
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_payload_cannot_escape_json_wrapper(spark):
    # Synthetic suffixes, deliberately malformed except for the first and last.
    suffixes = [
        b"",
        b'],"x":[',
        b'],"x":[1',
        b'],"closed":true} garbage',
        b',{}],"closed":true}',
        b",{}",
        b" ",
    ]
    decoded_df = messages.decode(
        log(spark, *(VALID_PAYLOAD + suffix for suffix in suffixes))
    )
    reasons = collect_tuples(
        messages.with_reject_reason(decoded_df), "msg_offset", "reason"
    )
    assert [reason for _, reason in reasons] == [None, *["unreadable"] * 5, None]


def test_parses_alternative_iso_8601_formats(spark):
    texts = [
        "20240130T230000Z",
        "20240131T0030+0130",
        "2024-01-30T23:00:00,5+00:00",
        "20240130T230000,5",
        "20240130",
    ]
    decoded_df = messages.decode(
        log(spark, *(event("a", event_time=text) for text in texts))
    )
    times = [time for _, time in collect_tuples(decoded_df, "msg_offset", "event_time")]
    assert times == [at(hours=-1)] * 2 + [at(hours=-1, milliseconds=500)] * 2 + [None]
