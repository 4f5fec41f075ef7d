"""Test streaming jobs on handcrafted batches, including restarts and replays."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from seismark import schemas
from seismark.jobs import loads
from seismark.operators.dashboard import trailing
from seismark.operators.figures import figures
from seismark.operators.messages import decode
from seismark.settings import SwarmRule
from seismark.sources.batches import BatchLog
from seismark.sources.database import embedded_database
from seismark.sources.store import EventStore
from seismark.sources.topics import FolderTopic
from seismark.streaming.alerts import StrongAlerts
from seismark.streaming.delays import PublishDelays
from seismark.streaming.ingest import (
    MESSAGE_REJECT_SCHEMA,
    open_ingest_log,
    start_ingestion,
)
from seismark.streaming.log_order import ExpiringDedup, Lateness
from seismark.streaming.publish import (
    FEED_REJECT_SCHEMA,
    open_publish_log,
    start_publishing,
)
from seismark.streaming.runner import finish
from seismark.streaming.summaries import CellTotals, HourlyFigures, HourlyRollup
from seismark.streaming.swarms import SlidingSwarms, SwarmSessions
from seismark.streaming.system import catch_up
from tests.support import (
    NOW,
    InputFolder,
    assert_matches_reference_sql,
    at,
    event,
    events,
    feature,
    delete_last_commit,
    message,
    poll,
    records,
    collect_tuples,
    write_captures,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda schema, name="inbox": InputFolder(spark, str(tmp_path / name), schema)


def run(job_class, source, tmp_path, *batches, **options):
    """Run a new job instance for each batch, replaying the first batch on the first restart."""
    for batch_index, rows in enumerate(batches):
        job = job_class(source.spark, str(tmp_path / "job"), **options)
        finish(job.start(source.deliver(*rows), interval=None))
        if batch_index == 0:
            delete_last_commit(tmp_path / "job" / "progress")
    return job


def test_publishing_deduplicates_ids_across_restarts(spark, inbox, tmp_path):
    polls = inbox(schemas.POLL_SCHEMA)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    old_time_ms = int(at(days=-20).timestamp() * 1000)
    first_valid_poll = poll(2, [feature("a", []), feature("a", mag=None), feature("a")])
    batches = [
        [poll(3, [feature("a", mag=9.0)]), first_valid_poll, poll(1, "?")],
        [poll(4, [feature("a"), feature("old", time=old_time_ms), feature("new")])],
    ]
    for rows in batches:
        quarantine = str(tmp_path / "rejects")
        checkpoint = str(tmp_path / "progress")
        finish(
            start_publishing(
                polls.deliver(*rows), topic, quarantine, checkpoint, interval=None
            )
        )
        delete_last_commit(tmp_path / "progress")
    payloads = [
        json.loads(payload)
        for _, payload in collect_tuples(topic.read(), "msg_offset", "payload")
    ]
    assert [(fields["event_id"], fields["magnitude"]) for fields in payloads] == [
        ("a", None),
        ("old", 3.0),
        ("new", 3.0),
    ]
    assert (
        list(payloads[0]) == list(schemas.EVENT_FIELDS)
        and payloads[0]["event_time"] == "2024-01-31T00:00:00+00:00"
    )
    rejects_df = BatchLog(spark, quarantine, FEED_REJECT_SCHEMA).read()
    assert collect_tuples(rejects_df, "poll_id", "reason") == [
        (1, "bad_json"),
        (2, "bad_coordinates"),
    ]


def test_publishing_rejects_topic_written_under_another_checkpoint(
    spark, inbox, tmp_path
):
    inbox(schemas.MESSAGE_SCHEMA, "topic").deliver(message(1, event("a")))
    polls = inbox(schemas.POLL_SCHEMA).deliver(poll(1, [feature("b")]))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    with pytest.raises(ValueError, match="other progress"):
        start_publishing(
            polls,
            topic,
            str(tmp_path / "rejects"),
            str(tmp_path / "progress"),
            interval=None,
        )


def test_publishing_excludes_event_fields_from_state_store(spark, inbox, tmp_path):
    polls = inbox(schemas.POLL_SCHEMA).deliver(
        poll(1, [feature("a", title="A long title"), feature("a")])
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "progress")
    finish(
        start_publishing(
            polls, topic, str(tmp_path / "rejects"), checkpoint, interval=None
        )
    )
    state_rows = records(spark.read.format("statestore").load(checkpoint))
    assert [row["key"] for row in state_rows] == [{"_key": "event:a"}]
    assert "A long title" not in str(state_rows)


@pytest.mark.parametrize("job", ["publish", "ingest"])
def test_hot_key_is_deduplicated_in_one_scan_without_python_udfs(
    spark, inbox, tmp_path, capsys, job
):
    paths = (str(tmp_path / "rejects"), str(tmp_path / "progress"))
    offsets = random.Random(0).sample(range(900), 900)
    ids = {offset: "hot" if offset % 3 else str(offset % 30) for offset in offsets}
    if job == "publish":
        polls = inbox(schemas.POLL_SCHEMA).deliver(
            *(poll(offset, [feature(ids[offset], mag=offset)]) for offset in offsets)
        )
        finish(
            query := start_publishing(
                polls,
                topic := FolderTopic(spark, str(tmp_path / "topic")),
                *paths,
                None,
            )
        )
        deduped_df = decode(topic.read())
        counts_df = (
            open_publish_log(spark, paths[1]).read().select("published", "repeated")
        )
    else:
        log = inbox(schemas.MESSAGE_SCHEMA).deliver(
            *(
                message(offset, event(ids[offset], magnitude=offset))
                for offset in offsets
            )
        )
        finish(
            query := start_ingestion(
                log, store := EventStore(spark, str(tmp_path / "store")), *paths, None
            )
        )
        deduped_df = store.events.read()
        counts_df = (
            open_ingest_log(spark, paths[1]).read().select("inserted", "duplicate")
        )
    assert dict(collect_tuples(deduped_df, "event_id", "magnitude")) == {
        ids[offset]: offset for offset in reversed(range(900))
    }
    assert (
        collect_tuples(counts_df) == [(11, 889)]
        and spark.read.format("statestore").load(paths[1]).count() == 11
    )

    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StateStoreSave" in plan
        and "ReusedExchange" in plan
        and query.lastProgress.numInputRows == 900
    )
    assert not [
        operator for operator in ("Python", "Arrow", "Pandas") if operator in plan
    ]


class TestIngestion:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return EventStore(spark, str(tmp_path / "store"))

    @pytest.fixture
    def ingest(self, tmp_path):
        def ingest(messages, target, **options):
            reports = []
            paths = str(tmp_path / "rejects"), str(tmp_path / "progress")
            finish(
                start_ingestion(
                    messages,
                    target,
                    *paths,
                    interval=None,
                    on_batch=reports.append,
                    **options,
                )
            )
            return reports

        return ingest

    def test_batch_replay_is_idempotent(self, spark, inbox, store, ingest, tmp_path):
        log = inbox(schemas.MESSAGE_SCHEMA)
        assert ingest(log.deliver(message(1, event("known"))), store) == [
            (0, 1, 0, 0, 0, 1)
        ]
        second_batch = [
            message(10, b"broken"),
            message(11, event("new", latitude=None)),
            message(13, event("new", magnitude=5.0)),
            message(12, event("new", magnitude=4.0, event_time=at(days=-400))),
            message(14, event("known", magnitude=6.0, event_time=at(days=-3))),
        ]
        assert ingest(log.deliver(*second_batch), store) == [(1, 5, 1, 1, 2, 1)]
        delete_last_commit(tmp_path / "progress")
        assert ingest(log.stream(), store) == [(1, 5, 1, 1, 3, 0)]
        assert collect_tuples(store.events.read(), "event_id", "magnitude") == [
            ("known", 3.0),
            ("new", 4.0),
        ]
        rejects_df = BatchLog(
            spark, str(tmp_path / "rejects"), MESSAGE_REJECT_SCHEMA
        ).read()
        assert collect_tuples(rejects_df, "msg_offset", "reason") == [
            (10, "unreadable"),
            (11, "no_latitude"),
        ]

    def test_load_repaired_inserts_only_new_unambiguous_events(
        self, spark, inbox, store, ingest, tmp_path
    ):
        payload = message(0, event("wrapped", tsunami=1))["payload"]
        # Synthetic messages, deliberately malformed.
        contents = [
            event("known"),
            event("known", magnitude="9"),
            event("quoted", magnitude="4.5", latitude="-1e1"),
            event("quoted", magnitude="5"),
            b"[%s]" % payload,
            b"[%s, %s]" % (payload.replace(b"wrapped", b"two in a list"), payload),
            event("no number", magnitude="4d"),
            event("two dates", event_time="03/01/2024 10.00"),
        ]
        ingest(
            inbox(schemas.MESSAGE_SCHEMA).deliver(
                *(message(*args) for args in enumerate(contents))
            ),
            store,
        )
        rejects_df = BatchLog(
            spark, str(tmp_path / "rejects"), MESSAGE_REJECT_SCHEMA
        ).read()
        assert [loads.load_repaired(store, rejects_df) for _ in range(2)] == [2, 0]
        assert collect_tuples(
            store.events.read(), "event_id", "magnitude", "latitude", "tsunami"
        ) == [
            ("known", 3.0, 0.0, None),
            ("quoted", 4.5, -10.0, None),
            ("wrapped", 3.0, 0.0, True),
        ]

    def test_batch_without_valid_rows_writes_no_event_files(
        self, inbox, store, ingest, tmp_path
    ):
        assert ingest(
            inbox(schemas.MESSAGE_SCHEMA).deliver(message(1, None)), store
        ) == [(0, 1, 1, 0, 0, 0)]
        assert not list((tmp_path / "store" / "raw" / "events").iterdir())

    def test_strict_mode_fails_before_writing(self, inbox, store, ingest):
        messages = inbox(schemas.MESSAGE_SCHEMA).deliver(
            message(1, event("a")), message(2, event("b", event_time=None))
        )
        with pytest.raises(StreamingQueryException, match="without time or position"):
            ingest(messages, store, strict=True)
        assert store.events.read().isEmpty()

    def test_replay_skips_expired_messages(self, spark, inbox, store, ingest, tmp_path):
        log = inbox(schemas.MESSAGE_SCHEMA)
        topic = FolderTopic(spark, str(tmp_path / "inbox"))
        log.deliver(message(1, event("a")))
        ingest(topic.stream(), store)
        delete_last_commit(tmp_path / "progress")
        for file in (tmp_path / "inbox").rglob("*.parquet"):
            file.unlink()
        log.deliver(message(500, event("b")), message(501, event("a")))
        ingest(topic.stream(), store)
        assert collect_tuples(store.events.read(), "event_id") == [("a",), ("b",)]

    def test_restart_seeds_state_only_with_ids_from_uncommitted_batch(
        self, spark, inbox, store, ingest, tmp_path
    ):
        log = inbox(schemas.MESSAGE_SCHEMA)
        topic = FolderTopic(spark, str(tmp_path / "inbox"))
        store.create().load(events(spark, [event(f"old {i}") for i in range(50)]))
        for offset, event_id in enumerate("ab"):
            log.deliver(message(offset, event(event_id)))
            ingest(topic.stream(), store)
        delete_last_commit(tmp_path / "progress")
        for file in tmp_path.glob("inbox/1/*.parquet"):
            file.unlink()
        log.deliver(
            *(
                message(9 + i, event(event_id, magnitude=9.0))
                for i, event_id in enumerate(["old 7", "a", "b", "c"])
            )
        )
        assert ingest(topic.stream(), store) == [(2, 4, 0, 0, 3, 1)]
        seed_log = BatchLog(
            spark, str(tmp_path / "progress" / "seeds"), "event_id string"
        )
        assert collect_tuples(seed_log.read_latest(), "event_id") == [("b",)]
        assert collect_tuples(
            store.events.read().where("magnitude = 9"), "event_id"
        ) == [("c",)]

    def test_restart_restores_seeded_state_from_snapshot(
        self, spark, inbox, store, ingest, tmp_path
    ):
        log = inbox(schemas.MESSAGE_SCHEMA)
        store.create().load(events(spark, [event("old")]))
        ingest(log.deliver(message(1, event("a"))), store)
        assert {
            file.name
            for file in tmp_path.glob("progress/state/0/*/1.*")
            if file.suffix != ".crc"
        } == {"1.zip"}
        later_messages = [
            message(2 + i, event(event_id))
            for i, event_id in enumerate(["old", "a", "b"])
        ]
        assert ingest(log.deliver(*later_messages), store) == [(1, 3, 0, 0, 2, 1)]

    def test_recovers_partial_write_and_deduplicates_against_other_loads(
        self, spark, inbox, store, tmp_path
    ):
        log = inbox(schemas.MESSAGE_SCHEMA)

        def ingest(messages):
            paths = str(tmp_path / "rejects"), str(tmp_path / "progress")
            finish(start_ingestion(messages, store, *paths, interval=None))

        ingest(
            log.deliver(
                message(1, event("a")),
                message(2, event("b", event_time=at(days=-1))),
                message(3, b"?"),
            )
        )
        delete_last_commit(tmp_path / "progress")
        for file in (tmp_path / "store").glob(
            "raw/events/event_date=2024-01-30/*.parquet"
        ):
            file.unlink()
        ingest(log.stream())
        store.insert_if_absent(
            events(spark, [event("backfilled", event_time=at(days=-5))]), ["event_id"]
        )
        later_messages = [
            message(10 + i, event(event_id, magnitude=9.0))
            for i, event_id in enumerate(["b", "backfilled", "c"])
        ]
        ingest(log.deliver(*later_messages))
        assert collect_tuples(store.events.read(), "event_id", "magnitude") == [
            ("a", 3),
            ("b", 3),
            ("backfilled", 3),
            ("c", 9),
        ]
        assert (
            BatchLog(spark, str(tmp_path / "rejects"), MESSAGE_REJECT_SCHEMA)
            .read()
            .count()
            == 1
        )

    def test_ingests_new_file_with_old_mtime_after_restart(
        self, spark, inbox, store, ingest, tmp_path
    ):
        log = inbox(schemas.MESSAGE_SCHEMA)
        topic = FolderTopic(spark, str(tmp_path / "inbox"))
        log.deliver(message(1, event("a")))
        ingest(topic.stream(), store)
        log.deliver(message(2, event("restored")), message(3, b"?"))
        for file in list(tmp_path.glob("inbox/1/*.parquet")):
            os.utime(file, (0, file.stat().st_mtime - 366 * 86400))
            file.rename(file.with_name(f"23:59:07 {file.name}"))
        assert ingest(topic.stream(), store) == [(1, 2, 1, 0, 0, 1)]
        assert collect_tuples(store.events.read(), "event_id") == [
            ("a",),
            ("restored",),
        ]

    def test_ingests_into_database(self, spark, inbox, ingest):
        messages = inbox(schemas.MESSAGE_SCHEMA).deliver(
            message(2, event("a")), message(1, event("a", magnitude=4.6))
        )
        with embedded_database(spark) as database:
            assert ingest(messages, database) == [(0, 2, 0, 0, 1, 1)]
            assert collect_tuples(database.read(), "event_id", "magnitude") == [
                ("a", 4.599999904632568)
            ]


def test_end_to_end_pipeline_is_idempotent(spark, inbox, tmp_path):
    polls = inbox(schemas.POLL_SCHEMA).deliver(
        poll(1, [feature(event_id) for event_id in "aabc"] + [feature("d", mag=None)])
    )
    store = EventStore(spark, str(tmp_path / "store"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        assert collect_tuples(
            catch_up(polls, topic, store, NOW, SwarmRule(min_events=3)), "event_count"
        ) == [(3,)]
        assert (topic.read().count(), store.events.read().count()) == (4, 3)


def test_hourly_rollup_counts_first_valid_message_regardless_of_lateness(
    inbox, tmp_path
):
    first_valid_message = message(2, event("a", magnitude=4.0, depth_km=10))
    job = run(
        HourlyFigures,
        inbox(schemas.MESSAGE_SCHEMA),
        tmp_path,
        [
            message(3, event("a", magnitude=9.0)),
            first_valid_message,
            message(1, event("a", latitude=None)),
        ],
        [
            first_valid_message,
            message(4, event("b", magnitude=5.0)),
            message(5, event("c", event_time=at(days=-99))),
        ],
    )
    assert collect_tuples(job.read()) == [
        (at(days=-99), 1, 3.0, 3.0, None),
        (NOW, 2, 5.0, 4.5, 10.0),
    ]


def test_rollup_trailing_windows_match_raw_event_aggregates(spark, inbox, tmp_path):
    rows = [
        event(
            i, magnitude=i / 4, depth_km=i % 3 or None, event_time=at(minutes=-20 * i)
        )
        for i in range(30)
    ]
    job = run(
        HourlyRollup,
        inbox(schemas.STORED_EVENT_SCHEMA),
        tmp_path,
        rows[::2],
        rows[1::2],
    )
    events_df = events(spark, rows)
    for as_of in (NOW, at(minutes=-20), at(minutes=-20, microseconds=1), at(hours=3)):
        expected = [
            (
                hours,
                *collect_tuples(trailing(events_df, as_of, hours).agg(*figures()))[0],
            )
            for hours in (1, 6)
        ]
        assert collect_tuples(job.trailing(events_df, as_of, (1, 6))) == expected


def test_revision_does_not_move_event_to_another_cell(inbox, tmp_path):
    def make_row(batch_id, row_id, *args, **fields):
        return {"batch_id": batch_id, "row_id": row_id, **event(*args, **fields)}

    job = run(
        CellTotals,
        inbox(schemas.STAGED_EVENT_SCHEMA),
        tmp_path,
        [make_row(2, 1, "a", latitude=50.0), make_row(1, 9, "a")],
        [
            make_row(3, 2, "a", latitude=50.0),
            make_row(3, 3, "b", magnitude=5.0, event_time=at(hours=-1)),
        ],
    )
    assert collect_tuples(job.read()) == [(0, 0, 2, 5.0, 4.0, at(hours=-1), NOW)]


def test_late_event_triggers_swarms_in_past_windows(inbox, tmp_path):
    job = run(
        SlidingSwarms,
        inbox(schemas.STORED_EVENT_SCHEMA),
        tmp_path,
        [event("a"), event("far ahead", event_time=at(days=30))],
        [event("late", event_time=at(minutes=-16))],
        rule=SwarmRule(min_events=2),
    )
    assert collect_tuples(job.read(), "window_start", "event_count") == [
        (at(minutes=-45), 2),
        (at(minutes=-30), 2),
    ]


def test_watermark_drops_late_events_for_expired_windows(spark, inbox, tmp_path):
    batches = [
        [event("a"), event("far ahead", event_time=at(days=30))],
        [event("late")],
    ]
    job = SlidingSwarms(
        spark, str(tmp_path / "job"), SwarmRule(min_events=2), max_late_days=7
    )
    for rows in batches:
        finish(
            job.start(inbox(schemas.STORED_EVENT_SCHEMA).deliver(*rows), interval=None)
        )
    assert job.read().isEmpty()


def test_late_event_merges_two_sessions(inbox, tmp_path):
    def make_events_at(*minutes):
        return [event(minute, event_time=at(minutes=minute)) for minute in minutes]

    batches = [make_events_at(0, 60, 180, 181, 241.001, 242), make_events_at(120)]
    job = run(
        SwarmSessions,
        inbox(schemas.STORED_EVENT_SCHEMA),
        tmp_path,
        *batches,
        rule=SwarmRule(min_events=2),
    )
    assert collect_tuples(job.read(), "first_time", "last_time", "event_count") == [
        (NOW, at(minutes=181), 5),
        (at(minutes=241.001), at(minutes=242), 2),
    ]


def test_sessions_do_not_depend_on_arrival_order(inbox, tmp_path):
    rng = random.Random(1)
    times = [at(minutes=10 * rng.randrange(400)) for _ in range(400)]
    rows = [
        event(i, latitude=rng.choice([0.0, 9.0]), event_time=time)
        for i, time in enumerate(times)
    ]
    job = run(
        SwarmSessions,
        inbox(schemas.STORED_EVENT_SCHEMA),
        tmp_path,
        rows[:200],
        rows[200:330],
        rows[330:],
    )
    assert_matches_reference_sql(
        job.read(), "stream_swarm_sessions", write_captures(tmp_path, quakes=rows)
    )


def test_alerts_fire_once_per_band_escalation(inbox, tmp_path):
    def make_revisions(first_offset, *magnitudes):
        return [
            message(first_offset + i, event("a", magnitude=value))
            for i, value in enumerate(magnitudes)
        ]

    first_batch = make_revisions(1, 3.0, 4.5, 5.5, 5.9, 3.0)
    second_batch = [
        first_batch[2],
        *make_revisions(10, 5.0, 7.0, 6.0),
        message(20, event("b", magnitude=6.0)),
    ]
    job = run(
        StrongAlerts, inbox(schemas.MESSAGE_SCHEMA), tmp_path, first_batch, second_batch
    )
    assert collect_tuples(
        job.read(), "event_id", "band", "msg_offset", "previous_band"
    ) == [
        ("a", "orange", 3, "yellow"),
        ("a", "purple", 11, "orange"),
        ("b", "red", 20, None),
    ]


def test_dedup_state_expires_by_global_log_time(inbox, tmp_path):
    def make_message(offset, event_id, hours):
        return message(offset, event(event_id), at(hours=hours))

    first_batch = [
        make_message(1, "a", 0),
        make_message(2, "b", 0),
        make_message(3, "a", 24),
        message(4, b"broken", at(hours=999)),
    ]
    second_batch = [
        first_batch[0],
        make_message(5, "c", 24.001),
        make_message(6, "b", 0),
        make_message(7, "a", 48),
        make_message(8, "d", -999),
        make_message(9, "e", 72),
    ]
    job = run(
        ExpiringDedup,
        inbox(schemas.MESSAGE_SCHEMA),
        tmp_path,
        first_batch,
        second_batch,
    )
    expected = [
        row
        for row in first_batch + second_batch[1:]
        if row["msg_offset"] in (1, 2, 5, 6, 8, 9)
    ]
    assert collect_tuples(job.read(), "msg_offset", "payload") == [
        (row["msg_offset"], row["payload"]) for row in expected
    ]
    assert collect_tuples(job.remembered(), "event_id") == [("a",), ("d",), ("e",)]


def test_lateness_is_measured_across_batches(inbox, tmp_path):
    def make_message(offset, minutes):
        return message(offset, event("a", event_time=at(minutes=minutes)))

    batches = [
        [make_message(2, -1), make_message(1, 0)],
        [make_message(2, -1), make_message(3, -11), make_message(4, 5)],
    ]
    job = run(
        Lateness,
        inbox(schemas.MESSAGE_SCHEMA),
        tmp_path,
        *batches,
        allowances_minutes=(1, 60),
    )
    assert collect_tuples(job.read()) == [(1, 4, 1, 0.25), (60, 4, 0, 0.0)]


def test_publish_delays_do_not_depend_on_stream_arrival_order(spark, inbox, tmp_path):
    polls = inbox(schemas.POLL_SCHEMA, "polls")
    log = inbox(schemas.MESSAGE_SCHEMA, "log")
    job = PublishDelays(spark, str(tmp_path / "job"))

    def make_message(offset, event_id, **delay):
        return message(offset, {"event_id": event_id}, at(**delay))

    first_polls_df = polls.deliver(
        poll(1, [feature("poll first", []), feature("too late")])
    )
    finish(
        job.start(
            first_polls_df,
            log.deliver(make_message(1, "message first", minutes=-10)),
            interval=None,
        )
    )
    assert collect_tuples(job.read(), "event_id", "msg_offset") == [
        ("poll first", None),
        ("too late", None),
    ]
    delete_last_commit(tmp_path / "job" / "progress")

    repeat_poll = poll(3, [feature("too late")], polled_at=at(minutes=10))
    second_polls_df = polls.deliver(poll(2, [feature("message first")]), repeat_poll)
    later_messages = [
        make_message(2, "poll first", minutes=10),
        make_message(3, "poll first"),
        make_message(4, "too late", minutes=10, microseconds=1),
    ]
    finish(job.start(second_polls_df, log.deliver(*later_messages), interval=None))
    assert collect_tuples(
        job.read(), "event_id", "poll_id", "msg_offset", "delay_micros"
    ) == [
        ("message first", 2, 1, -600_000_000),
        ("poll first", 1, 2, 600_000_000),
        ("too late", 1, None, None),
    ]
