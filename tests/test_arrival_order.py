"""Tests of streaming jobs with out-of-order input, many small micro-batches, or a long batch history."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from seismark import schemas
from seismark.session import default_settings
from seismark.settings import BATCH_BYTES_SETTING
from seismark.sources.batches import PartitionedLog
from seismark.sources.captures import CaptureReplay
from seismark.sources.events import EventTable
from seismark.sources.store import EventStore
from seismark.sources.topics import FolderTopic
from seismark.streaming.alerts import StrongAlerts
from seismark.streaming.delays import PublishDelays
from seismark.streaming.ingest import open_ingest_log, start_ingestion
from seismark.streaming.log_order import ExpiringDedup, Lateness
from seismark.streaming.publish import open_publish_log, start_publishing
from seismark.streaming.runner import finish
from seismark.streaming.summaries import CellTotals, HourlyFigures
from seismark.streaming.system import publish_documents
from tests.support import (
    InputFolder,
    at,
    event,
    feature,
    delete_last_commit,
    message,
    poll,
    collect_tuples,
    write_captures,
)


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a helper that runs a job on each input batch in turn and returns the job and its last query progress."""

    def run_job(job_type, schema, *batches):
        source = InputFolder(spark, str(tmp_path / "inbox"), schema)
        job = job_type(spark, str(tmp_path / "job"))
        for rows in batches:
            finish(query := job.start(source.deliver(*rows), interval=None))
        return job, query.lastProgress

    return run_job


def test_out_of_order_poll_does_not_republish_events(spark, tmp_path):
    poll_source = InputFolder(spark, str(tmp_path / "in"), schemas.POLL_SCHEMA)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    checkpoint = str(tmp_path / "progress")
    for rows in (
        [poll(10, [feature("a"), feature("a"), None]), poll(11, "?")],
        [poll(5, [feature("a"), feature("b")])],
    ):
        finish(
            query := start_publishing(
                poll_source.deliver(*rows),
                topic,
                str(tmp_path / "rejects"),
                checkpoint,
                None,
            )
        )
        delete_last_commit(tmp_path / "progress")
    assert [
        json.loads(payload)["event_id"]
        for _, payload in collect_tuples(topic.read(), "msg_offset", "payload")
    ] == ["a", "b"]
    assert collect_tuples(open_publish_log(spark, checkpoint).read()) == [
        (0, 1, 3, 1, 1, 1, 1),
        (1, 0, 2, 0, 1, 1, 2),
    ]
    assert query.lastProgress.numInputRows == 1


def test_out_of_order_offset_is_reported_but_not_counted(follow):
    job, progress = follow(
        HourlyFigures,
        schemas.MESSAGE_SCHEMA,
        [message(10, event("a"))],
        [message(5, event("a", magnitude=9))],
    )
    assert collect_tuples(job.read(), "total_events", "strongest") == [(1, 3.0)]
    assert progress.observedMetrics["arrivals"].overtaken == 1


def test_out_of_order_staged_row_is_not_counted(follow):
    batches = (
        [{"batch_id": batch_id, "row_id": batch_id, **event("a")}]
        for batch_id in (10, 5)
    )
    assert collect_tuples(
        follow(CellTotals, schemas.STAGED_EVENT_SCHEMA, *batches)[0].read(),
        "event_count",
    ) == [(1,)]


def test_out_of_order_offset_does_not_duplicate_alerts(follow):
    late_messages = [
        message(5, event("a", magnitude=6.5)),
        message(4, event("a", magnitude=5.5)),
    ]
    job, _ = follow(
        StrongAlerts,
        schemas.MESSAGE_SCHEMA,
        [message(10, event("a", magnitude=6.0))],
        late_messages,
    )
    assert collect_tuples(job.read(), "band", "msg_offset") == [("red", 10)]


@pytest.mark.parametrize("job_type", [ExpiringDedup, Lateness])
def test_log_order_jobs_fail_on_out_of_order_message(follow, job_type):
    with pytest.raises(
        StreamingQueryException, match="Message 5 arrived after message 10"
    ):
        follow(
            job_type,
            schemas.MESSAGE_SCHEMA,
            [message(10, event("a"))],
            [message(10, event("a")), message(5, event("b"))],
        )


def test_log_order_jobs_require_single_partition(follow):
    with pytest.raises(StreamingQueryException, match="single partition"):
        follow(
            Lateness,
            f"{schemas.MESSAGE_SCHEMA}, partition int",
            [{**message(1, event("a")), "partition": 1}],
        )


def test_timestamped_files_publish_each_event_id_once(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    feed_dir.mkdir()
    for name, magnitude in (
        ("2024-01-30T11-00.json", 5.0),
        ("2024-01-30T10-00 +1%.json", 4.0),
    ):
        (feed_dir / name).write_text(
            json.dumps({"features": [feature("a", mag=magnitude), feature("b")]})
        )
    (feed_dir / "2024-01-30T09-00.json").write_text("cut off")
    for _ in range(2):
        published_df = publish_documents(
            str(feed_dir), topic, EventStore(spark, str(tmp_path / "store"))
        )
        assert collect_tuples(
            published_df, "event_id", "file_name", "feature_index", "magnitude"
        ) == [
            ("a", "2024-01-30T10-00 +1%.json", 0, 4.0),
            ("b", "2024-01-30T10-00 +1%.json", 1, 3.0),
        ]


def test_ingestion_deduplicates_across_small_batches_without_rereading_table(
    spark, tmp_path, monkeypatch
):
    rows = [
        message(
            offset,
            event(offset % 37, magnitude=offset, event_time=at(days=-offset % 3)),
        )
        for offset in range(100)
    ]
    data_dir = write_captures(tmp_path, quake_messages=reversed(rows))
    monkeypatch.setattr("seismark.sources.captures._MOST_ROWS_PER_FILE", 10)
    replay = CaptureReplay(spark, data_dir, "quake_messages", str(tmp_path / "inbox"))
    store = EventStore(spark, str(tmp_path / "store"))
    batches_with_reads = []
    original_read = EventTable.read
    reports = []
    monkeypatch.setattr(
        EventTable,
        "read",
        lambda *args: batches_with_reads.append(len(reports)) or original_read(*args),
    )
    paths = str(tmp_path / "rejects"), str(tmp_path / "progress")
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        for _ in replay.deliveries():
            finish(
                start_ingestion(
                    replay.inbox.stream(), store, *paths, None, on_batch=reports.append
                )
            )
    assert len(reports) >= 10 and set(batches_with_reads) == {0}
    assert collect_tuples(spark.table(store.table_name), "magnitude") == [
        (offset,) for offset in range(37)
    ]
    assert collect_tuples(
        open_ingest_log(spark, paths[1])
        .read()
        .agg(F.sum("received"), F.sum("inserted"))
    ) == [(100, 37)]


def test_new_checkpoint_cannot_reuse_existing_quarantine(spark, tmp_path):
    message_stream = InputFolder(
        spark, str(tmp_path / "inbox"), schemas.MESSAGE_SCHEMA
    ).deliver(message(1, b"?"))
    store = EventStore(spark, str(tmp_path / "store"))
    quarantine_path = str(tmp_path / "rejects")
    finish(
        start_ingestion(
            message_stream, store, quarantine_path, str(tmp_path / "progress"), None
        )
    )
    with pytest.raises(ValueError, match="other progress"):
        start_ingestion(
            message_stream, store, quarantine_path, str(tmp_path / "new progress"), None
        )


def test_partitioned_log_compacts_old_changes_and_prunes_partitions(spark, tmp_path):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    log = PartitionedLog(
        spark, str(tmp_path), "day bigint, n bigint", sum_by_day, most_changes=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        log.append(
            batch_id,
            spark.range(-1, 1, numPartitions=1).selectExpr("id AS day", "1L AS n"),
            F.col("day"),
        )
    assert collect_tuples(sum_by_day(log.read())) == [(-1, 6), (0, 6)]
    assert collect_tuples(sum_by_day(log.read([0, 7], before=4))) == [(0, 4)]
    assert len(log.read([0]).inputFiles()) <= 2 and all(
        "/parts/0/" in file for file in log.read([0]).inputFiles()
    )
    log.release(below=0)
    assert collect_tuples(log.read().select("day").distinct()) == [(0,)]


def test_late_batch_reads_only_affected_day_partition(spark, tmp_path, monkeypatch):
    poll_source = InputFolder(spark, str(tmp_path / "polls"), schemas.POLL_SCHEMA)
    message_source = InputFolder(spark, str(tmp_path / "log"), schemas.MESSAGE_SCHEMA)
    job = PublishDelays(spark, str(tmp_path / "job"))
    timestamps = [at(days=-day, hours=12) for day in range(1, 5)]
    poll_stream = poll_source.deliver(
        *(poll(day, [feature(day)], polled_at=ts) for day, ts in enumerate(timestamps))
    )
    message_stream = message_source.deliver(
        *(message(day, event("other"), ts) for day, ts in enumerate(timestamps))
    )
    finish(job.start(poll_stream, message_stream, interval=None))

    files_read = []
    original_read = PartitionedLog.read
    monkeypatch.setattr(
        PartitionedLog,
        "read",
        lambda *args: files_read.extend((df := original_read(*args)).inputFiles())
        or df,
    )
    finish(
        job.start(
            poll_stream,
            message_source.deliver(message(9, event(2), timestamps[2])),
            interval=None,
        )
    )
    assert {file.split("/parts/")[1].split("/")[0] for file in files_read} == {
        str(int(timestamps[2].timestamp() // 86400))
    }
    assert collect_tuples(
        job.read().filter("msg_offset IS NOT NULL"), "event_id", "msg_offset"
    ) == [("2", 9)]
