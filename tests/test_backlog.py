"""Tests of Parquet backlogs where file order does not reflect row order."""

import os

import pytest
from pyarrow import parquet

from seismark import schemas
from seismark.session import default_settings
from seismark.settings import BATCH_BYTES_SETTING
from seismark.sources.batches import BatchLog
from seismark.sources.store import EventStore
from seismark.streaming.backlog import SortedBacklog
from seismark.streaming.ingest import open_ingest_log
from seismark.streaming.runner import finish, start
from seismark.streaming.system import ingest_restored_topic
from tests.support import (
    make_arrow_table,
    event,
    delete_last_commit,
    message,
    collect_tuples,
    wait_until,
)


@pytest.fixture
def land(tmp_path):
    """Provide a helper that writes a file to the topic directory, with one revision of the same event per offset."""
    (tmp_path / "topic").mkdir()

    def write_topic_file(file_name, offsets, modified):
        rows = [message(offset, event("a", magnitude=offset)) for offset in offsets]
        parquet.write_table(
            make_arrow_table(schemas.MESSAGE_SCHEMA, rows), tmp_path / "landing"
        )
        os.utime(tmp_path / "landing", (modified, modified))
        (tmp_path / "landing").rename(tmp_path / "topic" / file_name)

    return write_topic_file


@pytest.fixture
def backlog(spark, tmp_path):
    source = BatchLog(spark, str(tmp_path / "topic"), schemas.MESSAGE_SCHEMA)
    return SortedBacklog(source, ["msg_offset"], str(tmp_path / "sorted"))


def offsets_by_batch(backlog, checkpoint):
    batches = []

    def record_offsets(batch_df, _batch_id):
        batches.append([offset for (offset,) in collect_tuples(batch_df, "msg_offset")])

    finish(start(backlog.stream(), record_offsets, str(checkpoint), None))
    return [batch for batch in batches if batch]


def test_minimum_size_batches_preserve_offset_order_after_crash(
    spark, land, backlog, tmp_path
):
    land("a", [5, 1], modified=10**9)
    land("b", [4, 2, 5], modified=1)
    land("empty", [], modified=2)
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        backlog.start()
        delete_last_commit(tmp_path / "sorted" / "progress")
        land("restored", [7, 3], modified=0)
        backlog.start()
        assert offsets_by_batch(backlog, tmp_path / "reader") == [
            [1],
            [2],
            [4],
            [5, 5],
            [3],
            [7],
        ]


@pytest.mark.parametrize(("limit", "batches"), [(2**30, 1), (1, 3)])
def test_stores_lowest_offset_regardless_of_mtime_and_batch_size(
    spark, land, tmp_path, limit, batches
):
    land("first", [1], modified=10**9)
    land("later", [2, 3], modified=1)
    store = EventStore(spark, str(tmp_path / "store"))
    with default_settings(spark, {BATCH_BYTES_SETTING: str(limit)}):
        ingest_restored_topic(str(tmp_path / "topic"), store)
    assert collect_tuples(store.events.read(), "event_id", "magnitude") == [("a", 1)]
    assert (
        open_ingest_log(spark, store.progress_path("ingest"))
        .read()
        .filter("received > 0")
        .count()
        == batches
    )


def test_running_backlog_processes_new_files(land, backlog, tmp_path):
    (query,) = backlog.start(0.2)
    try:
        land("a", [2, 1], modified=0)
        wait_until((tmp_path / "sorted" / "rows" / "0").exists)
    finally:
        query.stop()
    assert offsets_by_batch(backlog, tmp_path / "reader") == [[1, 2]]
