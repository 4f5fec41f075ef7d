"""Tests for exclusive writer leases, idempotent loads and in-place compaction."""

import os
import socket
import subprocess
import sys
import time

import pytest

from seismark import schemas
from seismark.jobs import loads
from seismark.plans.store.queries import store_compaction
from seismark.sources import compaction
from seismark.sources.batches import BatchLog
from seismark.sources.folders import Folder
from seismark.sources.layout import CopyMismatchError
from seismark.sources.leases import LEASE_SECONDS, WriterConflict
from seismark.sources.store import EventStore
from seismark.streaming.ingest import start_ingestion
from tests.support import (
    NOW,
    at,
    connect_duckdb,
    event,
    events,
    feature,
    make_df,
    records,
    collect_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store")).create()
    store.load(events(spark, [event("stored"), event("alone", event_time=at(days=-5))]))
    return store


def staged(spark, *rows):
    return make_df(
        spark,
        schemas.STAGED_EVENT_SCHEMA,
        ({"batch_id": 1, "row_id": row_id, **row} for row_id, row in enumerate(rows)),
    )


def files(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_repeated_load_leaves_store_files_unchanged(spark, store, tmp_path):
    staged_df = staged(spark, event("new"), event("no place", latitude=None))
    archive_df = make_df(
        spark,
        schemas.SNAPSHOT_SCHEMA,
        [{"snapshot_id": 1, "polled_at": NOW, "features": [feature("a"), None]}],
    )
    mtimes_per_run = []
    for _ in range(2):
        loads.load_staged(store, staged_df)
        loads.backfill(store, archive_df)
        mtimes_per_run.append(files(tmp_path / "store"))
    assert mtimes_per_run[0] == mtimes_per_run[1]
    loads.load_staged(
        store,
        staged(
            spark,
            event("new"),
            event("no place", latitude=None),
            event("no time", event_time=None),
        ),
    )
    rejected_df = spark.read.option("recursiveFileLookup", True).parquet(
        store.quarantine_path("staged")
    )
    assert collect_tuples(rejected_df, "event_id") == [("no place",), ("no time",)]


def test_writes_are_rejected_while_ingestion_runs(spark, store, tmp_path):
    messages_df = BatchLog(
        spark, str(tmp_path / "inbox"), schemas.MESSAGE_SCHEMA
    ).stream()
    staged_df = staged(spark, event("new"))
    ingestion = start_ingestion(
        messages_df,
        store,
        str(tmp_path / "rejects"),
        str(tmp_path / "progress"),
        interval=1,
    )
    try:
        mtimes_before = files(tmp_path / "store")
        for write in (
            lambda: loads.load_staged(EventStore(spark, store.root), staged_df),
            store.compact,
        ):
            with pytest.raises(WriterConflict, match="already writing"):
                write()
        assert files(tmp_path / "store") == mtimes_before and store.events.count() == 2
    finally:
        ingestion.stop()
    assert loads.load_staged(store, staged_df) == 1


def test_lease_expires_on_owner_process_exit_or_timeout(store, tmp_path):
    def create_lease_and_assert_conflict(host, pid):
        lease_path = tmp_path / "store" / "raw" / "writers" / f"{host}@{pid}@0"
        lease_path.mkdir()
        with pytest.raises(WriterConflict):
            store.as_writer()
        return lease_path

    with subprocess.Popen(
        [sys.executable, "-c", "import sys; sys.stdin.read()"], stdin=subprocess.PIPE
    ) as owner_process:
        create_lease_and_assert_conflict(socket.gethostname(), owner_process.pid)
    store.as_writer().lease.release()
    os.utime(
        create_lease_and_assert_conflict("elsewhere", 1),
        (0, time.time() - LEASE_SECONDS - 1),
    )
    writer = store.as_writer()
    writer.lease.release()
    with pytest.raises(WriterConflict, match="lapsed"):
        writer.append_unseen(store.events.read())


class TestCompaction:
    @pytest.fixture
    def rows(self, spark, store):
        for event_id in "ab":
            loads.load_staged(
                store,
                staged(
                    spark, event(event_id), event(event_id * 2, event_time=at(days=-1))
                ),
            )
        return collect_tuples(store.events.read())

    def test_rewrites_only_fragmented_partitions_and_is_idempotent(
        self, spark, store, rows, tmp_path
    ):
        table_path = tmp_path / "store" / "raw" / "events"
        partition_mtimes = files(table_path / "event_date=2024-01-26")
        assert store.compact() == 2 and collect_tuples(store.events.read()) == rows
        assert (
            collect_tuples(compaction.count_files_by_date(store.events), "files")
            == [(1,)] * 3
        )
        assert (
            files(table_path / "event_date=2024-01-26") == partition_mtimes
            and spark.table(store.table_name).count() == 6
        )
        mtimes_after = files(tmp_path / "store")
        assert store.compact() == 0 and files(tmp_path / "store") == mtimes_after

    @pytest.mark.parametrize("failing_move", [2, 3])
    def test_next_writer_completes_interrupted_compaction(
        self, spark, store, rows, monkeypatch, failing_move
    ):
        move_targets = []
        original_move_to = Folder.move_to

        def failing_move_to(folder, target):
            move_targets.append(target)
            if len(move_targets) == failing_move:
                raise InterruptedError
            original_move_to(folder, target)

        monkeypatch.setattr(Folder, "move_to", failing_move_to)
        with pytest.raises(InterruptedError):
            store.compact()
        assert loads.load_staged(store, staged(spark, event("aa"))) == 0
        assert collect_tuples(store.events.read()) == rows and store.compact() == 0

    def test_checksum_mismatch_leaves_store_files_unchanged(
        self, store, rows, monkeypatch, tmp_path
    ):
        mtimes_before = files(tmp_path / "store")
        checksums = iter([(1, 1), (1, 2)])
        monkeypatch.setattr(compaction, "fingerprint", lambda df: next(checksums))
        with pytest.raises(CopyMismatchError):
            store.compact()
        assert files(tmp_path / "store") == mtimes_before


def test_compacts_captured_table_to_one_file_per_partition(spark, data_dir):
    partitions = records(store_compaction(spark, data_dir))
    assert all(
        partition["files_after"] == 1
        and partition["distinct_ids"] == partition["event_count"]
        for partition in partitions
    )
    assert max(partition["files_before"] for partition in partitions) > 1
    [(source_count,)] = (
        connect_duckdb(data_dir).sql("SELECT count(*) FROM quakes").fetchall()
    )
    assert (
        sum(
            partition["event_count"] - partition["new_events"]
            for partition in partitions
        )
        == source_count
    )
