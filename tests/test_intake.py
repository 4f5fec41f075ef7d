"""Tests for directory ingestion with arbitrary file names, sizes, modification times and batch sizes."""

import base64
import bz2
import gzip
import io
import json
import os

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs

from seismark.operators.messages import decode
from seismark.session import default_settings
from seismark.settings import BATCH_BYTES_SETTING
from seismark.sources import manifests
from seismark.sources.batches import BatchLog
from seismark.sources.intake import FeedFileIntake, MessageFiles
from seismark.sources.manifests import FileManifest
from seismark.sources.store import EventStore
from seismark.sources.topics import FolderTopic
from seismark.streaming.publish import open_publish_log, start_publishing
from seismark.streaming.runner import start_feeding
from seismark.streaming.system import (
    ingest_message_files,
    read_intake_ledger,
    publish_documents,
)
from tests.support import NOW, event, feature, message, collect_tuples, wait_until


def make_feed_response(*features):
    return json.dumps({"features": features}).encode()


def saved(offset, content):
    payload = message(offset, content)["payload"]
    encoded = None if payload is None else base64.b64encode(payload).decode()
    return json.dumps(
        {"msg_offset": offset, "sent_at": NOW.isoformat(), "payload": encoded}
    ).encode()


def rejects(store, name, *columns):
    return collect_tuples(
        store.spark.read.option("recursiveFileLookup", True).parquet(
            store.quarantine_path(name)
        ),
        *columns,
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "loose files").mkdir()
    return tmp_path / "loose files"


def test_publishes_files_with_any_name_and_quarantines_malformed_files(
    spark, folder, tmp_path
):
    names = [
        "2024-01-30T23:59:07.json",
        "_b.json",
        ".c.json",
        "d*[1]{a,b}?%20 +\\\n",
        "e._COPYING_",
        "é😀",
        "\uffff",
    ]
    names += ["2024/01/_a.json", "2024/02/_a.json"]
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            make_feed_response(feature(name), feature("shared"), None)
        )
    (folder / os.fsdecode(b"latin \xe9")).write_bytes(
        make_feed_response(feature("latin \\xe9"))
    )
    # Synthetic responses, deliberately malformed.
    malformed = {
        "empty": b"",
        "cut off": make_feed_response(feature("x"))[:-1],
        "list": b"[]",
        "binary": b"\xff\xfe",
    }
    for name, content in {**malformed, "quiet": make_feed_response()}.items():
        (folder / name).write_bytes(content)
    (folder / "_unfinished").mkdir()
    (folder / "_unfinished" / "f.json").write_bytes(
        make_feed_response(feature("too early"))
    )

    store = EventStore(spark, str(tmp_path / "store"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    published = dict(
        collect_tuples(
            publish_documents(str(folder), topic, store), "event_id", "file_name"
        )
    )
    assert published == {name: name for name in [*names, "latin \\xe9"]} | {
        "shared": ".c.json"
    }
    assert dict(rejects(store, "documents", "poll_id", "feature_index")) == (
        dict.fromkeys(malformed, -1) | dict.fromkeys(names, 2)
    )
    entries = {
        name: entry
        for name, *entry in collect_tuples(
            read_intake_ledger(store), "file_name", "status", "records"
        )
    }
    assert entries == {
        **dict.fromkeys(names, ["read", 3]),
        **dict.fromkeys(malformed, ["quarantined", 0]),
        "latin \\xe9": ["read", 1],
        "quiet": ["read", 0],
    }


def test_small_batches_with_reversed_mtimes_match_single_batch(spark, folder, tmp_path):
    for i in range(4):
        file = folder / f"{i}.json"
        file.write_bytes(
            make_feed_response(
                *(feature(str(event_id), mag=i) for event_id in (i + 1, i))
            )
        )
        os.utime(file, (0, 10**9 - i * 10**8))
    results = []
    for limit in (2**30, 1):
        store = EventStore(spark, f"{tmp_path}/{limit}")
        topic = FolderTopic(spark, f"{tmp_path}/topic-{limit}")
        with default_settings(spark, {BATCH_BYTES_SETTING: str(limit)}):
            publish_documents(str(folder), topic, store)
        batch_count = (
            open_publish_log(spark, store.progress_path("publish-documents"))
            .read()
            .count()
        )
        results.append(
            (
                batch_count,
                collect_tuples(
                    decode(topic.read()), "msg_offset", "event_id", "magnitude"
                ),
            )
        )
    expected = [(1, "1", 0), (2, "0", 0), (3, "2", 1), (4, "3", 2), (5, "4", 3)]
    assert results == [(1, expected), (4, expected)]


@pytest.mark.usefixtures("many_partitions")
def test_batches_are_bounded_and_ordered_by_file_name(spark, folder, tmp_path):
    sizes = {f"{i:03}": i * 7919 % 3000 for i in range(200)}
    for name, size in sizes.items():
        (folder / name).write_bytes(b"x" * size)
    manifest = FileManifest(spark, str(folder), str(tmp_path / "manifest"), 400_000)
    assert manifest.extend(7) and not manifest.extend(10)
    batches = {
        batch.batch_id: manifest.read(batch).collect()
        for batch in manifest.latest_batches()
    }
    assert list(batches) == [7, 8, 9] and all(
        len(splits) <= 400_000 / 4096 for splits in batches.values()
    )
    actual_sizes = [
        (split.file_name, len(split.records[0].content))
        for splits in batches.values()
        for split in splits
    ]
    assert actual_sizes == list(sizes.items())


@pytest.mark.parametrize("failing_append", [3, 4])
def test_restart_ingests_each_file_exactly_once(
    spark, folder, tmp_path, monkeypatch, failing_append
):
    for name in "abc":
        (folder / name).write_bytes(make_feed_response(feature(name)))
    calls, original_append = [], BatchLog.append

    def append_or_crash(*args, **kwargs):
        calls.append(args)
        if len(calls) == failing_append:
            raise InterruptedError
        return original_append(*args, **kwargs)

    monkeypatch.setattr(BatchLog, "append", append_or_crash)
    with pytest.raises(InterruptedError):
        FeedFileIntake(spark, str(folder), str(tmp_path / "intake"), 1).catch_up()
    for name in "ac":
        (folder / name).unlink()
    (folder / "0 restored").write_bytes(make_feed_response())
    os.utime(folder / "0 restored", (0, 0))
    intake = FeedFileIntake(spark, str(folder), str(tmp_path / "intake"))
    intake.catch_up()
    assert collect_tuples(intake.ledger(), "file_name", "run", "status") == [
        ("0 restored", 2, "read"),
        ("a", 2 if failing_append == 3 else 1, "read"),
        ("b", 2, "read"),
        ("c", 2, "missing"),
    ]
    assert collect_tuples(intake.read(), "poll_id", "http_status") == [
        ("0 restored", 200),
        ("a", 200),
        ("b", 200),
        ("c", None),
    ]


def test_partially_written_response_is_reprocessed(spark, folder, tmp_path):
    intake = FeedFileIntake(spark, str(folder), str(tmp_path / "intake"))
    compressed = gzip.compress(make_feed_response(feature("a")))
    (folder / "plain.json.gz").write_bytes(make_feed_response())
    for content, expected_entry in (
        (compressed[:30], ("quarantined", 0)),
        (compressed, ("read", 1)),
    ):
        (folder / "a.json").write_bytes(content)
        intake.catch_up()
        assert collect_tuples(intake.ledger(), "file_name", "status", "records") == [
            ("a.json", *expected_entry),
            ("plain.json.gz", "read", 0),
        ]
    assert collect_tuples(intake.read().filter("poll_id = 'a.json'"), "body") == [
        (make_feed_response(feature("a")).decode(),),
        (None,),
    ]


def test_appended_or_replaced_message_file_loses_no_lines(spark, folder, tmp_path):
    intake = MessageFiles(spark, str(folder), str(tmp_path / "intake"))
    for content in (b"one\n", b"one\ntwo\n", b"new\n", b"new\n"):
        (folder / "today.log").write_bytes(content)
        intake.catch_up()
    assert collect_tuples(intake.read(), "payload", "position") == [
        (b"new", 0),
        (b"one", 0),
        (b"two", 4),
    ]
    assert collect_tuples(intake.ledger()) == [("today.log", 1, "read", 3, 12)]


def test_partially_written_message_is_stored_once_complete(spark, folder, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    content = b"\n".join(saved(n, event(n)) for n in (1, 2, 3))
    for size in (len(content) // 2, len(content)):
        (folder / "today.log").write_bytes(content[:size])
        ingest_message_files(str(folder), store)
    assert collect_tuples(store.events.read(), "event_id") == [("1",), ("2",), ("3",)]
    assert len(rejects(store, "messages-files", "payload")) == 1


def test_rotated_log_is_fully_read_and_mtime_only_change_is_skipped(
    spark, folder, tmp_path
):
    versions = [b"one\n", b"two\n", b"two\n", b"six\nten\n", b"six\nten\nend\n"]
    for i, content in enumerate(versions):
        (folder / "today.log").write_bytes(content)
        os.utime(folder / "today.log", (0, 1000 - i))
        (
            intake := MessageFiles(spark, str(folder), str(tmp_path / "intake"))
        ).catch_up()
    assert collect_tuples(intake.read(), "payload") == [
        (b"end",),
        (b"one",),
        (b"six",),
        (b"ten",),
        (b"two",),
    ]


def test_response_overwritten_with_same_size_is_reprocessed(spark, folder, tmp_path):
    intake = FeedFileIntake(spark, str(folder), str(tmp_path / "intake"))
    for mtime, event_id in enumerate("aab"):
        (folder / "latest.json").write_bytes(make_feed_response(feature(event_id)))
        os.utime(folder / "latest.json", (0, mtime))
        intake.catch_up()
    assert collect_tuples(intake.read(), "body") == [
        (make_feed_response(feature(event_id)).decode(),) for event_id in "ab"
    ]


def test_decompresses_message_files_and_quarantines_truncated_archive(
    spark, folder, tmp_path
):
    large_content = b"".join(b"%0999d\n" % i for i in range(3000))
    contents = {
        "1.gz": gzip.compress(large_content) + gzip.compress(b"second member"),
        "2.log": b"BZh is only text\n",
        "3.bz2": bz2.compress(b"a\n\nb\n"),
        "4.zst": pa.compress(b"c\n", "zstd", asbytes=True),
        "5.gz": gzip.compress(b""),
        # Deliberately truncated.
        "6.gz": gzip.compress(large_content)[:20],
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    (intake := MessageFiles(spark, str(folder), str(tmp_path / "intake"))).catch_up()
    expected_entries = [
        ("read", 3001),
        ("read", 1),
        ("read", 2),
        ("read", 1),
        ("read", 0),
        ("quarantined", 1),
    ]
    assert collect_tuples(
        intake.ledger(), "file_name", "status", "records", "bytes"
    ) == [
        (name, *entry, len(content))
        for (name, content), entry in zip(contents.items(), expected_entries)
    ]
    lines = collect_tuples(
        intake.read().filter("file_name = '1.gz'"), "position", "payload"
    )
    assert lines == [
        (1000 * i, line)
        for i, line in enumerate([*large_content.split(), b"second member"])
    ]


@pytest.mark.parametrize("codec", ["gzip", "bz2", "zstd"])
def test_corrupt_archive_ends_with_null_record_but_io_error_propagates(codec):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise ConnectionResetError

    content = b"\n".join(b"%d" % i for i in range(1000))
    compressed = (
        bz2.compress(content)
        if codec == "bz2"
        else pa.compress(content, codec, asbytes=True)
    )
    # Synthetic archives, deliberately corrupted.
    for corrupted in (compressed[:-9], compressed[:10] + b"\xff" * len(compressed)):
        assert (
            list(manifests._read_compressed_lines(io.BytesIO(corrupted), codec))[-1][
                -1
            ][1]
            is None
        )
    with pytest.raises(ConnectionResetError):
        list(manifests._read_compressed_lines(FailingStream(compressed), codec))


@given(st.text("ab \n", max_size=30), st.sets(st.integers(1, 30)))
def test_incremental_reads_of_growing_file_return_complete_lines(text, sizes):
    content = text.encode()
    lines_by_offset = {}
    previous_size = 0
    fingerprint = None
    for size in sorted({min(size, len(content)) for size in sizes} | {len(content)}):
        state = manifests._get_file_state(
            io.BytesIO(content[:size]), size, previous_size, fingerprint, by_lines=True
        )
        lines_by_offset.update(
            manifests._read_lines(io.BytesIO(content[:size]), state["done"], size)
        )
        previous_size, fingerprint = size, state["seal"]
    assert list(lines_by_offset.values()) == [
        line for line in content.split(b"\n") if line.strip()
    ]


def test_long_partial_line_resumes_from_line_start():
    assert (
        manifests._find_resume_offset(io.BytesIO(b"one\n" + b"x" * 10**6), 10**6) == 4
    )


def test_streaming_publisher_picks_up_new_files(spark, tmp_path):
    folder = tmp_path / "not there yet"
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    intake = FeedFileIntake(spark, str(folder), str(tmp_path / "intake"))
    paths = str(tmp_path / "rejects"), str(tmp_path / "progress")
    active_queries = [
        *start_feeding(intake, 0.2),
        start_publishing(intake.stream(), topic, *paths, 0.2),
    ]
    try:
        (tmp_path / "ready").mkdir()
        (tmp_path / "ready" / "a.json").write_bytes(make_feed_response(feature("a")))
        (tmp_path / "ready").rename(folder)
        wait_until(topic.knows_batches)
    finally:
        for query in active_queries:
            query.stop()
    assert collect_tuples(decode(topic.read()), "event_id") == [("a",)]


@given(st.text("ab \r\n", max_size=40), st.integers(1, 12))
def test_splits_of_any_size_return_each_line_once(text, split_size):
    content = text.encode()
    starts = range(0, len(content), split_size)
    lines = [
        line
        for start in starts
        for line in manifests._read_lines(
            io.BytesIO(content), start, start + split_size
        )
    ]
    assert [line for _, line in lines] == [
        line for line in content.split(b"\n") if line.strip()
    ]
    assert all(content[position:].startswith(line) for position, line in lines)


def test_lists_object_store_files_and_reads_lines(folder, monkeypatch):
    (folder / "_a:1").write_bytes(b"one\ntwo\n")
    requested_uris = []

    class FakeFileSystem:
        @staticmethod
        def from_uri(uri):
            requested_uris.append(uri)
            return fs.LocalFileSystem(), str(folder)

    monkeypatch.setattr(fs, "FileSystem", FakeFileSystem)
    raw_folder = manifests._RawFolder("s3a://made-up/a b")
    assert requested_uris == ["s3://made-up/a%20b"] and [
        entry["size"] for entry in raw_folder.entries(b"")
    ] == [8]
    with raw_folder.open(b"_a:1") as file:
        assert manifests._read_lines(file, 2, 8) == [(4, b"two")]


@pytest.mark.parametrize("limit", [2**30, 450])
def test_message_file_ingestion_is_independent_of_batch_size(
    spark, folder, tmp_path, limit
):
    lines = [
        saved(9, event("a", magnitude=1)),
        saved(10, b"\xff\n"),
        b"",
        saved(11, None),
        saved(12, event("b")),
    ]
    (folder / "_1:00.log").write_bytes(b"\n".join(lines) + b"\n")
    raw_payload = message(0, event("bare"))["payload"]
    (folder / "_2:00.log").write_bytes(
        b"\n".join([saved(5, event("a", magnitude=2)), lines[1], b"{cut", raw_payload])
    )
    (folder / "empty.log").touch()
    os.utime(folder / "_2:00.log", (0, 0))
    store = EventStore(spark, str(tmp_path / "store"))
    with default_settings(spark, {BATCH_BYTES_SETTING: str(limit)}):
        ingest_message_files(str(folder), store)
    assert collect_tuples(store.events.read(), "event_id", "magnitude") == [
        ("a", 1),
        ("b", 3),
        ("bare", 3),
    ]
    assert rejects(store, "messages-files", "payload") == [
        (b"{cut",),
        (b"\xff\n",),
        (None,),
    ]
    assert collect_tuples(read_intake_ledger(store)) == [
        ("topic", file.name, 1, "read", count, file.stat().st_size)
        for file, count in zip(sorted(folder.iterdir()), (4, 4, 0))
    ]
    messages_df = MessageFiles(
        spark, str(folder), store.progress_path("topic-files")
    ).read()
    assert collect_tuples(
        messages_df.filter("msg_offset = 9"), "position", "sent_at"
    ) == [(0, NOW)]
