"""Tests for append commits and the change feed across compactions and crashes."""

import shutil

import pytest

from seismark.sources import commits, compaction
from seismark.sources.batches import IncompleteBatchError
from seismark.sources.commits import CommitLog, TableChangeFeed
from seismark.sources.folders import Folder
from seismark.sources.leases import WriterConflict
from seismark.sources.store import EventStore
from tests.support import at, event, events, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with two commits, each spanning two date partitions."""
    store = EventStore(spark, str(tmp_path / "store")).create()
    for event_id in "ab":
        add(store, event_id)
    return store


def add(store, event_id):
    df = events(
        store.spark, [event(event_id), event(event_id * 2, event_time=at(days=-400))]
    )
    with store.writing() as writer:
        writer.append_unseen(df)


def ids(df):
    return [event_id for (event_id,) in collect_tuples(df, "event_id")]


def received(store, **options):
    change_feed = TableChangeFeed(store.commits, f"{store.root}/consumer", **options)
    change_feed.catch_up()
    return change_feed.read()


def test_change_feed_delivers_rows_exactly_once_after_original_files_are_deleted(
    store, tmp_path
):
    assert collect_tuples(received(store, batch_rows=1), "event_id", "commit_id") == [
        ("a", 0),
        ("aa", 0),
        ("b", 1),
        ("bb", 1),
    ]
    assert Folder(store.spark, f"{store.root}/consumer").numbered_children() == [0, 1]
    assert store.compact() == 2 and received(store).count() == 4
    add(store, "c")
    store.compact()
    add(store, "d")
    for old_dir in tmp_path.glob("store/raw/compactions/*/old"):
        shutil.rmtree(old_dir)
    assert (
        collect_tuples(received(store).drop("commit_id"))
        == collect_tuples(store.events.read())
        and store.events.count() == 8
    )


def test_up_to_date_consumer_reads_only_new_files(store):
    assert (
        len(store.commits.rows_of([store.commits.get(1)]).inputFiles()) == 2
        and store.commits.get(2) is None
    )


@pytest.mark.parametrize("failing_move, stored", [(1, []), (3, ["c", "cc"])])
def test_interrupted_append_is_atomic(spark, store, monkeypatch, failing_move, stored):
    moves, original_move_to = [], Folder.move_to

    def move_or_crash(folder, target):
        moves.append(target)
        if len(moves) == failing_move:
            raise InterruptedError
        original_move_to(folder, target)

    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    with pytest.raises(InterruptedError):
        add(store, "c")
    assert received(store).count() == 4
    add(store, "d")
    assert (
        ids(received(store))
        == ids(spark.table(store.table_name))
        == ["a", "aa", "b", "bb", *stored, "d", "dd"]
    )


def test_append_stores_nothing_if_lease_expires_during_write(store, monkeypatch):
    writer = store.as_writer()
    original_date_folders = commits.date_folders
    monkeypatch.setattr(
        commits,
        "date_folders",
        lambda folder: writer.lease.release() or original_date_folders(folder),
    )
    with pytest.raises(WriterConflict, match="lapsed"):
        add(writer, "c")
    assert store.events.count() == 4


def test_consumer_retries_read_after_concurrent_compaction(store, monkeypatch):
    original_rows_of = CommitLog.rows_of
    compacted_counts = []

    def list_files_then_compact(*args):
        df = original_rows_of(*args)
        compacted_counts.append(store.compact())
        return df

    monkeypatch.setattr(CommitLog, "rows_of", list_files_then_compact)
    assert ids(received(store)) == ["a", "aa", "b", "bb"] and compacted_counts == [2, 0]


def test_consumer_raises_on_missing_rows(store, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_RETRY_SECONDS", ())
    next(tmp_path.glob("store/raw/events/*/*.parquet")).unlink()
    with pytest.raises(IncompleteBatchError, match="has 3 rows, not 4"):
        received(store)


def test_rows_predating_commit_log_become_first_commit(spark, tmp_path):
    events(spark, [event("old")]).write.parquet(
        str(tmp_path / "raw" / "events" / "event_date=2024-01-31")
    )
    store = EventStore(spark, str(tmp_path)).create()
    with pytest.raises(ValueError, match="no commit log"):
        received(store)
    add(store, "a")
    assert collect_tuples(received(store, batch_rows=1), "event_id", "commit_id") == [
        ("a", 1),
        ("aa", 1),
        ("old", 0),
    ]


class TestOvertakenCompaction:
    EVERYTHING = ["a", "aa", "b", "bb", "c", "cc"]

    @pytest.mark.parametrize(
        "knows_it, error", [(True, "lapsed"), (False, "left alone")]
    )
    def test_append_during_verification_aborts_compaction(
        self, store, monkeypatch, knows_it, error
    ):
        writer = store.as_writer()
        original_fingerprint = compaction.fingerprint
        calls = []

        def fingerprint_with_concurrent_append(df):
            if not calls:
                calls.append(writer.lease.release())
                add(store, "c")
            return original_fingerprint(df)

        monkeypatch.setattr(
            compaction, "fingerprint", fingerprint_with_concurrent_append
        )
        if not knows_it:
            monkeypatch.setattr(writer.lease, "confirm", lambda: None)
        with pytest.raises(WriterConflict, match=error):
            writer.compact()
        assert ids(store.events.read()) == self.EVERYTHING
        assert (
            store.compact() == 2
            and ids(store.events.read()) == ids(received(store)) == self.EVERYTHING
        )

    def test_preserves_file_appended_just_before_partition_swap(
        self, store, monkeypatch
    ):
        writer = store.as_writer()
        original_move_to = Folder.move_to
        calls = []

        def move_with_concurrent_append(folder, target):
            if "/old/" in target.path and not calls:
                calls.append(target)
                add(writer, "c")
            original_move_to(folder, target)

        monkeypatch.setattr(Folder, "move_to", move_with_concurrent_append)
        with pytest.raises(WriterConflict, match="left alone: event_date=2024-01-31"):
            writer.compact()
        writer.lease.release()
        assert ids(store.events.read()) == self.EVERYTHING
