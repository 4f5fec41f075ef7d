import math
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seismark import schemas, session
from seismark.jobs import loads
from seismark.jobs.dashboard import refresh_dashboard
from seismark.sources import layout
from seismark.sources.batches import BatchLog, VersionedTables
from seismark.sources.captures import CaptureReplay, read_capture
from seismark.sources.database import (
    SETTINGS_PREFIX,
    EventDatabase,
    embedded_database,
    open_database,
)
from seismark.sources.store import EventStore
from tests.support import (
    NOW,
    make_arrow_table,
    at,
    event,
    events,
    feature,
    make_df,
    physical_plan,
    records,
    collect_tuples,
)


def staged(spark, *batches):
    rows = [
        {
            "batch_id": 10 * batch_number,
            "row_id": 1000 - 100 * batch_number + index,
            **row,
        }
        for batch_number, batch in enumerate(batches, 1)
        for index, row in enumerate(batch)
    ]
    return make_df(spark, schemas.STAGED_EVENT_SCHEMA, rows)


def data_files(folder):
    return sorted(folder.rglob("*.parquet"))


@pytest.fixture
def store(spark, tmp_path):
    """Return an event store preloaded with one event."""
    store = EventStore(spark, str(tmp_path / "store")).create()
    store.load(events(spark, [event("stored", magnitude=2.0)]))
    return store


@pytest.fixture
def batches(spark):
    other_date = at(days=-9)
    return staged(
        spark,
        [
            event("a", magnitude=math.nan),
            event("a", magnitude=4.0),
            event("a"),
            event("stored", event_time=other_date),
        ],
        [
            event("b", magnitude=5.0),
            event("stored", latitude=None),
            event("a", event_time=other_date),
        ],
        [event(None)],
        [
            event("b", magnitude=6.0),
            event("B", depth_km=math.inf),
            event("c", longitude=math.inf, magnitude=None),
        ],
    )


def test_load_staged_keeps_first_valid_row_and_is_idempotent(store, batches, tmp_path):
    assert loads.load_staged(store, batches, loaded_at=at(days=1)) == 3
    files = data_files(tmp_path / "store" / "raw")
    assert loads.load_staged(store, batches) == 0
    assert data_files(tmp_path / "store" / "raw") == files
    assert collect_tuples(
        store.events.read(),
        "event_id",
        "magnitude",
        "depth_km",
        "tsunami",
        "ingested_at",
    ) == [
        ("B", 3.0, None, None, at(days=1)),
        ("a", 4.0, None, None, at(days=1)),
        ("b", 5.0, None, None, at(days=1)),
        ("stored", 2.0, None, None, None),
    ]
    quarantined_df = store.spark.read.parquet(f"{store.quarantine_path('staged')}/0")
    assert collect_tuples(quarantined_df, "event_id", "reason") == [
        ("stored", "no_latitude")
    ]


def test_load_ignores_uncommitted_files_from_killed_job(spark, store, tmp_path):
    # Simulate a process that crashed after task commit but before job commit.
    task_dir = (
        tmp_path
        / "store/raw/events/_temporary/0/task_202401310000_0001_m_000000/event_date=2024-01-31"
    )
    task_dir.mkdir(parents=True)
    parquet.write_table(
        make_arrow_table(schemas.STORED_EVENT_SCHEMA, [event("a")]),
        task_dir / "part-0.parquet",
    )
    loads.load_staged(store, staged(spark, [event("a")]))
    assert collect_tuples(store.events.read(), "event_id") == [("a",), ("stored",)]


def test_insert_rejects_entire_load_with_incomplete_event(spark, store):
    with pytest.raises(Exception, match="no_longitude"):
        store.insert_if_absent(
            events(spark, [event("fine"), event("bad", longitude=None)]), ["event_id"]
        )
    assert store.events.read().count() == 1


def test_tsunami_defaults_to_false_only_when_column_is_missing(spark, store):
    loads.load_staged(store, staged(spark, [event("a")]).drop("tsunami"))
    assert collect_tuples(store.events.read(), "event_id", "tsunami") == [
        ("a", False),
        ("stored", None),
    ]


def test_rolled_back_batch_inserts_no_rows(store, batches):
    assert collect_tuples(loads.load_complete_batches(store, batches)) == [
        (10, "committed", 3, 0, 1),
        (20, "rolled_back", 3, 1, 0),
        (30, "empty", 0, 0, 0),
        (40, "committed", 2, 0, 2),
    ]
    assert collect_tuples(store.events.read(), "event_id", "magnitude") == [
        ("B", 3.0),
        ("a", 4.0),
        ("b", 6.0),
        ("stored", 2.0),
    ]


def test_merge_upserts_latest_revision_and_is_idempotent(store, batches):
    merged_df = loads.merge_revisions(store, store.events.read(), batches)
    assert collect_tuples(
        merged_df, "event_id", "magnitude", "event_time", "action"
    ) == [
        ("B", 3.0, NOW, "inserted"),
        ("a", 3.0, at(days=-9), "inserted"),
        ("b", 6.0, NOW, "inserted"),
        ("stored", 3.0, at(days=-9), "updated"),
    ]
    rerun_df = loads.merge_revisions(store, store.events.read(), batches)
    assert collect_tuples(rerun_df) == collect_tuples(
        merged_df.withColumn("action", F.lit("unchanged"))
    )


def test_backfill_keeps_first_complete_feature_and_is_idempotent(spark, store):
    features = [
        feature("a", mag=None),
        feature("a", [1.0]),
        feature("a", mag=4.6),
        feature("a"),
        feature("stored"),
    ]
    archive_df = make_df(
        spark,
        schemas.SNAPSHOT_SCHEMA,
        [{"snapshot_id": 1, "polled_at": NOW, "features": features}],
    )
    assert collect_tuples(
        loads.backfill(store, archive_df), "event_id", "magnitude"
    ) == [("a", 4.599999904632568)]
    assert loads.backfill(store, archive_df).isEmpty()


def test_readiness_check_does_not_create_store(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "new"))
    assert store.events.readiness([(NOW, 1)]) == (["missing"], None)
    assert not (tmp_path / "new").exists() and not spark.catalog.databaseExists(
        store.raw_namespace
    )


def test_readiness_includes_window_start(store):
    windows = [(at(hours=1), 1), (at(hours=1, microseconds=1), 1)]
    assert store.events.readiness(windows) == (["ready", "empty"], 1)


def test_store_registered_under_another_catalog_name_reads_same_events(spark, store):
    attached_store = EventStore(spark, store.root, "attached").create()
    assert (
        spark.table("attached_raw.events").count()
        == spark.table(store.table_name).count()
        == 1
    )
    with pytest.raises(ValueError, match="already holds events"):
        attached_store.load(events(spark, [event("x")]))


def test_store_resolves_relative_root(spark):
    assert EventStore(spark, "some/where/").root.endswith("/some/where")
    assert EventStore(spark, "some/where").root.startswith("file:/")


def test_windowed_read_prunes_date_partitions(store):
    plan = physical_plan(store.events.read(since=at(hours=-1)))
    assert "2024-01-30" in plan.partition("PartitionFilters")[2].splitlines()[0]


def test_windowed_read_lists_only_files_in_matching_partitions(spark, store):
    year_20000 = F.timestamp_seconds(F.lit(569_000_000_000))
    store.insert_if_absent(
        events(spark, [event("old", event_time=at(days=-9))]), ["event_id"]
    )
    store.insert_if_absent(
        events(spark, [event("far ahead")]).withColumn("event_time", year_20000),
        ["event_id"],
    )
    window_df = store.events.read(since=at(hours=-1))
    assert collect_tuples(window_df, "event_id") == [("far ahead",), ("stored",)]
    assert (
        len(window_df.inputFiles()) == 2 and len(store.events.read().inputFiles()) == 3
    )


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    versions = VersionedTables(spark, str(tmp_path))
    versions.publish({"one": spark.range(1), "other": spark.range(2)})
    failing_df = spark.range(1).selectExpr("1 + raise_error('made up') AS id")
    with pytest.raises(Exception, match="made up"):
        versions.publish({"one": spark.range(5), "other": failing_df})
    assert versions.read("one").count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["0"]


def test_retention_deletes_only_versions_from_same_run(spark, tmp_path):
    VersionedTables(spark, str(tmp_path)).publish({"table": spark.range(1)})
    later_run = VersionedTables(spark, str(tmp_path), keep=1)
    for size in (2, 3):
        later_run.publish({"table": spark.range(size)})
    assert later_run.folder.numbered_children() == [0, 2]


def test_batch_log_ignores_duplicate_batch_ids(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    assert log.read().count() == 0
    for batch_id, size in [(0, 2), (0, 50), (1, 1), (2, 0)]:
        log.append(batch_id, spark.range(size))
    assert (log.read().count(), log.read_latest().count()) == (3, 1)


def test_replay_delivers_every_row_in_order(spark, data_dir, tmp_path):
    replay = CaptureReplay(spark, data_dir, "quake_messages", str(tmp_path), parts=3)
    batch_offsets = [
        collect_tuples(replay.inbox.read_latest(), "msg_offset")
        for _ in replay.deliveries()
    ]
    assert all(batch_offsets)
    assert sum(batch_offsets, []) == collect_tuples(
        read_capture(spark, data_dir, "quake_messages"), "msg_offset"
    )


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.seismark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)


@pytest.mark.parametrize(
    ("key", "ranges"),
    [
        ("time", {"event_time": (at(days=-20), at(days=-19))}),
        ("magnitude", {"magnitude": (5, 10)}),
        ("location", {"latitude": (-25, -10), "longitude": (175, 180)}),
    ],
)
def test_layout_balances_files_and_enables_data_skipping(
    spark, data_dir, tmp_path, key, ranges
):
    events_df = read_capture(spark, data_dir, "quakes")
    rewritten_df = layout.rewrite_with_layout(
        events_df, key, str(tmp_path / "copy"), rows_per_file=700
    )
    assert collect_tuples(rewritten_df) == collect_tuples(events_df)

    def overlaps_ranges(group):
        statistics = {
            group.column(i).path_in_schema: group.column(i).statistics
            for i in range(group.num_columns)
        }
        return all(
            statistics[name].max >= low and statistics[name].min <= high
            for name, (low, high) in ranges.items()
        )

    row_groups = [
        parquet.read_metadata(file).row_group(0) for file in data_files(tmp_path)
    ]
    assert max(group.num_rows for group in row_groups) < 2 * min(
        group.num_rows for group in row_groups
    )
    assert sum(map(overlaps_ranges, row_groups)) <= len(row_groups) / 4


def test_fingerprint_detects_value_moved_between_columns(spark):
    alert_df, mag_type_df = (
        events(spark, [event("a", **{name: "x"})]) for name in ("alert", "mag_type")
    )
    assert layout.fingerprint(alert_df) != layout.fingerprint(mag_type_df)


class TestDatabase:
    @pytest.fixture
    def database(self, spark):
        with embedded_database(spark) as database:
            assert not database.exists()
            yield database.create().create()

    def test_failed_load_inserts_no_rows(self, spark, database):
        with pytest.raises(Py4JJavaError, match="NULL"):
            database.load(
                events(
                    spark,
                    [event("fine"), event("bad", latitude=None), event("also fine")],
                )
            )
        assert database.read().count() == 0

    def test_load_deduplicates_rows_staged_twice(self, spark, database, monkeypatch):
        original_jdbc = DataFrameWriter.jdbc

        def duplicate_first_write(*args):
            monkeypatch.undo()
            original_jdbc(*args)
            original_jdbc(*args)

        monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
        assert database.load(events(spark, [event("a"), event("long" * 1000)])) == 2

    def test_time_range_partitions_are_balanced_and_cover_each_row_once(
        self, spark, database
    ):
        times = [NOW - timedelta(microseconds=i**5) for i in range(400)]
        database.load(
            events(
                spark,
                [
                    event(i, event_time=time)
                    for i, time in enumerate(times + times[:1] * 20)
                ],
            )
        )
        sizes = [
            size
            for _, size in collect_tuples(
                database.read().groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sum(sizes) == 420 and len(sizes) == 8 and max(sizes) < 60

    def test_windowed_read_balances_partitions_and_supports_dashboard_refresh(
        self, spark, database, tmp_path
    ):
        database.load(
            events(
                spark,
                [
                    event(i, event_time=at(minutes=-9 * i, microseconds=1))
                    for i in range(900)
                ],
            )
        )
        window_df = database.read(since=at(days=-1, microseconds=2))
        sizes = [
            size
            for _, size in collect_tuples(
                window_df.groupBy(F.spark_partition_id()).count()
            )
        ]
        assert sum(sizes) == 160 and len(sizes) == 8 and max(sizes) < 25
        assert database.readiness([(NOW, 1), (at(hours=2), 1)]) == (
            ["ready", "empty"],
            900,
        )
        results = refresh_dashboard(database, EventStore(spark, str(tmp_path)), NOW)
        assert (
            collect_tuples(results.read("figures"), "total_events") == [(161,)]
            and results.read("markers").count() == 161
        )

    def test_settings_determine_table_and_dialect(self, spark):
        # Dummy connection settings; no connection is opened.
        settings = {
            "url": "jdbc:postgresql://example.invalid/quakes",
            "table": "raw.events",
            "user": "someone",
        }
        with session.default_settings(
            spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
        ):
            with open_database(spark) as database:
                assert (
                    '"event_time" TIMESTAMPTZ NOT NULL' in database.table_definition()
                )
                schema_ddl, _, *index_ddls = database.set_up_statements()
                assert (
                    schema_ddl == "CREATE SCHEMA IF NOT EXISTS raw"
                    and len(index_ddls) == 3
                )
                assert database.insert_statement("new", ["event_id"]) == (
                    'INSERT INTO raw.events ("event_id") SELECT "event_id" FROM new s '
                    'ON CONFLICT ("event_id") DO NOTHING'
                )
        with pytest.raises(ValueError, match="No dialect"):
            EventDatabase(spark, "jdbc:other:somewhere")
