"""Queries that load, rewrite and export the event table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from itertools import product
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.magnitudes import STRONG_MAGNITUDE
from seismark.functions.times import epoch_hour, hour_start, utc_date
from seismark.jobs import loads
from seismark.operators.keys import join_lookup
from seismark.operators.ordering import number_rows
from seismark.operators.validation import filter_valid_events
from seismark.plans import CAPTURE_CLOCK, copy_event_store, new_store
from seismark.schemas import EVENT_FIELDS
from seismark.session import materialize, new_run_dir
from seismark.settings import WINDOW_HOURS
from seismark.sources import layout
from seismark.sources.captures import read_capture
from seismark.sources.commits import TableChangeFeed
from seismark.sources.compaction import count_files_by_date
from seismark.sources.database import open_database
from seismark.sources.folders import save
from seismark.sources.store import EventStore
from seismark.streaming.runner import finish
from seismark.streaming.summaries import HourlyRollup

_LOAD_TIME = datetime(2024, 2, 1, tzinfo=UTC)

# Bounding boxes as (south, north, west, east). A box with west > east crosses the
# date line.
_BOUNDING_BOXES = {"trough": (10, 25, -100, -85), "date_line": (-25, -10, 175, -175)}

_PROBE_SCHEMA = pa.schema(
    {
        "stage": pa.string(),
        "as_of": pa.timestamp("us", "UTC"),
        "window_hours": pa.int32(),
        "state": pa.string(),
        "stored_rows": pa.int64(),
    }
)


def insert_if_absent(
    spark: SparkSession, data_dir: str, loaded_at: datetime = _LOAD_TIME
) -> DataFrame:
    """Load the staged rows into a copy of the event table twice to exercise idempotency, and return the table."""
    store = copy_event_store(spark, data_dir, "insert")
    for _ in range(2):
        loads.load_staged(
            store, read_capture(spark, data_dir, "staged_quakes"), loaded_at
        )
    return store.events.read()


def strict_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged batch atomically into a copy of the event table and log the outcomes."""
    store = copy_event_store(spark, data_dir, "strict")
    return loads.load_complete_batches(
        store, read_capture(spark, data_dir, "staged_quakes")
    )


def latest_version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each event into a copy of the event table and publish it."""
    staged, events = (
        read_capture(spark, data_dir, name) for name in ("staged_quakes", "quakes")
    )
    return loads.merge_revisions(new_store(spark, "upsert"), events, staged)


def _load_in_appends(store: EventStore, staged: DataFrame, num_appends: int) -> None:
    batch_id = F.col("batch_id")
    quantiles = [i / num_appends for i in range(1, num_appends)]
    remaining = staged
    for upper_bound in (
        staged.agg(F.percentile_approx(batch_id, quantiles)).first()[0] or ()
    ):
        loads.load_staged(store, remaining.filter(batch_id <= upper_bound))
        remaining = staged.filter(batch_id > upper_bound)
    loads.load_staged(store, remaining)


def store_change_stream(
    spark: SparkSession, data_dir: str, num_appends: int = 3
) -> DataFrame:
    """Consume the event table's change feed across loads and compactions, and return each row with its phase.

    The phases are the initial load, several appends of the earlier staged batches, a compaction, and a load
    of all staged rows that is compacted before it is consumed. A new consumer resumes after each phase.
    """
    store = copy_event_store(spark, data_dir, "changes")
    staged = read_capture(spark, data_dir, "staged_quakes")
    rollup = HourlyRollup(spark, f"{store.root}/consumer/hours")
    phase_end_commits = []

    def consume_changes() -> DataFrame:
        change_feed = TableChangeFeed(store.commits, f"{store.root}/consumer/received")
        change_feed.catch_up()
        finish(rollup.start(change_feed.stream(), interval=None))
        phase_end_commits.append(change_feed.last_commit)
        return change_feed.read()

    consume_changes()
    min_batch_id, max_batch_id = staged.agg(
        F.zeroifnull(F.min("batch_id")), F.zeroifnull(F.max("batch_id"))
    ).first()
    _load_in_appends(
        store,
        staged.filter(F.col("batch_id") <= (min_batch_id + max_batch_id) // 2),
        num_appends,
    )
    consume_changes()
    store.compact()
    consume_changes()
    loads.load_staged(store, staged)
    store.compact()
    received = consume_changes().withColumn(
        "hour_start", hour_start(epoch_hour("event_time"))
    )

    phase = F.coalesce(
        *(
            F.when(F.col("commit_id") <= end_commit, phase_number)
            for phase_number, end_commit in enumerate(phase_end_commits, 1)
        )
    )
    hourly_counts = rollup.read().selectExpr(
        "hour_start", "total_events AS hour_events"
    )
    with_counts = join_lookup(received, hourly_counts, ["hour_start"], "left")
    return with_counts.select(
        "event_id", phase.alias("phase"), "magnitude", "event_time", "hour_events"
    )


def store_compaction(
    spark: SparkSession, data_dir: str, num_appends: int = 3
) -> DataFrame:
    """Load the staged rows in several appends, compact small files in place, reload, and aggregate by date."""
    store = copy_event_store(spark, data_dir, "compaction")
    staged = read_capture(spark, data_dir, "staged_quakes")
    _load_in_appends(store, staged, num_appends)

    def snapshot_file_counts(output_col: str) -> DataFrame:
        return materialize(
            count_files_by_date(store.events).select(
                "event_date", F.col("files").alias(output_col)
            )
        )

    files_before = snapshot_file_counts("files_before")
    store.compact()
    files_after = snapshot_file_counts("files_after")
    loads.load_staged(store, staged)
    original_ids = read_capture(spark, data_dir, "quakes").selectExpr(
        "event_id", "true AS is_old"
    )
    daily_stats = (
        store.events.read()
        .join(original_ids, "event_id", "left")
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count(DISTINCT event_id) AS distinct_ids"),
            F.expr("count_if(is_old IS NULL) AS new_events"),
            F.expr("max(magnitude) AS strongest"),
            F.expr("min(event_time) AS first_time"),
            F.expr("max(event_time) AS last_time"),
        )
    )
    return daily_stats.join(files_before, "event_date", "left").join(
        files_after, "event_date", "left"
    )


def table_readiness(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = (
        CAPTURE_CLOCK,
        datetime(2024, 2, 15, tzinfo=UTC),
    ),
) -> DataFrame:
    """Check a new store's readiness before initialization, after it, and after loading and reinitializing."""
    store = new_store(spark, "readiness")
    windows = list(product(as_of_times, WINDOW_HOURS))
    readiness_rows = []

    def record_readiness(stage: str) -> None:
        states, stored_rows = store.events.readiness(windows)
        for (as_of, hours), state in zip(windows, states):
            readiness_rows.append(
                dict(
                    zip(_PROBE_SCHEMA.names, (stage, as_of, hours, state, stored_rows))
                )
            )

    record_readiness("before")
    store.create()
    record_readiness("created")
    store.load(read_capture(spark, data_dir, "quakes"))
    store.create()
    record_readiness("loaded")
    return spark.createDataFrame(pa.Table.from_pylist(readiness_rows, _PROBE_SCHEMA))


def _rewrite_events_by(
    spark: SparkSession, data_dir: str, layout_key: str
) -> DataFrame:
    return layout.rewrite_with_layout(
        read_capture(spark, data_dir, "quakes"),
        layout_key,
        new_run_dir(spark, f"by-{layout_key}"),
    )


def layout_by_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 10, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 1, 17, 18, tzinfo=UTC),
) -> DataFrame:
    """Rewrite the event table sorted by time and read the range ``[start, end)`` from the copy."""
    event_time = F.col("event_time")
    return (
        _rewrite_events_by(spark, data_dir, "time")
        .filter((event_time >= start) & (event_time < end))
        .select(
            "event_id",
            event_time,
            utc_date(event_time).alias("event_date"),
            "magnitude",
            "place",
            "ingested_at",
        )
    )


def layout_by_magnitude(
    spark: SparkSession, data_dir: str, min_magnitude: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Rewrite the event table sorted by magnitude and rank the strong events from the copy."""
    output_columns = ("magnitude", "event_time", "place")
    strong_events = (
        _rewrite_events_by(spark, data_dir, "magnitude")
        .filter(F.col("magnitude") >= min_magnitude)
        .select("event_id", *output_columns)
    )
    ranked = number_rows(
        strong_events, [F.desc("magnitude"), F.desc("event_time"), "event_id"]
    )
    return ranked.select("event_id", "position", *output_columns)


def layout_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event table clustered along a space-filling curve and read two bounding boxes from the copy."""
    box_predicates = {
        name: layout.in_bounding_box(*bounds)
        for name, bounds in _BOUNDING_BOXES.items()
    }
    return (
        _rewrite_events_by(spark, data_dir, "location")
        .filter(reduce(or_, box_predicates.values()))
        .select(
            "event_id",
            F.coalesce(
                *(F.when(predicate, name) for name, predicate in box_predicates.items())
            ).alias("box"),
            "latitude",
            "longitude",
            "magnitude",
            "event_time",
        )
    )
