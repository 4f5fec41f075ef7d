"""Check that approximate query results stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from seismark import schemas
from seismark.functions.grid import with_cells
from seismark.operators import maps, sketches
from seismark.operators.messages import decode
from seismark.plans.estimates import queries
from seismark.sources.captures import read_capture
from seismark.sources.folders import save
from tests.support import (
    NOW,
    at,
    event,
    events,
    make_df,
    message,
    records,
    collect_tuples,
)


def test_distinct_ids(spark, data_dir):
    ids_by_day = defaultdict(set)
    for sent_at, event_id in collect_tuples(
        decode(read_capture(spark, data_dir, "quake_messages")), "sent_at", "event_id"
    ):
        if event_id is not None:
            ids_by_day[sent_at.date()].add(event_id)
    estimates = collect_tuples(queries.approx_distinct_events(spark, data_dir))
    assert [day for day, _, _ in estimates] == sorted(ids_by_day)
    for day, day_count, week_count in estimates:
        week_ids = set().union(
            *(ids_by_day.get(day - timedelta(days_ago), ()) for days_ago in range(7))
        )
        assert abs(day_count - len(ids_by_day[day])) <= 0.02 * len(
            ids_by_day[day]
        ) and abs(week_count - len(week_ids)) <= 0.02 * len(week_ids)


def test_distinct_ids_uses_seven_calendar_days_and_counts_empty_ids(spark):
    day_id_pairs = [(0, ""), (0, "a"), (0, "a"), (6, "a"), (7, "b")]
    rows = [
        message(i, {"event_id": event_id}, at(days=day))
        for i, (day, event_id) in enumerate(day_id_pairs)
    ]
    estimates_df = sketches.distinct_ids(
        sketches.build_daily_id_sketches(make_df(spark, schemas.MESSAGE_SCHEMA, rows))
    )
    assert [row[1:] for row in collect_tuples(estimates_df)] == [(2, 2), (1, 2), (1, 2)]


def assert_quantiles_in_bounds(events_df, estimates):
    values = defaultdict(list)
    for row in records(events_df.select("event_time", "magnitude", "depth_km")):
        for day in (f"{row['event_time']:%Y-%m-%d}", "all"):
            for measure in ("magnitude", "depth_km"):
                if row[measure] is not None:
                    values[day, measure].append(row[measure])
    estimates = collect_tuples(estimates)
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group)) for key, group in values.items()
    )
    for day, measure, _, *quantiles in estimates:
        group = np.array(values[day, measure])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (group < estimate).mean() <= probability + 0.005 and (
                group <= estimate
            ).mean() >= probability - 0.005


def test_quantiles(spark, data_dir):
    assert_quantiles_in_bounds(
        read_capture(spark, data_dir, "quakes"),
        queries.approx_quantiles(spark, data_dir),
    )


def test_quantiles_of_tiny_and_large_groups(spark):
    events_df = spark.range(100_000, numPartitions=9).select(
        F.when(F.col("id") < 3, at(days=-1)).otherwise(NOW).alias("event_time"),
        F.expr("sqrt(id) AS magnitude"),
        F.expr("if(id < 3, NULL, CAST(id % 7 AS double)) AS depth_km"),
    )
    assert_quantiles_in_bounds(events_df, sketches.estimate_daily_quantiles(events_df))


def assert_busy_cells_in_bounds(events_df, estimates):
    counts = Counter(collect_tuples(with_cells(events_df), "lat_cell", "lon_cell"))
    total, estimates = counts.total(), {
        row[:2]: row[2:] for row in collect_tuples(estimates)
    }
    assert {cell for cell, count in counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for cell, (estimate, total_events) in estimates.items():
        assert (
            counts[cell] >= 0.003 * total
            and abs(estimate - counts[cell]) <= 0.002 * total
        )
        assert total_events == total


def test_busy_cells(spark, data_dir):
    assert_busy_cells_in_bounds(
        read_capture(spark, data_dir, "quakes"),
        queries.approx_busy_cells(spark, data_dir),
    )


def test_busy_cells_when_cardinality_far_exceeds_sketch_capacity(spark):
    events_df = spark.range(120_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1D WHEN id < 600 THEN -2 WHEN id % 401 = 0 THEN -3 ELSE id END AS latitude",
        "-7D AS longitude",
    )
    assert_busy_cells_in_bounds(events_df, sketches.estimate_busy_cells(events_df))
    assert sketches.estimate_busy_cells(events_df.limit(0)).isEmpty()


def test_bloom_filter_on_captures(spark, data_dir):
    stored_ids = {
        event_id
        for (event_id,) in collect_tuples(
            read_capture(spark, data_dir, "quakes"), "event_id"
        )
    }
    staged_counts = Counter(
        event_id
        for (event_id,) in collect_tuples(
            read_capture(spark, data_dir, "staged_quakes"), "event_id"
        )
    )
    probe_results = collect_tuples(queries.approx_seen_filter(spark, data_dir))
    del staged_counts[None]
    assert {
        event_id: row_count for event_id, row_count, _ in probe_results
    } == staged_counts
    assert all(
        maybe_stored
        for event_id, _, maybe_stored in probe_results
        if event_id in stored_ids
    )
    assert (
        np.mean(
            [
                maybe_stored
                for event_id, _, maybe_stored in probe_results
                if event_id not in stored_ids
            ]
        )
        < 0.02
    )


def test_bloom_filter_is_small_and_has_no_false_negatives(spark, tmp_path):
    def make_ids(*bounds):
        return spark.range(*bounds).selectExpr(
            "CAST(id AS string) AS event_id", "id < 200000 AS stored"
        )

    bloom_df = save(sketches.id_filter(make_ids(200_000)), str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 3 * 200_000
    )
    hit_rates_df = (
        sketches.probe_bloom_filter(make_ids(400_000), bloom_df)
        .groupBy("stored")
        .agg(F.avg(F.col("maybe_stored").cast("int")))
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_tuples(hit_rates_df)
    assert false_positive_rate < 0.005 and true_positive_rate == 1
    assert collect_tuples(
        sketches.probe_bloom_filter(make_ids(1), sketches.id_filter(make_ids(0))),
        "maybe_stored",
    ) == [(False,)]


def test_tiles_stop_at_max_level_and_include_boundary_coordinates(spark):
    coordinates = [(90.0, 180.0)] * 3 + [
        (0.0, 0.0),
        (-1e-30, -1e-30),
        (-90.0, -180.0),
        (91.0, 0.0),
        (0.0, 181.0),
    ]
    events_df = events(
        spark,
        [
            event(i, latitude=lat, longitude=lon)
            for i, (lat, lon) in enumerate(coordinates)
        ],
    )
    tiles_df = maps.build_adaptive_tiles(events_df, capacity=2, max_level=4)
    assert collect_tuples(tiles_df, "level", "tile_x", "tile_y", "event_count") == [
        (1, 0, 0, 2),
        (2, 2, 2, 1),
        (4, 15, 15, 3),
    ]
    assert collect_tuples(
        maps.build_adaptive_tiles(events_df), "level", "event_count"
    ) == [(0, 6)]


def test_sample_weights_sum_to_event_count_per_cell(spark, data_dir):
    events_df = with_cells(read_capture(spark, data_dir, "quakes"))
    sample_df = queries.map_marker_sample(spark, data_dir)
    cell_columns = ("lat_cell", "lon_cell")
    actual_df = sample_df.groupBy(*cell_columns).agg(
        F.round(F.sum("weight"), 6), F.count_if(F.col("magnitude") < 5)
    )
    expected_df = events_df.groupBy(*cell_columns).agg(
        F.count("*"), F.least(F.count_if(F.col("magnitude") < 5), F.lit(20))
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)
    assert collect_tuples(
        sample_df.filter("magnitude >= 5 AND weight = 1"), "event_id"
    ) == collect_tuples(events_df.filter("magnitude >= 5"), "event_id")
    assert collect_tuples(
        maps.sample_markers(events_df.repartition(5))
    ) == collect_tuples(sample_df)


def test_sampling_is_uniform_within_cells(spark):
    events_df = spark.range(50_000).selectExpr(
        "CAST(id AS string) AS event_id",
        "id DIV 100 AS latitude",
        "0D AS longitude",
        "id % 100 / 25 AS magnitude",
    )
    quartile_counts = collect_tuples(
        maps.sample_markers(events_df).groupBy(F.floor("magnitude")).count()
    )
    assert all(abs(count - 2500) < 200 for _, count in quartile_counts)
