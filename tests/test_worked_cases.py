"""Tests against hand-computed results, covering each rule's boundary conditions and tie-breaking."""

import threading
from datetime import date

import pytest
from pyspark.sql import functions as F

from seismark.models.evaluation import report_error
from seismark.plans.catalog import discover_queries
from seismark.sources.store import EventStore
from seismark.streaming.refresh import start_refreshing
from tests.support import (
    NOW,
    at,
    event,
    events,
    feature,
    message,
    physical_plan,
    collect_tuples,
    write_captures,
)

TODAY = date(2024, 1, 31)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_captures(tmp_path, **tables)
    )


def make_event_burst(id_prefix, count, **fields):
    return [event(f"{id_prefix}{i:02}", **fields) for i in range(count)]


def test_parameter_sweep_includes_events_at_window_start(run):
    window_start = at(hours=-1)
    before_start = at(hours=-1, microseconds=-1)
    rows = [
        *make_event_burst("a", 2),
        event("edge", event_time=window_start),
        event("before", event_time=before_start),
    ]
    sweep_df = run("swarm_parameter_sweep", quakes=rows).filter(
        "radius_km = 50 AND swarm_hours <= 2 AND min_events <= 4"
    )
    assert collect_tuples(sweep_df.drop("radius_km")) == [
        (1, 3, 1, 3),
        (1, 4, 0, 0),
        (2, 3, 1, 4),
        (2, 4, 1, 4),
    ]


def test_rate_anomaly_requires_five_times_prior_seven_day_mean(run):
    def make_cell_events(latitude, prior_week_count):
        bursts = {
            "now": (10, 0),
            "week": (prior_week_count - 7, -7),
            "yesterday": (7, -1),
            "older": (9, -8),
        }
        return [
            row
            for name, (count, day_offset) in bursts.items()
            for row in make_event_burst(
                f"{name}{latitude}",
                count,
                latitude=latitude,
                event_time=at(days=day_offset),
            )
        ]

    anomalies_df = run(
        "cell_rate_anomalies",
        quakes=[*make_cell_events(0.0, 14), *make_cell_events(9.0, 15)],
    )
    assert collect_tuples(anomalies_df) == [(0, 0, TODAY, 10, 14, 5.0, 3.0)]


def test_topic_retains_messages_during_idle_hours(run):
    first_message = message(1, b"12345")
    hourly_load = collect_tuples(
        run(
            "topic_retention_load",
            quake_messages=[
                first_message,
                first_message,
                message(2, b"12", at(hours=23, minutes=59)),
            ],
        )
    )
    assert [row[0] for row in hourly_load] == [at(hours=hours) for hours in range(47)]
    assert [row[1:] for row in hourly_load] == [
        (1, 5, 1, 5),
        *[(0, 0, 1, 5)] * 22,
        (1, 2, 2, 7),
        *[(0, 0, 1, 2)] * 23,
    ]


class TestNetworks:
    def test_duplicate_candidates_are_within_two_seconds_and_ten_kilometres(self, run):
        rows = [
            event("aa1", longitude=179.99),
            event(
                "bb on time", longitude=-179.99, event_time=at(seconds=2), magnitude=3.5
            ),
            event(
                "bb late", longitude=179.99, event_time=at(seconds=2, microseconds=1)
            ),
            event("aa2", latitude=40.0),
            event("cc near", latitude=40.0899),
            event("cc far", latitude=40.09),
        ]
        assert collect_tuples(run("duplicate_event_candidates", quakes=rows)) == [
            ("bb on time", "aa1", 2_000_000, 0.5),
            ("cc near", "aa2", 0, 0.0),
        ]

    def test_magnitude_bias_is_independent_of_report_order(self, run):
        rows = [
            event("aa1", magnitude=4.0),
            event("bb1", event_time=at(seconds=1)),
            event("bb2", latitude=9.0),
            event("aa2", latitude=9.0, magnitude=5.0, event_time=at(seconds=1)),
        ]
        assert collect_tuples(run("network_magnitude_bias", quakes=rows)) == [
            ("aa", "bb", 2, 1.5, pytest.approx(0.5))
        ]

    def test_merged_event_has_at_most_one_report_per_network(self, run):
        later_reports = [("bb1", 4.0, 0.5), ("bb2", 6.0, 1.0), ("cc1", 5.0, 2.0)]
        rows = [
            event(event_id, magnitude=magnitude, event_time=at(seconds=delay))
            for event_id, magnitude, delay in later_reports
        ]
        merged_df = run(
            "merged_catalogue",
            quakes=[event("aa1", depth_km=7.0, place="here", tsunami=True), *rows],
        )
        assert len(merged_df.columns) == 14
        assert collect_tuples(
            merged_df,
            "event_id",
            "magnitude",
            "magnitude_spread",
            "reports",
            "depth_km",
            "place",
            "tsunami",
        ) == [
            ("aa1", 4.0, 2.0, 3, 7.0, "here", True),
            ("bb2", 6.0, 0.0, 1, None, None, None),
        ]

    def test_closely_spaced_events_are_not_merged_transitively(self, run):
        rows = [
            event(f"{'ab'[i % 2] * 2}{i}", event_time=at(seconds=1.5 * i))
            for i in range(100)
        ]
        merged_df = run("merged_catalogue", quakes=rows)
        assert collect_tuples(merged_df, "event_id", "reports") == sorted(
            (f"aa{i}", 2) for i in range(0, 100, 2)
        )


class TestSwarmHistory:
    def test_numbers_members_and_flags_first_with_max_magnitude(self, run):
        rows = [
            event("z", event_time=at(hours=-1), magnitude=2.0),
            *make_event_burst("a", 9),
            *make_event_burst("b", 9, latitude=9.0),
        ]
        members = collect_tuples(
            run("swarm_members", quakes=rows),
            "sequence_no",
            "event_id",
            "micros_since_previous",
            "is_strongest",
        )
        assert members[:3] == [
            (1, "z", None, False),
            (2, "a00", 3_600_000_000, True),
            (3, "a01", 0, False),
        ]
        assert len(members) == 10

    def test_onset_window_bounds_are_inclusive(self, run):
        rows = [
            *make_event_burst("a", 8, event_time=at(hours=-1), magnitude=4.0),
            event("c"),
            event("b"),
        ]
        rows += [
            *make_event_burst(
                "far", 9, latitude=9.0, event_time=at(hours=-1, microseconds=-1)
            ),
            event("d", latitude=9.0),
        ]
        assert collect_tuples(run("swarm_onsets", quakes=rows)) == [
            ("b", 0, 0, NOW, 10, 4.0)
        ]

    def test_one_hour_below_threshold_ends_episode(self, run):
        hourly_counts = enumerate((10, 11, 11, 9, 10))
        rows = [
            row
            for hour, count in hourly_counts
            for row in make_event_burst(hour, count, event_time=at(hours=hour))
        ]
        assert collect_tuples(run("swarm_episodes", quakes=rows)) == [
            (0, 0, NOW, 3, 32, 3.0, at(hours=1), 11),
            (0, 0, at(hours=4), 1, 10, 3.0, at(hours=4), 10),
        ]

    def test_event_ingested_at_window_end_is_on_time(self, run):
        ingest_times = {0.0: at(hours=1), 9.0: at(hours=1, microseconds=1)}
        rows = [
            row
            for lat, ts in ingest_times.items()
            for row in (
                *make_event_burst(lat, 9, latitude=lat),
                event(lat, latitude=lat, ingested_at=ts),
            )
        ]
        assert collect_tuples(
            run("swarm_detection_delay", quakes=rows),
            "lat_cell",
            "visible_at",
            "on_time_events",
            "missed",
        ) == [
            (0, ingest_times[0.0], 10, False),
            (20, ingest_times[9.0], 9, True),
        ]

    def test_merges_blocks_adjacent_diagonally_across_hours_and_longitude_wraparound(
        self, run
    ):
        rows = [
            *make_event_burst("a", 3),
            *make_event_burst(
                "b", 7, latitude=0.45, longitude=-0.45, event_time=at(hours=1)
            ),
        ]
        rows += [
            *make_event_burst("two", 2, longitude=0.45),
            *make_event_burst("apart", 9, event_time=at(hours=3)),
        ]
        assert collect_tuples(run("swarm_cell_merge", quakes=rows)) == [
            (NOW, 0, 0, at(hours=1), 2, 2, 10, 3.0)
        ]


def test_swarm_report_is_written_with_display_column_names(
    run, spark, tmp_path, monkeypatch
):
    store = EventStore(spark, str(tmp_path / "store"))
    monkeypatch.setattr("seismark.plans.swarms.queries.new_store", lambda *_: store)
    run("swarm_report", quakes=make_event_burst("a", 3))
    report_df = store.results("swarm_report").read("swarm_report")
    assert report_df.columns == [
        "Lat",
        "Lon",
        "Events",
        "Max M",
        "Avg M",
        "Duration (min)",
    ]
    assert collect_tuples(report_df) == [(0.0, 0.0, 3, 3.0, 3.0, 0)]


@pytest.mark.parametrize("name", ["view_replay_kpis", "view_replay_swarms"])
def test_view_replays_push_down_event_time_lower_bound(spark, data_dir, name):
    assert "GreaterThanOrEqual(event_time," in physical_plan(
        discover_queries()[name](spark, data_dir)
    )


def test_refresh_waits_for_table_and_publishes_all_five_results(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    refreshed = threading.Event()
    clock = iter([NOW])
    refresh_timer = start_refreshing(
        store.events,
        store,
        interval=0.1,
        clock=lambda: next(clock, None),
        on_refresh=lambda _: refreshed.set(),
    )
    try:
        assert not refreshed.wait(1)
        store.create()
        assert refreshed.wait(120)
    finally:
        refresh_timer.stop()
    tables = {
        path.name for path in (tmp_path / "analytics" / "dashboard" / "0").iterdir()
    }
    assert tables == {"figures", "swarms", "histogram", "markers", "recent"}


def test_error_report_excludes_rows_with_null_label(spark, tmp_path):
    scored_df = events(
        spark, [event(depth, depth_km=depth) for depth in (1.0, 5.0, None)]
    )
    path = str(tmp_path / "report")
    report_error(
        scored_df,
        "absolute error",
        F.abs(F.col("depth_km") - 2),
        F.col("depth_km"),
        path,
    )
    assert collect_tuples(spark.read.parquet(path)) == [("absolute error", 2, 2.0, 3.0)]
