import pytest

from seismark import schemas
from seismark.jobs.dashboard import EventTableMissing, refresh_dashboard
from seismark.operators import dashboard, swarms, views
from seismark.plans.catalog import discover_queries
from seismark.settings import DashboardSettings, SwarmRule
from seismark.sources.store import EventStore
from tests.support import (
    NOW,
    at,
    event,
    events,
    make_df,
    physical_plan,
    records,
    collect_tuples,
)


def test_trailing_window_has_inclusive_start_and_no_upper_bound(spark):
    times = {
        "start": at(hours=-1),
        "before": at(hours=-1, microseconds=-1),
        "future": at(days=9),
    }
    window_df = dashboard.trailing(
        events(
            spark,
            [event(event_id, event_time=time) for event_id, time in times.items()],
        ),
        NOW,
        1,
    )
    assert collect_tuples(dashboard.list_events(window_df), "position", "event_id") == [
        (1, "future"),
        (2, "start"),
    ]


def test_kpis_include_row_for_empty_window(spark):
    old_events_df = events(
        spark,
        [
            event(i, magnitude=4.25, depth_km=depth, event_time=at(hours=-2))
            for i, depth in enumerate([10, None, 20])
        ],
    )
    kpis_df = dashboard.compute_window_kpis(
        old_events_df,
        swarms.find_swarm_cells(old_events_df, NOW, SwarmRule(6, 3)),
        NOW,
        [1, 6],
    )
    assert collect_tuples(kpis_df) == [
        (1, 0, None, None, None, 1, "0", None, None, None),
        (6, 3, 4.25, 4.25, 15.0, 1, "3", "M 4.2", "M 4.25", "15.0 km"),
    ]


@pytest.mark.parametrize(
    ("magnitudes", "bins"),
    [
        (
            [2.5, 4.599999904632568, 7.4],
            [(12, 2.4, 2.6, 1), (23, 4.6, 4.8, 1), (37, 7.4, 7.6, 1)],
        ),
        ([3.0, 3.0], [(300, 3.0, 3.01, 2)]),
        ([0.0, 0.27], [(0, 0.0, 0.01, 1), (27, 0.27, 0.28, 1)]),
        ([-0.01, 0.27], [(-1, -0.02, 0.0, 1), (13, 0.26, 0.28, 1)]),
        ([0.0, 9000.0], [(0, 0.0, 500.0, 1), (18, 9000.0, 9500.0, 1)]),
        ([], []),
    ],
)
def test_histogram_uses_smallest_round_bin_width(spark, magnitudes, bins):
    df = events(
        spark, [event(i, magnitude=magnitude) for i, magnitude in enumerate(magnitudes)]
    )
    assert collect_tuples(dashboard.magnitude_histogram(df)) == bins


def test_latest_events_breaks_ties_by_smallest_id(spark):
    latest_df = dashboard.latest_events(
        events(spark, [event(f"{i:03}") for i in reversed(range(101))])
    )
    assert collect_tuples(latest_df, "position", "event_id") == [
        (i + 1, f"{i:03}") for i in range(100)
    ]
    display_df = dashboard.apply_headings(
        dashboard.build_recent_table(latest_df), dashboard.RECENT_HEADINGS
    )
    assert display_df.columns == [
        "Time (UTC)",
        "Magnitude",
        "Depth (km)",
        "Location",
        "Tsunami",
    ]


def test_sort_positions_put_nulls_last_in_both_directions(spark):
    places = [None, "b", "B", "b"]
    latest_df = dashboard.latest_events(
        events(spark, [event(i, place=place) for i, place in enumerate(places)])
    )
    sort_positions = collect_tuples(
        dashboard.compute_sort_positions(latest_df, ["place"]),
        "direction",
        "position",
        "event_id",
    )
    assert "".join(event_id for _, _, event_id in sort_positions) == "2130" + "1320"


def test_marker_description_omits_null_fields(spark):
    rows = [
        event("a", magnitude=4.599999904632568, title="T", depth_km=7.5),
        event("b", event_time=at(seconds=-0.001)),
    ]
    assert collect_tuples(
        dashboard.build_map_markers(events(spark, rows)), "description"
    ) == [
        ("Magnitude 3.0 | 2024-01-30 23:59:59 UTC",),
        ("T | Magnitude 4.6 | Depth 7.5 km | 2024-01-31 00:00:00 UTC",),
    ]


def test_view_replay_includes_future_dated_events_and_excludes_late_arrivals(spark):
    rows = [
        event("on time", event_time=at(minutes=-60), ingested_at=NOW),
        event("late", event_time=at(minutes=-5), ingested_at=at(microseconds=1)),
        event("misdated", event_time=at(days=3), ingested_at=at(days=-1)),
        event("unknown arrival", event_time=at(days=40)),
        event("not yet", event_time=at(minutes=1), ingested_at=at(minutes=2)),
    ]
    view_settings = {
        "window_hours": 1,
        "swarm_hours": 1,
        "min_events": 3,
        "radius_km": 50,
    }
    views_df = make_df(
        spark,
        schemas.DASHBOARD_VIEW_SCHEMA,
        [
            {"view_id": 1, "viewed_at": NOW, **view_settings},
            {"view_id": 2, "viewed_at": at(days=99), **view_settings},
        ],
    )
    kpis_df = views.replay_view_kpis(events(spark, rows), views_df)
    assert collect_tuples(
        kpis_df, "view_id", "total_events", "strongest", "missed_events"
    ) == [(1, 3, 3.0, 1), (2, 0, None, 0)]
    assert collect_tuples(
        views.replay_view_swarms(events(spark, rows), views_df),
        "view_id",
        "event_count",
    ) == [(1, 3)]


def test_refresh_overwrites_every_table(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    with pytest.raises(EventTableMissing):
        refresh_dashboard(store.events, store, NOW)
    store.create().load(
        events(spark, [event(i, event_time=at(hours=-i)) for i in range(5)])
    )
    settings = DashboardSettings(
        window_hours=1, swarms=SwarmRule(hours=6, min_events=5, radius_km=20)
    )

    def count_published_rows():
        table_names = ("figures", "swarms", "histogram", "markers", "recent")
        return {
            name: spark.table(f"{store.analytics_namespace}.{name}").count()
            for name in table_names
        }

    results = refresh_dashboard(store.events, store, NOW, settings)
    assert count_published_rows() == {
        "figures": 1,
        "swarms": 1,
        "histogram": 1,
        "markers": 2,
        "recent": 2,
    }
    assert collect_tuples(results.read("swarms"), "event_count", "swarm_radius") == [
        (5, 20_000)
    ]

    results = refresh_dashboard(store.events, store, at(days=1, minutes=5), settings)
    assert count_published_rows() == {
        "figures": 1,
        "swarms": 0,
        "histogram": 0,
        "markers": 0,
        "recent": 0,
    }
    [kpis] = records(results.read("figures"))
    assert (kpis["state"], kpis["total_events"], kpis["updated_label"]) == (
        "empty",
        0,
        "00:05",
    )


def test_window_queries_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    for name in (
        "kpi_summary",
        "magnitude_histogram",
        "recent_events_resorted",
        "swarm_parameter_sweep",
    ):
        plan = physical_plan(discover_queries()[name](spark, data_dir))
        assert "GreaterThanOrEqual(event_time" in plan
        assert (
            "mag_type" not in plan
            and "CartesianProduct" not in plan
            and "NestedLoop" not in plan
        )
