"""Test swarm operators on edge-case catalogues against pairwise reference SQL."""

import math
import random
from functools import partial
from itertools import count

import pytest

from seismark.operators import (
    aftershocks,
    clusters,
    duplicates,
    networks,
    sequences,
    swarm_history,
    swarms,
)
from seismark.session import default_settings
from seismark.settings import SwarmRule
from seismark.sources.captures import read_capture
from tests.support import (
    NOW,
    assert_matches_reference_sql,
    at,
    event,
    events,
    records,
    collect_tuples,
    write_captures,
)

DEGREES_PER_KM = 180 / (math.pi * 6371)

# Cluster centres for synthetic catalogues: mid-latitudes, both sides of the antimeridian, and a pole.
PLACES = [
    (16.65, -94.5),
    (-17.5, 179.95),
    (-17.5, -179.95),
    (-17.5, 180.3),
    (89.9, 10.0),
    (90.0, -140.0),
]


def make_catalogue(seed, size, seconds, spread_km, time_steps):
    """Generate events around ``PLACES`` with many ties in time, magnitude and position."""
    rng = random.Random(seed)
    rows = []
    for index in range(size):
        latitude, longitude = rng.choice(PLACES[:1] * 4 + PLACES)
        spread_deg = rng.choice([0, 0.1, 1, 1]) * spread_km * DEGREES_PER_KM
        rows.append(
            event(
                f"{rng.choice(['aa', 'aa', 'aa', 'Aa', 'zz'])}{rng.random():.6f}-{index}",
                magnitude=round(2.5 + rng.expovariate(2), 1),
                event_time=at(
                    seconds=-seconds * rng.randrange(time_steps) / time_steps
                ),
                latitude=latitude + rng.uniform(-spread_deg, spread_deg),
                longitude=longitude + rng.uniform(-spread_deg, spread_deg),
                ingested_at=rng.choice([None, at(seconds=-rng.uniform(0, seconds))]),
            )
        )
    return rows


def check(spark, folder, rows, query_name, operator):
    data_dir = write_captures(folder, quakes=rows)
    result_df = operator(read_capture(spark, data_dir, "quakes"))
    assert_matches_reference_sql(result_df, query_name, data_dir)
    assert not result_df.isEmpty()


def test_swarms_require_min_events_and_do_not_merge_cells_or_wrap_longitude(spark):
    coordinates = (
        [(0.2, 179.9)] * 3
        + [(0.2, -179.9)] * 3
        + [(0.225, 179.9)] * 4
        + [(5.0, 5.0)] * 2
    )
    rows = [
        event(
            i,
            latitude=latitude,
            longitude=longitude,
            magnitude=4.25,
            event_time=at(seconds=-15 * i),
        )
        for i, (latitude, longitude) in enumerate(coordinates)
    ]
    swarms_df = swarms.rank_by_size(
        swarms.detect_swarms(events(spark, rows), NOW, SwarmRule(min_events=3))
    )
    assert collect_tuples(
        swarms_df,
        "position",
        "latitude",
        "longitude",
        "event_count",
        "avg_magnitude",
        "duration_minutes",
    ) == [
        (1, 0.45, 180.0, 4, 4.3, 1),
        (2, 0.0, -180.0, 3, 4.3, 1),
        (3, 0.0, 180.0, 3, 4.3, 1),
    ]


@pytest.mark.usefixtures("many_partitions")
class TestAcrossPartitions:
    def test_members(self, spark, tmp_path):
        rows = make_catalogue(1, 400, seconds=4000, spread_km=20, time_steps=60)
        check(
            spark, tmp_path, rows, "swarm_members", partial(swarms.members, as_of=NOW)
        )

    @pytest.mark.parametrize("rows_per_block", [3, 40])
    def test_onsets(self, spark, tmp_path, rows_per_block):
        rows = make_catalogue(2, 900, seconds=60 * 3600, spread_km=10, time_steps=360)
        check(
            spark,
            tmp_path,
            rows,
            "swarm_onsets",
            partial(swarm_history.onsets, rows_per_block=rows_per_block),
        )

    def test_episodes_and_delays(self, spark, tmp_path):
        rows = make_catalogue(3, 900, seconds=40 * 3600, spread_km=10, time_steps=160)
        check(spark, tmp_path, rows, "swarm_episodes", swarm_history.episodes)
        check(
            spark,
            tmp_path,
            rows,
            "swarm_detection_delay",
            swarm_history.detection_delays,
        )

    def test_sequence_types_and_migration(self, spark, tmp_path):
        rows = make_catalogue(6, 900, seconds=40 * 3600, spread_km=10, time_steps=160)
        check(spark, tmp_path, rows, "swarm_sequence_types", sequences.sequence_types)
        check(spark, tmp_path, rows, "swarm_migration", sequences.migration)

    def test_merged_catalogue_and_network_bias(self, spark, tmp_path):
        rows = make_catalogue(7, 700, seconds=200, spread_km=14, time_steps=300)

        def merge_catalogue(events_df):
            return networks.merged_catalogue(
                events_df, duplicates.duplicate_candidates(events_df)
            )

        def compute_bias(events_df):
            return networks.compute_magnitude_bias(
                duplicates.duplicate_candidates(events_df)
            )

        check(spark, tmp_path, rows, "merged_catalogue", merge_catalogue)
        check(spark, tmp_path, rows, "network_magnitude_bias", compute_bias)

    def test_merged_swarms(self, spark, tmp_path):
        rows = make_catalogue(4, 3000, seconds=100 * 3600, spread_km=60, time_steps=400)
        check(spark, tmp_path, rows, "swarm_cell_merge", swarm_history.merged_swarms)

    @pytest.mark.parametrize(
        ("time_steps", "rows_per_block", "fan_in"),
        [(12, 9, 4), (150, 20, 3), (10**6, 50, 99)],
    )
    def test_aftershocks(self, spark, tmp_path, time_steps, rows_per_block, fan_in):
        rows = make_catalogue(
            time_steps, 500, seconds=6 * 86400, spread_km=15, time_steps=time_steps
        )
        build_chains = partial(
            aftershocks.aftershock_chains,
            rows_per_block=rows_per_block,
            blocks_per_group=fan_in,
        )
        check(spark, tmp_path, rows, "aftershock_chains", build_chains)

    def test_aftershock_chain_spans_multiple_blocks_and_days(self, spark):
        rows = [
            event(f"{i:03}", magnitude=9 - i / 100, event_time=at(hours=24 * i))
            for i in range(300)
        ]
        chains_df = aftershocks.aftershock_chains(
            events(spark, rows), rows_per_block=32, blocks_per_group=4
        )
        assert collect_tuples(chains_df, "generation", "root_id", "family_size") == [
            (i, "000", 300) for i in range(300)
        ]


def test_mainshock_requires_half_magnitude_gap(spark):
    def make_episode(latitude, *magnitudes):
        return [
            event(
                f"{latitude}-{i}",
                latitude=latitude,
                magnitude=magnitude,
                event_time=at(minutes=30 * i),
            )
            for i, magnitude in enumerate(magnitudes)
        ]

    # As 32-bit floats, 4.1 and 3.6 differ by slightly less than 0.5.
    rows = (
        make_episode(0.0, 4.0999999, 3.0, 3.0, 3.6)
        + make_episode(9.0, 3.0, 3.0, 6.0, 4.0)
        + make_episode(18.0, 5.0, 3.0, 3.0, 4.6)
    )
    sequences_df = sequences.sequence_types(
        events(spark, rows), SwarmRule(min_events=2)
    )
    assert collect_tuples(sequences_df, "lat_cell", "event_count", "lead", "kind") == [
        (0, 4, 0.5, "aftershocks"),
        (20, 4, 2.0, "foreshocks"),
        (40, 4, 0.4, "swarm"),
    ]


def test_migration_fits_constant_velocity_and_returns_null_for_simultaneous_events(
    spark,
):
    drifting_events = [
        event(i, latitude=i / 30 * 2 / 111, event_time=at(minutes=2 * i))
        for i in range(60)
    ]
    simultaneous_events = [
        event(f"at once {i}", latitude=9.0 + i / 1000) for i in range(10)
    ]
    drifting_fit, simultaneous_fit = records(
        sequences.migration(
            events(spark, drifting_events + simultaneous_events)
        ).orderBy("lat_cell")
    )
    actual = [
        drifting_fit[name]
        for name in ("north_km_per_hour", "east_km_per_hour", "explained_share")
    ]
    assert actual == pytest.approx([2, 0, 1])
    assert (
        simultaneous_fit["event_count"],
        simultaneous_fit["km_per_hour"],
        simultaneous_fit["explained_share"],
    ) == (10, None, None)


@pytest.mark.parametrize("few_pairs", [0, math.inf])
def test_distance_clusters(spark, tmp_path, few_pairs):
    rows = make_catalogue(5, 2500, seconds=30 * 3600, spread_km=250, time_steps=20)
    check(
        spark,
        tmp_path,
        rows,
        "swarm_distance_clusters",
        partial(clusters.distance_clusters, few_pairs=few_pairs),
    )


def test_dense_region_edge_count_scales_with_cell_count(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    edge_counts = []
    original_connected_components = clusters.connected_components

    def record_edge_count(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    def make_random_event(event_id):
        coordinates = {
            "latitude": rng.uniform(40, 42),
            "longitude": rng.uniform(20, 23),
        }
        return event(
            event_id, event_time=at(seconds=rng.uniform(0, 8 * 3600)), **coordinates
        )

    monkeypatch.setattr(clusters, "connected_components", record_edge_count)
    check(
        spark,
        tmp_path,
        list(map(make_random_event, range(1500))),
        "swarm_distance_clusters",
        clusters.distance_clusters,
    )
    assert max(edge_counts) < 1500


def test_clusters_span_block_and_chunk_boundaries(spark, tmp_path, monkeypatch):
    for name, size in {
        "_CELLS_PER_BLOCK": 3,
        "_SLOTS_PER_BLOCK": 2,
        "_CELLS_PER_CHUNK": 50,
    }.items():
        monkeypatch.setattr(clusters, name, size)
    rows = make_catalogue(6, 1500, seconds=10 * 3600, spread_km=250, time_steps=50)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        check(
            spark, tmp_path, rows, "swarm_distance_clusters", clusters.distance_clusters
        )


def test_single_pair_within_radius_merges_two_clusters(spark):
    """The clusters are 50.2 km apart, except for one outlier in each that is neither its first nor last event."""
    ids = count()

    def make_cluster(km, outlier_km):
        positions_km = [km] * 200 + [outlier_km] + [km] * 200
        return [
            event(
                f"{next(ids):04}",
                longitude=position_km * DEGREES_PER_KM,
                event_time=at(seconds=i),
            )
            for i, position_km in enumerate(positions_km)
        ]

    def get_cluster_sizes(rows):
        return [
            size
            for (size,) in collect_tuples(
                clusters.distance_clusters(events(spark, rows)), "event_count"
            )
        ]

    assert get_cluster_sizes(make_cluster(0, 0.11) + make_cluster(50.2, 50.09)) == [802]
    assert get_cluster_sizes(make_cluster(0, 0.09) + make_cluster(50.2, 50.11)) == [
        401,
        401,
    ]


@pytest.mark.parametrize(("time_steps", "head_points"), [(10_000, 16), (10, 3)])
def test_duplicate_candidates(spark, tmp_path, time_steps, head_points):
    rows = make_catalogue(
        time_steps, 1200, seconds=10, spread_km=14, time_steps=time_steps
    )
    find_candidates = partial(duplicates.duplicate_candidates, head_points=head_points)
    check(spark, tmp_path, rows, "duplicate_event_candidates", find_candidates)
