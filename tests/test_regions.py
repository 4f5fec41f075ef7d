"""Tests for region imputation, checked against a brute-force nearest-neighbour search."""

import random

import pytest

from seismark.operators.regions import fill_missing_regions
from seismark.plans.reports.queries import missing_region_fill
from tests.support import (
    assert_matches_reference_sql,
    event,
    events,
    collect_tuples,
    write_captures,
)


def make_event_at(event_id, latitude, longitude, place=None):
    return event(event_id, latitude=latitude, longitude=longitude, place=place)


def test_handles_poles_antimeridian_and_ties(spark):
    rows = [
        make_event_at("b", 10.0, 179.9, "1 km N of A, B,  ÉAST "),
        make_event_at("across", 10.0, -179.9, "somewhere, "),
        make_event_at("once around", 10.0, 539.9, ""),
        *(make_event_at(f"pole {99 - i}", 90.0, 3.0 * i, "North") for i in range(90)),
        make_event_at("on the pole", 90.0, 17.0),
        make_event_at("d", 0.0, 1.000001, "Farther by a decimetre"),
        make_event_at("e", 0.0, -1.0, "Nearer"),
        make_event_at("between", 0.0, 0.0),
        make_event_at("a", 95.0, 0.0, "No donor"),
        make_event_at("off the globe", -91.0, 0.0),
    ]
    assert collect_tuples(fill_missing_regions(events(spark, rows))) == [
        ("across", "b", 21901, "éast"),
        ("between", "d", 111195, "farther by a decimetre"),
        ("off the globe", None, None, None),
        ("on the pole", "pole 10", 0, "north"),
        ("once around", "b", 0, "éast"),
    ]


def test_finds_donor_at_any_distance_if_one_exists(spark):
    recipient = make_event_at("a", 0.0, 0.0)
    antipodal_donor = make_event_at("b", 0.0, 180.0, "Far")
    assert collect_tuples(
        fill_missing_regions(events(spark, [recipient, antipodal_donor]))
    ) == [("a", "b", 20015087, "far")]
    assert collect_tuples(fill_missing_regions(events(spark, [recipient]))) == [
        ("a", None, None, None)
    ]
    assert collect_tuples(fill_missing_regions(events(spark, []))) == []


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_dense_clusters_match_reference_sql(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("seismark.operators.keys.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    rows = [
        make_event_at(
            i,
            30 + rng.uniform(-1, 1) * spread,
            rng.uniform(-3, 3) * spread,
            rng.choice([None, "A", "x, B"]),
        )
        for i, spread in enumerate(rng.choices([60, 0.01, 0.00001, 0], k=1500))
    ]
    data_dir = write_captures(tmp_path, quakes=rows)
    assert_matches_reference_sql(
        missing_region_fill(spark, data_dir), "missing_region_fill", data_dir
    )
