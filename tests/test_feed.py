import json

import pytest

from seismark import schemas
from seismark.operators import feed, feed_audit, revisions
from seismark.sources.intake import read_feed_documents
from tests.support import (
    NOW,
    at,
    event,
    events,
    feature,
    make_df,
    poll,
    records,
    collect_tuples,
)


def polls(spark, *rows):
    return make_df(spark, schemas.POLL_SCHEMA, rows)


def archive(spark, *snapshots):
    rows = [
        {"snapshot_id": 10 * i, "polled_at": NOW, "features": features}
        for i, features in enumerate(snapshots, 1)
    ]
    return feed.explode_snapshot_features(make_df(spark, schemas.SNAPSHOT_SCHEMA, rows))


def collect_flattened_features(spark, *features):
    valid_df = feed.filter_well_formed(
        feed.explode_poll_features(polls(spark, poll(1, list(features)))),
        feed.POLL_ORDER,
    )
    return records(valid_df.orderBy("feature_index"))


def test_feature_is_flattened_to_twelve_event_fields(spark):
    raw_feature = feature(
        "t1",
        [67.5, 22.5, 10],
        mag=4.6,
        place='Ñ "x"\n',
        time=1706655600123,
        sig=326,
        magType="mb",
        title="T",
        net="t",
    )
    assert collect_flattened_features(spark, raw_feature) == [
        {
            "poll_id": 1,
            "feature_index": 0,
            "event_id": "t1",
            "magnitude": 4.6,
            "place": 'Ñ "x"\n',
            "event_time": at(hours=-1, milliseconds=123),
            "latitude": 22.5,
            "longitude": 67.5,
            "depth_km": 10.0,
            "alert": None,
            "tsunami": False,
            "sig": 326,
            "mag_type": "mb",
            "title": "T",
        }
    ]


def test_tsunami_is_true_for_any_non_zero_number(spark):
    flags = [None, 0, 1, 2, "1"]
    rows = collect_flattened_features(
        spark, *(feature("a", tsunami=flag) for flag in flags)
    )
    assert [row["tsunami"] for row in rows] == [False, False, True, True, False]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    [row] = collect_flattened_features(
        spark, feature(7, ["1.5", 2, True], mag="4.5", sig=2**40, place=12)
    )
    fields = (
        "event_id",
        "magnitude",
        "sig",
        "place",
        "longitude",
        "latitude",
        "depth_km",
    )
    assert [row[name] for name in fields] == ["7", None, None, "12", None, 2.0, None]


def test_coordinate_type_mismatch_preserves_other_coordinates_and_later_fields(spark):
    cases = [
        (index, invalid_value)
        for index in range(3)
        for invalid_value in ("1.5", "", "NaN", True, [1.0], {"x": 1.0}, None)
    ]

    def make_feature(index, invalid_value):
        coordinates = [
            invalid_value if axis == index else axis + 1 for axis in range(3)
        ]
        return dict(reversed(feature("a", coordinates, title="T").items()))

    rows = collect_flattened_features(spark, *(make_feature(*case) for case in cases))
    actual = [
        [row[name] for name in ("longitude", "latitude", "depth_km", "title")]
        for row in rows
    ]
    assert actual == [
        [*(None if axis == index else axis + 1 for axis in range(3)), "T"]
        for index, _ in cases
    ]


def test_quarantines_only_failed_polls_and_malformed_features(spark):
    # These synthetic responses are intentionally malformed.
    valid_body = json.dumps({"features": [feature("ok")]})
    mixed_features = [
        None,
        5,
        feature(None),
        feature("t1", time="1706659200000"),
        feature("t2", time=1.5),
        {"id": "t3", "properties": "none"},
        feature("c1", [1, 2]),
        feature("c2", [1, 2, 3, 4]),
        feature("c3", "1,2,3"),
        feature("fine", [None, None, None], mag=None),
    ]
    polls_df = polls(
        spark,
        poll(1, valid_body, http_status=503),
        poll(2, None, http_status=None),
        *(
            poll(3 + i, body)
            for i, body in enumerate(
                [None, "<html>", valid_body[:-2], valid_body + "}", f"[{valid_body}]"]
            )
        ),
        *(
            poll(8 + i, body)
            for i, body in enumerate(["{}", '{"features": {}}', '{"features": null}'])
        ),
        poll(11, []),
        poll(12, mixed_features),
    )
    rejects_df = feed.get_poll_rejects(polls_df)
    assert collect_tuples(
        rejects_df, "poll_id", "feature_index", "event_id", "reason"
    ) == [
        *((poll_id, -1, None, "http_error") for poll_id in (1, 2)),
        *((poll_id, -1, None, "bad_json") for poll_id in range(3, 8)),
        *((poll_id, -1, None, "no_features") for poll_id in range(8, 11)),
        *((12, index, None, "no_id") for index in range(3)),
        *((12, 2 + n, f"t{n}", "no_time") for n in (1, 2, 3)),
        *((12, 5 + n, f"c{n}", "bad_coordinates") for n in (1, 2, 3)),
    ]
    raw_texts = {
        (row["poll_id"], row["feature_index"]): row["raw_text"]
        for row in records(rejects_df)
    }
    assert (
        raw_texts[4, -1] == "<html>"
        and json.loads(raw_texts[12, 6]) == mixed_features[6]
    )
    assert collect_tuples(
        feed.filter_well_formed(feed.explode_poll_features(polls_df), feed.POLL_ORDER),
        "event_id",
    ) == [("fine",)]


def test_first_seen_keeps_incomplete_first_occurrence(spark):
    features_df = archive(
        spark,
        [feature("a", [1.0]), feature("a", mag=None), feature("a", mag=4.0)],
        None,
        [feature("A", mag=5.0)],
    )
    assert collect_tuples(
        feed.get_first_seen_events(features_df, feed.SNAPSHOT_ORDER),
        "event_id",
        "magnitude",
    ) == [("A", 5.0), ("a", None)]


def test_saved_documents_are_read_as_polls_in_filename_order(spark, tmp_path):
    (tmp_path / "day-10.geojson").write_text(
        json.dumps({"features": [feature("a", mag=5.0)]}, indent=2)
    )
    (tmp_path / "day-9.json").write_text(
        json.dumps({"features": [feature("a", mag=4.0)]})
    )
    (tmp_path / "notes.txt").write_text("not a poll")
    first_seen_df = feed.get_first_seen_events(
        feed.explode_poll_features(read_feed_documents(spark, str(tmp_path))),
        feed.POLL_ORDER,
    )
    assert collect_tuples(first_seen_df, "event_id", "poll_id", "magnitude") == [
        ("a", "day-10.geojson", 5.0)
    ]


@pytest.mark.usefixtures("many_partitions")
class TestCollectionAudits:
    @pytest.fixture
    def log(self, spark):
        a, b, c = feature("a"), feature("b"), feature("c")
        responses = [
            (1, None),
            (1, [a, a]),
            (2, [a, b]),
            (1, "?"),
            (2, []),
            (1, None),
            (1, [b, c]),
            (2, "?"),
            (3, "?"),
        ]
        return polls(
            spark,
            *(
                poll(5 * i, body, run_id=run_id, polled_at=at(minutes=i))
                for i, (run_id, body) in enumerate(responses)
            ),
        )

    def test_counts_new_ids_per_poll(self, log):
        counts = [
            row[1:]
            for row in collect_tuples(
                feed_audit.count_new_ids_per_poll(log),
                "poll_id",
                "listed",
                "new_ids",
                "seen_ids",
            )
        ]
        assert counts == [
            (0, 0, 0),
            (2, 1, 1),
            (2, 1, 2),
            *[(0, 0, 2)] * 3,
            (2, 1, 3),
            (0, 0, 3),
            (0, 0, 3),
        ]

    def test_counts_restart_duplicates(self, log):
        runs = collect_tuples(
            feed_audit.count_restart_duplicates(log),
            "run_id",
            "polls",
            "published",
            "repeated",
        )
        assert runs == [(1, 5, 3, 1), (2, 3, 2, 1), (3, 1, 0, 0)]

    def test_finds_outages(self, log):
        assert collect_tuples(feed_audit.find_outages(log)) == [
            (0, 0, 1, 1, NOW, at(minutes=1)),
            (15, 25, 1, 2, at(minutes=3), at(minutes=6)),
            (35, 35, 2, 1, at(minutes=7), None),
            (40, 40, 3, 1, at(minutes=8), None),
        ]


@pytest.mark.usefixtures("many_partitions")
def test_reverting_to_earlier_values_creates_new_version(spark):
    magnitudes = [None, None, 4.0, 4.0, 4.0, 4.5, 4.0]
    snapshots = [[feature("a", mag=mag), feature("a", mag=9.0)] for mag in magnitudes]
    snapshots.insert(3, [feature("b")])
    history_df = revisions.build_version_history(archive(spark, *snapshots))
    assert collect_tuples(
        history_df,
        "event_id",
        "version",
        "magnitude",
        "from_snapshot",
        "to_snapshot",
        "sightings",
    ) == [
        ("a", 1, None, 10, 30, 2),
        ("a", 2, 4.0, 30, 70, 3),
        ("a", 3, 4.5, 70, 80, 1),
        ("a", 4, 4.0, 80, None, 1),
        ("b", 1, 3.0, 40, None, 1),
    ]


def test_find_lost_events_returns_events_completed_in_later_snapshots(spark):
    features_df = archive(
        spark,
        [
            feature("lost", mag=None),
            feature("never", mag=None),
            feature("fine"),
            feature("kept", [None, 1.0, 1.0]),
        ],
        [feature("lost", mag=4.0), feature("fine", mag=None), feature("kept")],
    )
    lost_df = revisions.find_lost_events(features_df, events(spark, [event("kept")]))
    assert collect_tuples(
        lost_df,
        "event_id",
        "first_snapshot",
        "complete_snapshot",
        "magnitude",
        "is_stored",
    ) == [
        ("kept", 10, 20, 3.0, True),
        ("lost", 10, 20, 4.0, False),
    ]


def test_magnitude_drift_ignores_floating_point_error(spark):
    stored_df = events(
        spark,
        [
            event("same", magnitude=4.599999904632568),
            event("up", magnitude=4.900000095367432),
        ],
    )
    features_df = archive(
        spark,
        [feature("same", mag=4.6), feature("up", [], mag=5.0), feature("up", mag=None)],
    )
    assert collect_tuples(
        revisions.compute_magnitude_drift(features_df, stored_df)
    ) == [
        ("yellow", "orange", 1, 1, 0, 0.1, 0.1),
        ("yellow", "yellow", 1, 0, 0, 0.0, 0.0),
    ]


def test_rejects_string_encoded_features_and_json_wrapper_injection(spark):
    # These synthetic responses are intentionally malformed.
    feature_json = json.dumps(feature("in a string"))
    valid_json = json.dumps(
        {
            "features": [
                feature_json,
                f"\n {feature_json}",
                feature("a", place='{"quoted"}'),
            ]
        }
    )
    polls_df = polls(
        spark,
        poll(1, valid_json),
        poll(2, f'{valid_json}],"x":['),
        poll(3, f'{valid_json}],"closed":true}} garbage'),
    )
    assert collect_tuples(
        feed.get_poll_listings(polls_df),
        "poll_id",
        "feature_index",
        "event_id",
        "reason",
    ) == [
        (1, 0, None, "no_id"),
        (1, 1, None, "no_id"),
        (1, 2, "a", None),
        (2, -1, None, "bad_json"),
        (3, -1, None, "bad_json"),
    ]
