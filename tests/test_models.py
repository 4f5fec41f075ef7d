"""Tests that models outperform their baselines on held-out events and handle sparse or anomalous data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seismark.functions.magnitudes import ALERT_LEVELS
from seismark.models import decay, frequency, outliers
from seismark.models.depth import DepthModel
from seismark.models.forecast import SwarmForecast, build_hourly_features
from seismark.models.hotspots import HotspotModel
from seismark.models.levels import LevelModel
from seismark.models.triggering import (
    BACKGROUND_TERMS,
    TERMS,
    TriggeringFeatures,
    TriggeringModel,
)
from seismark.operators.aftershocks import aftershock_chains
from seismark.plans.models import queries
from seismark.sources.captures import read_capture
from tests.support import NOW, at, event, events, records, collect_tuples


def table(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return table(read_capture(spark, data_dir, "quakes"))


@pytest.fixture(scope="module")
def earlier(stored):
    return stored[stored.event_time < queries.HOLD_OUT_FROM]


def test_alert_level_model_beats_baseline(spark, data_dir, stored, earlier):
    scored = table(queries.alert_level_model(spark, data_dir))
    assert sorted(scored.event_id) == sorted(
        set(stored.event_id) - set(earlier.event_id)
    )
    assert scored.predicted_alert.isin(ALERT_LEVELS).all()
    labelled = scored[scored.alert.isin(ALERT_LEVELS)]
    baseline_error = (labelled.alert != earlier.alert.mode()[0]).mean()
    assert (labelled.predicted_alert != labelled.alert).mean() < 0.7 * baseline_error


def test_tsunami_flag_model_beats_baseline(spark, data_dir, earlier):
    scored = table(queries.tsunami_flag_model(spark, data_dir))
    assert scored.probability.between(0, 1, inclusive="neither").all()
    labelled = scored.dropna()
    is_flagged = labelled.tsunami.astype(bool)

    def log_loss(probability):
        return -np.log(np.where(is_flagged, probability, 1 - probability)).mean()

    assert log_loss(labelled.probability) < 0.7 * log_loss(
        earlier.tsunami.dropna().astype(bool).mean()
    )


@pytest.mark.parametrize(("label", "expected"), [(None, 0), (2, 2)])
def test_level_model_handles_missing_labels_or_single_class(spark, label, expected):
    train_df = events(
        spark, [event(i, magnitude=3 + i / 50, sig=label) for i in range(50)]
    )
    out_of_range_df = events(
        spark, [event("odd", latitude=170.0, longitude=350.0, magnitude=3.5)]
    )
    [row] = records(
        LevelModel.fit(train_df, F.col("sig"), levels=4).score(out_of_range_df)
    )
    assert row["predicted_level"] == expected and all(
        0 < probability < 1 for probability in row["above"]
    )


def test_depth_imputation_beats_baseline(spark, data_dir, stored, earlier):
    scored = table(queries.depth_imputation(spark, data_dir))
    assert len(scored) == len(stored) - earlier.depth_km.count()
    assert scored.estimated_depth_km.between(
        earlier.depth_km.min(), earlier.depth_km.max()
    ).all()
    baseline_mae = (scored.depth_km - earlier.depth_km.median()).abs().mean()
    assert (
        scored.depth_km - scored.estimated_depth_km
    ).abs().mean() < 0.6 * baseline_mae


def test_depth_model_handles_distant_event_and_no_training_data(spark):
    distant_df = events(spark, [event("far", latitude=-150.0, longitude=333.0)])
    train_df = events(
        spark, [event("a", depth_km=-2.0), event("b", depth_km=-2.0), event("c")]
    )
    assert collect_tuples(
        DepthModel.fit(train_df).score(distant_df), "estimated_depth_km"
    ) == [(-2.0,)]
    assert collect_tuples(
        DepthModel.fit(distant_df).score(distant_df), "estimated_depth_km"
    ) == [(None,)]


def test_swarm_forecast_beats_baseline(spark, data_dir, stored):
    scored = table(queries.swarm_forecast(spark, data_dir))
    cells = [
        (stored[name] / 0.45).pipe(lambda x: np.trunc(x + np.sign(x) / 2))
        for name in ("latitude", "longitude")
    ]
    counts = stored.groupby([*cells, stored.event_time.dt.floor("h")]).size().to_dict()
    expected = [
        (*key, count, counts.get((*key[:2], key[2] + pd.Timedelta(hours=1)), 0))
        for key, count in counts.items()
        if count >= 3 and queries.HOLD_OUT_FROM <= key[2] <= at(hours=-2)
    ]
    assert sorted(scored.iloc[:, :5].itertuples(index=False)) == sorted(expected)

    def mean_squared_log_error(forecast):
        return ((np.log1p(forecast) - np.log1p(scored.actual_next)) ** 2).mean()

    assert (scored.predicted_next >= 0).all() and mean_squared_log_error(
        scored.predicted_next
    ) < 0.75 * mean_squared_log_error(scored.event_count)


def test_forecast_does_not_leak_labels_after_cutoff(spark):
    rows = [event(i, event_time=at(minutes=-1)) for i in range(5)] + [
        event(f"later {i}") for i in range(50)
    ]
    features_df = build_hourly_features(events(spark, rows))
    scored_df = SwarmForecast.fit(features_df, before=NOW).score(features_df)
    assert [
        forecast for (forecast,) in collect_tuples(scored_df, "predicted_next")
    ] == pytest.approx([5, 50])


def to_unit_vectors(locations):
    latitude = np.radians(locations.latitude.to_numpy())
    longitude = np.radians(locations.longitude.to_numpy())
    return np.c_[
        np.cos(latitude) * np.cos(longitude),
        np.cos(latitude) * np.sin(longitude),
        np.sin(latitude),
    ]


def test_hotspot_centres_are_cluster_centroids(spark, data_dir, stored):
    hotspots = table(queries.hotspot_centres(spark, data_dir)).sort_values("centre_id")
    points = to_unit_vectors(stored[stored.latitude.abs() <= 90])
    centres = to_unit_vectors(hotspots)
    costs = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert list(hotspots.centre_id) == list(range(20))
    assert list(hotspots.event_count) == list(np.bincount(costs.argmin(axis=1)))
    assert hotspots.cost.sum() == pytest.approx(costs.min(axis=1).sum())
    assert hotspots.cost.sum() < 0.025 * 2 * (
        len(points) - np.linalg.norm(points.sum(axis=0))
    )
    for centre_id, centre in enumerate(centres):
        vector_sum = points[costs.argmin(axis=1) == centre_id].sum(axis=0)
        assert centre @ vector_sum / np.linalg.norm(vector_sum) > math.cos(
            math.radians(1)
        )


@pytest.mark.parametrize(("distinct", "centres"), [(0, 0), (3, 3), (30, 5)])
def test_hotspots_within_single_seed_cell(spark, distinct, centres):
    events_df = events(
        spark,
        [
            event(f"{i}-{copy}", longitude=0.5 + i / 1000)
            for i in range(distinct)
            for copy in range(2)
        ],
    )
    summary = records(HotspotModel.fit(events_df, count=5).summary(events_df))
    assert sorted(row["centre_id"] for row in summary) == list(range(centres))
    assert sum(row["event_count"] for row in summary) == 2 * distinct


def test_completeness_recovers_b_value_when_small_events_are_underreported(spark):
    rng = np.random.default_rng(3)
    all_magnitudes = np.round(2.495 + rng.exponential(1 / np.log(10), 100_000), 2)
    reported = all_magnitudes[
        (all_magnitudes >= 4) | (rng.random(len(all_magnitudes)) < 0.005)
    ]
    events_df = events(
        spark,
        [
            event(i, magnitude=float(np.float32(value)))
            for i, value in enumerate(reported)
        ],
    )
    [complete], [naive] = records(
        frequency.estimate_completeness_by_area(events_df)
    ), records(frequency.fit_by_area(events_df))
    assert complete["complete_from"] == 4.0 and complete["b_value"] == pytest.approx(
        1, abs=3 * complete["b_error"]
    )
    assert naive["b_value"] < 0.5


def test_decay_fit_recovers_known_parameters(spark):
    rng = np.random.default_rng(5)

    def make_family(name, latitude, p, size, c=0.1, hours=23):
        """Generate a main shock with Omori-law aftershocks using inverse transform sampling."""
        low, high = c ** (1 - p), (hours + c) ** (1 - p)
        delays = (low + rng.random(size) * (high - low)) ** (1 / (1 - p)) - c
        aftershocks = (
            event(f"{name} {i}", latitude=latitude, event_time=at(hours=delay))
            for i, delay in enumerate(delays)
        )
        return [event(name, latitude=latitude, magnitude=7.0), *aftershocks]

    rows = (
        make_family("fast", 0.0, 1.4, 4000)
        + make_family("steady", 9.0, 0, 4000)
        + make_family("small", 18.0, 1.4, 29)
    )
    events_df = events(spark, rows)
    fast, steady = records(
        decay.fit_decay_by_family(events_df, aftershock_chains(events_df)).orderBy(
            "root_id"
        )
    )
    assert (fast["root_id"], fast["aftershocks"], fast["offset_hours"]) == (
        "fast",
        4000,
        0.1,
    )
    assert (fast["decay"], steady["decay"]) == pytest.approx((1.4, 0), abs=0.08)
    assert steady["final_hourly_rate"] == pytest.approx(4000 / 23, rel=0.1)


@pytest.mark.parametrize(
    "delays", [[1e-9] * 5, [0.5, 0.5, 2, 7, 24], [23.9, 24, 24, 24], [0.01, 0.1, 1, 10]]
)
def test_decay_fit_matches_grid_search_maximum_likelihood(spark, delays):
    aftershocks = [
        event(i, event_time=at(microseconds=round(delay * 3.6e9)))
        for i, delay in enumerate(delays)
    ]
    events_df = events(spark, [event("main", magnitude=7.0), *aftershocks])
    [fitted] = records(
        decay.fit_decay_by_family(
            events_df, aftershock_chains(events_df), min_aftershocks=4
        )
    )
    hours = np.array(
        [(row["event_time"] - NOW).total_seconds() / 3600 for row in aftershocks]
    )

    def log_likelihood(p, c):
        grid = np.geomspace(c, hours.max() + c, 20_000)
        return -p * np.log(hours + c).sum() - len(hours) * np.log(
            np.trapezoid(grid**-p, grid)
        )

    max_log_likelihood = max(
        log_likelihood(p / 100, c) for p in range(301) for c in decay.OFFSETS_HOURS
    )
    assert log_likelihood(fitted["decay"], fitted["offset_hours"]) == pytest.approx(
        max_log_likelihood, abs=1e-4
    )


def test_decay_is_fitted_for_every_large_family(spark, data_dir):
    fitted = table(queries.aftershock_decay_fit(spark, data_dir))
    large_families_df = aftershock_chains(
        read_capture(spark, data_dir, "quakes")
    ).where("generation = 0 AND family_size > 30")
    assert sorted(zip(fitted.root_id, fitted.aftershocks + 1)) == collect_tuples(
        large_families_df, "root_id", "family_size"
    )
    assert (
        len(fitted)
        and fitted.decay.between(0, decay.MAX_DECAY).all()
        and (fitted.final_hourly_rate > 0).all()
    )


def make_branching_catalogue(seed, days=30, background=2500, branching_ratio=0.5):
    """Generate a synthetic catalogue where events trigger offspring at the same location within ten minutes."""
    rng = np.random.default_rng(seed)
    pending = [
        (rng.uniform(0, days * 1440), 5.0 * rng.integers(12), True)
        for _ in range(background)
    ]
    rows = []
    while pending:
        minute, latitude, is_background = pending.pop()
        rows.append(
            event(
                f"{is_background}-{len(rows)}",
                latitude=latitude,
                event_time=at(minutes=minute),
            )
        )
        pending.extend(
            (minute + rng.uniform(1, 10), latitude, False)
            for _ in range(rng.poisson(branching_ratio))
        )
    return rows


def test_triggering_recovers_known_process(spark):
    train_df, holdout_df = (
        events(spark, make_branching_catalogue(seed)) for seed in (1, 2)
    )
    model = TriggeringModel.fit(TriggeringFeatures.of(train_df))
    features = TriggeringFeatures.of(holdout_df)
    assert dict(zip(TERMS, model.weights))["own_small_0_to_10_min"] == pytest.approx(
        0.5, abs=0.05
    )

    baseline_weights = np.array([term == BACKGROUND_TERMS[1] for term in TERMS]) + 1e-9
    assert (
        model.log_likelihood(features)
        > TriggeringModel(baseline_weights).log_likelihood(features)
        + features.events / 2
    )

    scored = table(model.score(holdout_df, features))
    is_background = scored.event_id.str.startswith("True")
    assert scored.background_probability.mean() == pytest.approx(
        is_background.mean(), abs=0.05
    )
    assert ((scored.background_probability > 0.5) == is_background).mean() > 0.9


def test_triggering_scores_every_event(spark, data_dir, stored):
    scored = table(queries.triggering_model_fit(spark, data_dir))
    assert sorted(scored.event_id) == sorted(stored.event_id)
    assert (
        scored.background_probability.between(0, 1).all()
        and 0.1 < scored.background_probability.mean() < 0.9
    )


def test_background_probabilities_are_robust_to_timestamp_outliers(spark, data_dir):
    def get_background_probabilities(events_df):
        features = TriggeringFeatures.of(events_df)
        return (
            table(TriggeringModel.fit(features).score(events_df, features))
            .set_index("event_id")
            .background_probability
        )

    captured_df = read_capture(spark, data_dir, "quakes")
    misdated_df = events(
        spark, [event(year, event_time=NOW.replace(year=year)) for year in (1970, 2100)]
    )
    before = get_background_probabilities(captured_df)
    after = get_background_probabilities(captured_df.union(misdated_df))
    assert len(after) == len(before) + 2 and (after - before).abs().max() < 0.01


def test_feature_partitions_scale_with_row_count_without_changing_terms(
    spark, monkeypatch
):
    events_df = events(spark, make_branching_catalogue(3, background=300))
    default_df = TriggeringFeatures.of(events_df).minutes
    monkeypatch.setattr("seismark.models.triggering.ROWS_PER_TASK", 200, raising=False)
    repartitioned_df = TriggeringFeatures.of(events_df).minutes
    assert repartitioned_df.rdd.getNumPartitions() >= 18 * default_df.count() / 200
    before, after = (
        table(df.orderBy("lat_cell", "lon_wrapped", "minute"))
        for df in (default_df, repartitioned_df)
    )
    assert np.allclose(
        np.stack(after.terms), np.stack(before.terms), rtol=1e-12, atol=0
    )


def test_events_trigger_across_antimeridian_and_midnight(spark):
    pair = [
        event("west", longitude=179.9, event_time=at(minutes=-1)),
        event("east", longitude=-179.6),
    ]
    terms = dict(
        zip(
            TERMS,
            records(
                TriggeringFeatures.of(events(spark, pair)).minutes.orderBy(
                    F.desc("minute")
                )
            )[0]["terms"],
        )
    )
    assert terms["adjacent_small_0_to_10_min"] == 1 / 80


def test_injected_outliers_rank_highest_with_expected_reason(spark):
    rng = np.random.default_rng(1)

    def make_event(name, longitude, depth, **overrides):
        defaults = {
            "magnitude": rng.uniform(2.5, 3.5),
            "depth_km": depth * rng.uniform(0.8, 1.2),
            "latitude": 10.0,
        }
        return event(
            name,
            **{
                **defaults,
                "longitude": longitude + rng.uniform(-0.5, 0.5),
                **overrides,
            },
        )

    rows = [
        *(make_event(f"shallow {i}", 20, 10) for i in range(300)),
        *(make_event(f"deep {i}", 179.4, 500) for i in range(300)),
        make_event("no depth", 20, 10, depth_km=None),
        make_event("depth", 20, 500),
        make_event("absurd", 20, 10, magnitude=1e30, depth_km=-1e9),
        make_event("magnitude", 179.4, 500, magnitude=7.0),
        make_event("position", -60, 70),
        make_event("position, swapped", 10, 10, latitude=120.0),
    ]
    ranked = records(
        outliers.score_outliers(events(spark, rows)).orderBy(F.desc("score"))
    )
    assert len(ranked) == len(rows)
    assert {row["event_id"]: row["reason"] for row in ranked[:5]} == {
        "absurd": "magnitude",
        "depth": "depth",
        "magnitude": "magnitude",
        "position": "position",
        "position, swapped": "position",
    }


def test_outlier_scores_cover_every_event(spark, data_dir, stored):
    scored = table(queries.event_outlier_scores(spark, data_dir)).merge(
        stored, on="event_id"
    )
    assert len(scored) == len(stored) and np.isfinite(scored.score).all()
    assert (
        scored.score[scored.latitude.abs() > 90] >= outliers.OUT_OF_RANGE_SCORE
    ).all()
