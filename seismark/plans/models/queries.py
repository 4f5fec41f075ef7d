"""Queries that fit models and evaluate them on held-out events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS
from seismark.functions.magnitudes import ALERT_LEVELS
from seismark.functions.times import datetime_to_epoch_hour, hour_start
from seismark.models import decay, frequency, outliers
from seismark.models.depth import DepthModel
from seismark.models.evaluation import report_error
from seismark.models.forecast import SwarmForecast, build_hourly_features
from seismark.models.hotspots import HotspotModel
from seismark.models.levels import LevelModel
from seismark.models.triggering import TriggeringFeatures, TriggeringModel
from seismark.operators.aftershocks import aftershock_chains
from seismark.plans import CAPTURE_CLOCK
from seismark.session import materialize, new_run_dir
from seismark.sources.captures import read_capture

# The last week is held out as the test set.
HOLD_OUT_FROM = CAPTURE_CLOCK - timedelta(days=7)


def _split_by_time(events: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    return events.filter(F.col("event_time") < cutoff), events.filter(
        F.col("event_time") >= cutoff
    )


def alert_level_model(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train an alert level classifier and predict a provisional level for each held-out event."""
    train_events, test_events = _split_by_time(
        read_capture(spark, data_dir, "quakes"), hold_out_from
    )
    run_dir = new_run_dir(spark, "alert-model")
    label = F.expr(f"nullif(array_position(array{ALERT_LEVELS}, alert), 0) - 1")
    LevelModel.fit(train_events, label, len(ALERT_LEVELS)).save(f"{run_dir}/model")

    scored = LevelModel.load(spark, f"{run_dir}/model").score(test_events)
    with_baseline = scored.withColumn(
        "commonest", train_events.agg(F.mode(label, True)).scalar()
    )
    errors = (
        (label != F.col(prediction_col)).cast("int")
        for prediction_col in ("predicted_level", "commonest")
    )
    report_error(with_baseline, "share wrong", *errors, f"{run_dir}/error")
    return scored.selectExpr(
        "event_id", "alert", f"array{ALERT_LEVELS}[predicted_level] AS predicted_alert"
    )


def tsunami_flag_model(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Train a tsunami flag classifier and predict probabilities to prioritize held-out events for review."""
    train_events, test_events = _split_by_time(
        read_capture(spark, data_dir, "quakes"), hold_out_from
    )
    run_dir = new_run_dir(spark, "tsunami-model")
    label = F.col("tsunami").cast("int")
    LevelModel.fit(train_events, label, levels=2).save(f"{run_dir}/model")

    scored = LevelModel.load(spark, f"{run_dir}/model").score(test_events)
    scored = scored.selectExpr("event_id", "tsunami", "above[0] AS probability")

    def log_loss(probability_col: str) -> Column:
        return F.expr(
            f"-ln(CASE tsunami WHEN true THEN {probability_col} WHEN false THEN 1 - {probability_col} END)"
        )

    with_baseline = scored.withColumn("share", train_events.agg(F.avg(label)).scalar())
    report_error(
        with_baseline,
        "log loss",
        log_loss("probability"),
        log_loss("share"),
        f"{run_dir}/error",
    )
    return scored


def depth_imputation(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Impute missing depths, and also predict the depths of held-out events to evaluate the model."""
    events = read_capture(spark, data_dir, "quakes")
    train_events, _ = _split_by_time(events, hold_out_from)
    run_dir = new_run_dir(spark, "depth-model")
    DepthModel.fit(train_events).save(f"{run_dir}/model")

    events_to_score = events.filter(
        F.isnull("depth_km") | (F.col("event_time") >= hold_out_from)
    )
    scored = DepthModel.load(spark, f"{run_dir}/model").score(events_to_score)
    report_error(
        scored.withColumn(
            "median", train_events.agg(F.percentile_approx("depth_km", 0.5)).scalar()
        ),
        "mean absolute error",
        F.expr("abs(depth_km - estimated_depth_km)"),
        F.expr("abs(depth_km - median)"),
        f"{run_dir}/error",
    )
    return scored.select("event_id", "depth_km", "estimated_depth_km")


def swarm_forecast(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: datetime = HOLD_OUT_FROM,
    as_of: datetime = CAPTURE_CLOCK,
) -> DataFrame:
    """Forecast each active cell's next-hour event count, for held-out hours with a fully observed outcome."""
    hourly_features = materialize(
        build_hourly_features(read_capture(spark, data_dir, "quakes"))
    )
    run_dir = new_run_dir(spark, "swarm-forecast")
    SwarmForecast.fit(hourly_features, before=hold_out_from).save(f"{run_dir}/model")

    test_features = hourly_features.filter(
        F.col("hour").between(
            datetime_to_epoch_hour(hold_out_from), datetime_to_epoch_hour(as_of) - 2
        )
    )
    scored = SwarmForecast.load(f"{run_dir}/model").score(test_features)
    errors = (
        F.expr(f"pow(ln(1 + {prediction_col}) - ln(1 + actual_next), 2)")
        for prediction_col in ("predicted_next", "event_count")
    )
    report_error(scored, "mean squared log error", *errors, f"{run_dir}/error")
    return scored.select(
        *CELL_COLUMNS,
        hour_start("hour").alias("hour_start"),
        "event_count",
        "actual_next",
        "predicted_next",
    )


def hotspot_centres(
    spark: SparkSession, data_dir: str, num_clusters: int = 20
) -> DataFrame:
    """Cluster event locations, save the model and return a summary of the cluster centres."""
    events = read_capture(spark, data_dir, "quakes")
    model_dir = new_run_dir(spark, "hotspots")
    HotspotModel.fit(events, num_clusters).save(spark, model_dir)
    return HotspotModel.load(spark, model_dir).summary(events)


def magnitude_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the magnitude-frequency distribution for each 10-degree area."""
    return frequency.fit_by_area(read_capture(spark, data_dir, "quakes"))


def magnitude_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude of completeness per 10-degree area and fit the distribution from that threshold."""
    return frequency.estimate_completeness_by_area(
        read_capture(spark, data_dir, "quakes")
    )


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the aftershock decay rate for each mainshock with at least 30 aftershocks."""
    events = read_capture(spark, data_dir, "quakes")
    return decay.fit_decay_by_family(events, aftershock_chains(events))


def triggering_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a self-exciting model of event rates and estimate each event's background probability."""
    events = read_capture(spark, data_dir, "quakes")
    features = TriggeringFeatures.of(events)
    model_dir = new_run_dir(spark, "triggering-model")
    TriggeringModel.fit(features).save(spark, model_dir)
    return TriggeringModel.load(spark, model_dir).score(events, features)


def event_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores from magnitude, depth and position, to flag suspect reports for review."""
    return outliers.score_outliers(read_capture(spark, data_dir, "quakes"))
