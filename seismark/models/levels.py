"""Ordinal regression for event outcomes such as alert level or tsunami flag."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.globe import area_id
from seismark.functions.numbers import clip
from seismark.session import materialize
from seismark.sources.folders import write_parquet

AREA_DEGREES = 10

# Features are clipped and binned, so any number of events aggregates to a small table of
# counts and the optimizer's iterations never rescan the events.
_FEATURES = {
    "size": "floor(least(greatest(magnitude, 0), 10) * 20) / 20D - 4",
    "depth": "floor(least(greatest(coalesce(depth_km, 0), 0), 700) / 10) / 10D",
    "no_depth": "if(depth_km IS NULL, 1D, 0D)",
}

# Strength of the prior that shrinks each area's effect toward zero.
_AREA_PRIOR = 5.0
_MAX_AREA_EFFECT = 2.0

_MAX_ITERATIONS = 1000
_MAX_LOG_ODDS = 15.0
_AREA_SCHEMA = "area int, effect double"


@dataclass(frozen=True)
class LevelModel:
    """A proportional-odds model on magnitude and depth, with an offset for each 10-degree area.

    Each threshold between adjacent levels is a binary classification, and all thresholds share their
    slopes. The objective is convex, so the fit does not depend on row order or partitioning.
    """

    regression: LogisticRegressionModel
    area_effects: DataFrame

    @classmethod
    def fit(cls, events: DataFrame, level: Column, levels: int) -> LevelModel:
        """Train on the events whose zero-based ``level`` is not null."""
        num_thresholds = levels - 1
        binary_examples = (
            _with_features(
                events.withColumn("level", level).filter("level IS NOT NULL")
            )
            .selectExpr("*", f"explode(sequence(0, {num_thresholds - 1})) AS step")
            .selectExpr(*_FEATURES, "area", "step", "if(level > step, 1D, 0D) AS label")
        )
        # A weak prior toward the lowest level keeps the coefficients finite when labels are scarce or all identical.
        prior = events.sparkSession.range(
            2 * num_thresholds, numPartitions=1
        ).selectExpr(
            *(f"0D AS {name}" for name in _FEATURES),
            "CAST(id DIV 2 AS int) AS step",
            "CAST(id % 2 AS double) AS label",
            "if(id % 2 = 0, 0.2D, 0.1D) AS count",
        )
        counts = (
            binary_examples.groupBy(*_FEATURES, "step", "label").count().union(prior)
        )
        indicators = (
            F.expr(f"if(step = {threshold}, 1D, 0D)")
            for threshold in range(1, num_thresholds)
        )
        training = materialize(counts).withColumn(
            "features", array_to_vector(F.array(*_FEATURES, *indicators))
        )
        regression = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=_MAX_ITERATIONS, tol=1e-7
        ).fit(training)
        if regression.summary.totalIterations >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"The level model did not settle in {_MAX_ITERATIONS} iterations"
            )

        predictions = binary_examples.withColumn(
            "p", _sigmoid(_log_odds(regression, F.col("step")))
        )
        effect = F.expr("sum(label - p)") / (F.expr("sum(p * (1 - p))") + _AREA_PRIOR)
        area_effects = predictions.groupBy("area").agg(
            clip(effect, -_MAX_AREA_EFFECT, _MAX_AREA_EFFECT).alias("effect")
        )
        return cls(regression, area_effects)

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        write_parquet(self.area_effects, f"{path}/areas")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LevelModel:
        area_effects = spark.read.schema(_AREA_SCHEMA).parquet(f"{path}/areas")
        return cls(LogisticRegressionModel.load(f"{path}/regression"), area_effects)

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``above``, the exceedance probability of each level, and the median level as ``predicted_level``."""
        num_thresholds = len(self.regression.coefficients) - len(_FEATURES) + 1
        probabilities = (
            _sigmoid(_log_odds(self.regression, F.lit(i)) + F.zeroifnull("effect"))
            for i in range(num_thresholds)
        )
        # Safe to broadcast: there are at most 648 areas.
        return (
            _with_features(events)
            .join(F.broadcast(self.area_effects), "area", "left")
            .select(*events.columns, F.array(*probabilities).alias("above"))
            .selectExpr(
                "*", "size(filter(above, chance -> chance > 0.5)) AS predicted_level"
            )
        )


def _with_features(events: DataFrame) -> DataFrame:
    featurized = events.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    )
    return featurized.withColumn("area", area_id(AREA_DEGREES))


def _log_odds(regression: LogisticRegressionModel, threshold: Column) -> Column:
    coefficients = regression.coefficients.toArray().tolist()
    linear_term = sum(
        F.col(name) * coefficient for name, coefficient in zip(_FEATURES, coefficients)
    )
    threshold_offsets = F.lit([0.0, *coefficients[len(_FEATURES) :]])
    return linear_term + F.get(threshold_offsets, threshold) + regression.intercept


def _sigmoid(log_odds: Column) -> Column:
    clipped = F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clipped))
