"""Forecast the next hour's event count for each active cell."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS
from seismark.functions.numbers import clip
from seismark.functions.times import datetime_to_epoch_hour
from seismark.operators.swarm_history import with_cell_and_hour

MIN_ACTIVE_EVENTS = 3

_LOOKBACK_HOURS = (1, 6, 24)
_FEATURES = (
    "ln(1 + event_count)",
    "ln(1 + last_quarter)",
    *(f"ln(1 + before_{hours})" for hours in _LOOKBACK_HOURS),
    "least(greatest(max_magnitude, 0), 10)",
)
_MAX_LOG_COUNT = 40.0


def build_hourly_features(
    events: DataFrame, min_events: int = MIN_ACTIVE_EVENTS
) -> DataFrame:
    """Build lookback features and the ``actual_next`` target per cell and clock hour with at least ``min_events``."""
    hourly_stats = (
        with_cell_and_hour(events)
        .groupBy(*CELL_COLUMNS, "hour")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr(
                "count_if(unix_seconds(event_time) - hour * 3600 >= 2700) AS last_quarter"
            ),
            F.expr("max(magnitude) AS max_magnitude"),
        )
    )

    def count_between(start: int, end: int) -> Column:
        window = (
            Window.partitionBy(*CELL_COLUMNS).orderBy("hour").rangeBetween(start, end)
        )
        return F.zeroifnull(F.sum("event_count").over(window))

    lookback_counts = {
        f"before_{hours}": count_between(-hours, -1) for hours in _LOOKBACK_HOURS
    }
    return hourly_stats.withColumns(
        {**lookback_counts, "actual_next": count_between(1, 1)}
    ).filter(F.col("event_count") >= min_events)


@dataclass(frozen=True)
class SwarmForecast:
    """Ridge regression on the hour-over-hour change in ln(1 + count).

    With no training data, it falls back to a persistence forecast (the count is unchanged).
    """

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, hourly_features: DataFrame, before: datetime) -> SwarmForecast:
        """Train on the rows from ``build_hourly_features`` whose following hour ends by ``before``."""
        training = hourly_features.filter(
            F.col("hour") + 2 <= datetime_to_epoch_hour(before)
        ).select(
            _feature_vector(),
            (F.log1p("actual_next") - F.log1p("event_count")).alias("label"),
        )
        # Apply the ridge penalty by data augmentation: one one-hot row per feature, with a label of 0.
        one_hot = F.array(
            *((F.col("id") == index).cast("double") for index in range(len(_FEATURES)))
        )
        indices = hourly_features.sparkSession.range(
            len(_FEATURES) + 1, numPartitions=1
        )
        penalty_rows = indices.select(array_to_vector(one_hot), F.lit(0.0))
        return cls(LinearRegression(solver="normal").fit(training.union(penalty_rows)))

    def save(self, path: str) -> None:
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> SwarmForecast:
        return cls(LinearRegressionModel.load(path))

    def score(self, hourly_features: DataFrame) -> DataFrame:
        """Add ``predicted_next`` to the output of ``build_hourly_features``."""
        predictions = self.regression.transform(
            hourly_features.select("*", _feature_vector())
        )
        log_count = clip(
            F.log1p("event_count") + F.col("prediction"), 0.0, _MAX_LOG_COUNT
        )
        return predictions.select(
            *hourly_features.columns, F.expm1(log_count).alias("predicted_next")
        )


def _feature_vector() -> Column:
    return array_to_vector(F.array(*map(F.expr, _FEATURES))).alias("features")
