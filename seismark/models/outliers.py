"""Score events as outliers relative to their spatial neighbourhood."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seismark.functions.globe import grid_column, grid_row
from seismark.functions.numbers import clip
from seismark.models.depth import log_depth
from seismark.session import materialize

# Grid cell size. An event's neighbourhood is its own cell plus the eight adjacent cells.
_GRID_DEGREES = 1
_GRID_COLUMNS = 360 // _GRID_DEGREES

_MEASURES = ("magnitude", "depth")
_MIN_STDDEV = 0.2

# Values are clipped to a plausible range so that one bad record cannot skew the statistics for other events.
_VALID_MAGNITUDE_RANGE = (-2, 10)

# Weight of the global distribution, as a pseudo-count of neighbours.
_PRIOR_EVENTS = 3

# Position score assigned to events with an out-of-range latitude or longitude.
OUT_OF_RANGE_SCORE = 10.0


def score_outliers(events: DataFrame) -> DataFrame:
    """Score each event's magnitude, depth and position. ``score`` is the maximum and ``reason`` names its source.

    Scores are in standard deviations. Magnitude and depth are compared with the other events in the
    neighbourhood, whose statistics are shrunk toward the global ones when data is sparse. The position
    score increases as the fraction of events in equally sparse or sparser neighbourhoods decreases.
    """
    gridded_events = events.select(
        "event_id",
        F.expr("abs(latitude) > 90 OR abs(longitude) > 180 AS impossible"),
        grid_row(_GRID_DEGREES).alias("row"),
        grid_column(_GRID_DEGREES).alias("column"),
        clip("magnitude", *_VALID_MAGNITUDE_RANGE).alias("magnitude"),
        log_depth().alias("depth"),
    )
    cell_stats = materialize(
        gridded_events.groupBy("row", "column").agg(*_moment_aggregates())
    )
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in cell_stats.drop("row", "column").columns
    ]
    neighbourhoods = materialize(_sum_over_neighbourhood(cell_stats, sum_exprs))
    global_stats = cell_stats.agg(*sum_exprs).first()

    scores = {name: _leave_one_out_z_score(name, global_stats) for name in _MEASURES}
    scores["position"] = F.when(F.col("impossible"), OUT_OF_RANGE_SCORE).otherwise(
        _isolation_score(neighbourhoods)
    )
    reason = F.coalesce(
        *(F.when(F.col(f"{name}_score") == F.col("score"), name) for name in scores)
    )
    # Safe to broadcast: there are at most 64,800 cells.
    return (
        gridded_events.join(F.broadcast(neighbourhoods), ["row", "column"])
        .select(
            "event_id",
            (F.col("events") - 1).alias("neighbours"),
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        )
        .withColumn("score", F.greatest(*(f"{name}_score" for name in scores)))
        .withColumn("reason", reason)
    )


def _moment_aggregates() -> list[Column]:
    moments = [F.count("*").alias("events")]
    for name in _MEASURES:
        moments.append(F.count(name).alias(f"{name}_n"))
        moments.append(F.sum(name).alias(f"{name}_sum"))
        moments.append(F.sum(F.col(name) * F.col(name)).alias(f"{name}_squares"))
    return moments


def _sum_over_neighbourhood(
    cell_stats: DataFrame, sum_exprs: list[Column]
) -> DataFrame:
    """Aggregate ``sum_exprs`` over the 3x3 neighbourhood of each non-empty cell."""
    return (
        cell_stats.selectExpr("*", "explode(array(-1, 0, 1)) AS north")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS east")
        .groupBy(
            F.expr("row + north AS row"),
            F.pmod(F.expr("column + east"), F.lit(_GRID_COLUMNS)).alias("column"),
        )
        .agg(
            *sum_exprs,
            F.expr("sum(events) FILTER (WHERE north = 0 AND east = 0) AS own_events"),
        )
        .filter("own_events IS NOT NULL")
    )


def _leave_one_out_z_score(measure: str, global_stats: Row) -> Column:
    """Return the absolute z-score of ``measure`` within the neighbourhood, excluding the event itself."""
    value = F.col(measure)

    def leave_one_out_mean(sum_col: str, own_value: Column) -> Column:
        prior = (
            _PRIOR_EVENTS * global_stats[sum_col] / max(global_stats[f"{measure}_n"], 1)
        )
        return (F.col(sum_col) - own_value + prior) / (
            F.col(f"{measure}_n") - 1 + _PRIOR_EVENTS
        )

    mean = leave_one_out_mean(f"{measure}_sum", value)
    variance = leave_one_out_mean(f"{measure}_squares", value * value) - mean * mean
    return F.abs(value - mean) / F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)))


def _isolation_score(neighbourhoods: DataFrame) -> Column:
    """Convert the lower-tail probability of a neighbourhood's log2-bucketed event count to an approximate z-score."""
    density_bucket = F.log2("events").cast("int")
    events_by_bucket = dict(
        neighbourhoods.groupBy(density_bucket).sum("own_events").collect()
    )
    buckets = range(max(events_by_bucket, default=0) + 1)
    cumulative_counts = list(
        accumulate(events_by_bucket.get(bucket, 0) for bucket in buckets)
    )
    cdf = F.lit([count / max(cumulative_counts[-1], 1) for count in cumulative_counts])
    return F.sqrt(F.abs(2 * F.ln(F.get(cdf, density_bucket))))
