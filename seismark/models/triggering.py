"""A self-exciting (Hawkes) model of event rates per grid cell and minute.

The rate is a sum of non-negative terms. *Background* terms are a uniform rate and the long-run
activity of the cell and of its neighbours. *Triggering* terms count earlier events by distance
(same cell or adjacent), magnitude class and delay; the weight of such a term is the mean number of
events triggered by one such event. Events are aggregated, never joined pairwise, and the likelihood is
concave in the weights. Events in the same minute do not trigger each other. Only days with events count
as observed, and nearly empty days are down-weighted, so a misdated event does not inflate the observation period.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS, grid_millidegrees, with_cells
from seismark.functions.numbers import clip
from seismark.operators.keys import join_lookup, join_salted, materialize_with_size
from seismark.session import materialize, register_pickle_by_value
from seismark.settings import SwarmRule
from seismark.sources.folders import write_parquet

register_pickle_by_value(__name__)

DELAY_EDGES_MINUTES = (0, 10, 60, 360, 1440)
LARGE_MAGNITUDE = 4.5

# Upper bound on the average rows aggregated and sorted per task. A longer or denser history gets more tasks.
ROWS_PER_TASK = 1_000_000

_MINUTES_PER_DAY = 1440

# A day with less than this fraction of the typical event count is weighted proportionally as partly observed.
_FULL_DAY_FRACTION = 0.25

_CELLS_PER_RING = {"own": 1, "adjacent": 8}
_NEIGHBOURHOOD_SIZE = sum(_CELLS_PER_RING.values())
_MAGNITUDE_CLASSES = ("small", "large")
_TRIGGERS = list(
    product(_CELLS_PER_RING, _MAGNITUDE_CLASSES, pairwise(DELAY_EDGES_MINUTES))
)
BACKGROUND_TERMS = ("uniform", *(f"long_run_{ring}" for ring in _CELLS_PER_RING))
TERMS = (
    *BACKGROUND_TERMS,
    *(
        f"{ring}_{mag_class}_{start}_to_{end}_min"
        for ring, mag_class, (start, end) in _TRIGGERS
    ),
)

_NUM_LON_CELLS = 360_000 // grid_millidegrees(SwarmRule.radius_km)
_TOTAL_CELLS = _NUM_LON_CELLS**2 // 2
_MAX_ITERATIONS = 200
_TOLERANCE_PER_EVENT = 1e-6

# The model's cell key. Longitude wraps so that cells on both sides of the date line are neighbours.
_CELL_KEYS = ("lat_cell", "lon_wrapped")
_SPAN_COLUMNS = ("first_minute", "last_minute")


@dataclass(frozen=True)
class TriggeringFeatures:
    """The value of every term in each cell and minute that has events.

    ``exposure`` holds each term's sum over all cells and minutes, empty ones included.
    """

    minutes: DataFrame
    exposure: np.ndarray
    events: int

    @classmethod
    def of(cls, events: DataFrame) -> TriggeringFeatures:
        counts, num_rows, _ = materialize_with_size(
            _with_cell_and_minute(events)
            .groupBy(*_CELL_KEYS, "day", "minute")
            .agg(
                F.expr(f"count_if(magnitude < {LARGE_MAGNITUDE}) AS small"),
                F.expr(f"count_if(magnitude >= {LARGE_MAGNITUDE}) AS large"),
            )
        )
        daily_coverage = _compute_daily_coverage(counts)
        total_events, observed_days = daily_coverage.selectExpr(
            "zeroifnull(sum(events))", "zeroifnull(sum(observed))"
        ).first()
        counts = join_lookup(counts, daily_coverage.drop("events"), ["day"])
        # Near the end of a run of observed days, only part of each delay interval has elapsed.
        age = F.col("horizon") - F.col("minute")
        trigger_exposure = counts.agg(
            *(
                F.zeroifnull(
                    F.sum(F.col(mag_class) * clip((age - start) / (end - start), 0, 1))
                )
                for _, mag_class, (start, end) in _TRIGGERS
            )
        ).first()
        exposure = np.array(
            [1, *[total_events] * len(_CELLS_PER_RING), *trigger_exposure], dtype=float
        )
        return cls(
            materialize(_compute_term_values(counts, num_rows, max(observed_days, 1))),
            exposure,
            total_events,
        )


@dataclass(frozen=True)
class TriggeringModel:
    """A Hawkes model with one weight for each of ``TERMS``."""

    weights: np.ndarray

    @classmethod
    def fit(cls, features: TriggeringFeatures) -> TriggeringModel:
        """Maximise the likelihood with Newton's method, using one pass over the features per iteration."""
        weights = (
            max(features.events, 1) / len(TERMS) / np.maximum(features.exposure, 1)
        )
        if not features.events:
            return cls(weights)
        best_weights, best_likelihood = weights, -np.inf
        for _ in range(_MAX_ITERATIONS):
            likelihood, gradient, neg_hessian = _compute_likelihood_derivatives(
                features, weights
            )
            if likelihood < best_likelihood:
                weights = (weights + best_weights) / 2
                continue
            best_weights = weights
            best_likelihood = likelihood
            step = _newton_step(weights, gradient, neg_hessian)
            if gradient @ step < _TOLERANCE_PER_EVENT * features.events:
                return cls(best_weights)
            weights = weights + step
        raise RuntimeError(
            f"The triggering model did not settle in {_MAX_ITERATIONS} passes"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_parquet(
            spark.createDataFrame(pa.table({"term": TERMS, "weight": self.weights})),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TriggeringModel:
        weights = dict(
            spark.read.schema("term string, weight double").parquet(path).collect()
        )
        return cls(np.array([weights[term] for term in TERMS]))

    def log_likelihood(self, features: TriggeringFeatures) -> float:
        return _compute_likelihood_derivatives(features, self.weights)[0]

    def score(self, events: DataFrame, features: TriggeringFeatures) -> DataFrame:
        """Return each event with the expected hourly rates in its cell and its ``background_probability``."""
        hourly_rates = [
            F.col("terms")[index] * (60 * weight)
            for index, weight in enumerate(self.weights.tolist())
        ]
        num_background = len(BACKGROUND_TERMS)
        rates = features.minutes.select(
            *_CELL_KEYS,
            "minute",
            sum(hourly_rates[:num_background]).alias("background_rate"),
            sum(hourly_rates[num_background:]).alias("triggered_rate"),
        )
        return join_salted(
            _with_cell_and_minute(events), rates, [*_CELL_KEYS, "minute"]
        ).selectExpr(
            "event_id",
            *CELL_COLUMNS,
            "event_time",
            "magnitude",
            "background_rate",
            "triggered_rate",
            "background_rate / (background_rate + triggered_rate) AS background_probability",
        )


def _with_cell_and_minute(events: DataFrame) -> DataFrame:
    return with_cells(events).selectExpr(
        "event_id",
        *CELL_COLUMNS,
        "event_time",
        "magnitude",
        f"pmod(lon_cell, {_NUM_LON_CELLS}) AS lon_wrapped",
        "floor(unix_seconds(event_time) / 60) AS minute",
        f"floor(minute / {_MINUTES_PER_DAY}) AS day",
    )


def _compute_daily_coverage(counts: DataFrame) -> DataFrame:
    """Return each day's event count, ``observed`` fraction and ``horizon`` (last event minute up to two days later)."""
    daily = materialize(
        counts.groupBy("day").agg(
            F.expr("max(minute) AS last"), F.expr("sum(small + large) AS events")
        )
    )
    typical_count = (
        daily.selectExpr("sum(events * (events + 0D)) / sum(events)").first()[0] or 1
    )
    horizon_candidates = daily.selectExpr(
        "explode(sequence(day - 2, day)) AS day", "last"
    )
    horizons = horizon_candidates.groupBy("day").agg(F.max("last").alias("horizon"))
    observed = F.least(
        F.col("events") / (_FULL_DAY_FRACTION * typical_count), F.lit(1.0)
    ).alias("observed")
    return materialize(
        daily.join(horizons, "day").select("day", "events", observed, "horizon")
    )


def _explode_to_neighbours(counts: DataFrame, *extra_columns: str) -> DataFrame:
    """Replicate each row to its own cell and the eight adjacent cells."""
    return (
        counts.selectExpr("*", "explode(array(-1, 0, 1)) AS north")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS east")
        .selectExpr(
            "lat_cell + north AS lat_cell",
            f"pmod(lon_wrapped + east, {_NUM_LON_CELLS}) AS lon_wrapped",
            *extra_columns,
            "if(north = 0 AND east = 0, 'own', 'adjacent') AS ring",
        )
    )


def _sum_in_ring(ring: str, column: str) -> Column:
    return F.sum(F.when(F.col("ring") == ring, F.col(column)).otherwise(0))


def _repartition_by_row_count(df: DataFrame, num_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``num_rows`` to bound the average task size."""
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(num_rows / ROWS_PER_TASK), default_parallelism), *keys
    )


def _compute_long_run_rates(
    daily: DataFrame, num_rows: int, observed_days: float
) -> DataFrame:
    """Return each active cell-day's time span and leave-one-day-out rates, so a burst cannot inflate its own baseline."""
    ring_sums = (_sum_in_ring(ring, "events").alias(ring) for ring in _CELLS_PER_RING)
    span_aggs = (
        F.expr(f"max({column}) FILTER (WHERE ring = 'own') AS {column}")
        for column in _SPAN_COLUMNS
    )
    exploded = _repartition_by_row_count(
        _explode_to_neighbours(daily, "day", "events", *_SPAN_COLUMNS),
        num_rows * _NEIGHBOURHOOD_SIZE,
        *_CELL_KEYS,
    )
    ring_counts = exploded.groupBy(*_CELL_KEYS, "day").agg(*ring_sums, *span_aggs)
    totals = {
        f"all_{ring}": F.sum(ring).over(Window.partitionBy(*_CELL_KEYS))
        for ring in _CELLS_PER_RING
    }
    rates = (
        F.expr(
            f"(all_{ring} - {ring}) / {num_cells * _MINUTES_PER_DAY * max(observed_days - 1, 1)}D"
        ).alias(f"long_run_{ring}")
        for ring, num_cells in _CELLS_PER_RING.items()
    )
    return (
        ring_counts.withColumns(totals)
        .filter("own > 0")
        .select(*_CELL_KEYS, "day", *_SPAN_COLUMNS, *rates)
    )


def _compute_term_values(
    counts: DataFrame, num_rows: int, observed_days: float
) -> DataFrame:
    """Compute every rate term for each cell and minute in ``counts``, which has ``num_rows`` rows.

    No delay is longer than a day, so each cell-day is aggregated independently with a copy of the
    previous day, and no window partition spans more than two days. Each cell-day is shuffled to its
    neighbours as a single row, and is exploded into minutes only for cell-days that have events.
    """
    partition_keys = [*_CELL_KEYS, "day"]
    daily = materialize(
        _repartition_by_row_count(counts, num_rows, *partition_keys)
        .groupBy(*partition_keys)
        .agg(
            F.expr("sum((small + large) * observed) AS events"),
            F.expr("min(minute) AS first_minute"),
            F.expr("max(minute) AS last_minute"),
            F.collect_list(F.struct("minute", *_MAGNITUDE_CLASSES)).alias("minutes"),
        )
    )
    exploded = _explode_to_neighbours(daily, "day", "minutes").withColumn(
        "day", F.expr("explode(array(day, day + 1))")
    )
    ring_sums = (
        _sum_in_ring(ring, mag_class).alias(f"{ring}_{mag_class}")
        for ring, mag_class in product(_CELLS_PER_RING, _MAGNITUDE_CLASSES)
    )
    long_run_rates = materialize(
        _compute_long_run_rates(daily, daily.count(), observed_days)
    )
    num_exploded_rows = 2 * _NEIGHBOURHOOD_SIZE * num_rows
    minute_counts = (
        _repartition_by_row_count(exploded, num_exploded_rows, *partition_keys)
        .join(
            _repartition_by_row_count(
                long_run_rates, num_exploded_rows, *partition_keys
            ),
            partition_keys,
        )
        .select(*long_run_rates.columns, "ring", F.inline("minutes"))
        .filter(
            f"minute BETWEEN first_minute - {DELAY_EDGES_MINUTES[-1]} AND last_minute"
        )
        .groupBy(*partition_keys, *BACKGROUND_TERMS[1:], "minute")
        .agg(*ring_sums)
    )

    def count_older_than(ring: str, mag_class: str, delay: int) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy("minute")
            .rangeBetween(Window.unboundedPreceding, -delay - 1)
        )
        return F.sum(f"{ring}_{mag_class}").over(window)

    # Subtract two running sums: unlike a sliding window, their cost per row does not grow with cell density.
    running_sums = {
        f"{r}_{m}_{d}": count_older_than(r, m, d)
        for r, m, d in product(_CELLS_PER_RING, _MAGNITUDE_CLASSES, DELAY_EDGES_MINUTES)
    }
    trigger_terms = (
        (
            F.zeroifnull(f"{ring}_{mag_class}_{start}")
            - F.zeroifnull(f"{ring}_{mag_class}_{end}")
        )
        / (_CELLS_PER_RING[ring] * (end - start))
        for ring, mag_class, (start, end) in _TRIGGERS
    )
    terms = F.array(
        F.lit(1 / (_TOTAL_CELLS * observed_days * _MINUTES_PER_DAY)),
        *BACKGROUND_TERMS[1:],
        *trigger_terms,
    )
    return (
        minute_counts.withColumns(running_sums)
        .filter(f"own_small + own_large > 0 AND minute >= day * {_MINUTES_PER_DAY}")
        .select(
            *_CELL_KEYS,
            "minute",
            F.expr("own_small + own_large AS events"),
            terms.alias("terms"),
        )
    )


def _compute_likelihood_derivatives(
    features: TriggeringFeatures, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negated Hessian, summed across partitions."""
    num_terms = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_terms + num_terms * num_terms)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, num_terms)
            event_counts = batch["events"].to_numpy()
            rate = terms @ weights
            scaled_terms = terms / rate[:, None]
            sums += np.concatenate(
                [
                    [event_counts @ np.log(rate)],
                    event_counts @ scaled_terms,
                    ((scaled_terms.T * event_counts) @ scaled_terms).ravel(),
                ]
            )
        yield pa.record_batch({"index": np.arange(len(sums)), "value": sums})

    partial_sums = features.minutes.select("events", "terms").mapInArrow(
        compute_partial_sums, "index long, value double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("index").sum("value").collect())
        ]
    )
    gradient = sums[1 : 1 + num_terms] - features.exposure
    return (
        sums[0] - features.exposure @ weights,
        gradient,
        sums[1 + num_terms :].reshape(num_terms, num_terms),
    )


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, neg_hessian: np.ndarray
) -> np.ndarray:
    """Maximise the quadratic approximation by coordinate ascent, keeping all weights positive."""
    step = np.zeros_like(weights)
    for _, index in product(range(200), range(len(weights))):
        slope = gradient[index] - neg_hessian[index] @ step
        unconstrained_step = (
            step[index] + slope / neg_hessian[index, index]
            if neg_hessian[index, index] > 0
            else -np.inf
        )
        step[index] = max(unconstrained_step, -0.8 * weights[index])
    return step
