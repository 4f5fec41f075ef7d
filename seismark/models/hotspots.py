"""Cluster event locations into hotspots using k-means on the unit sphere."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.globe import area_id, to_cartesian, has_valid_latitude
from seismark.session import materialize
from seismark.sources.folders import write_parquet

_AXES = ("x", "y", "z")

# Events are pre-aggregated on this grid, which has about a million cells.
_PREAGG_GRID_DEGREES = 0.25

# Initial centres are sampled from this grid, which has 2,592 cells.
_INIT_GRID_DEGREES = 5
_INIT_RUNS = 4
_INIT_MAX_ITERATIONS = 25

# A centre should be within one degree of its events' mean. The tighter tolerance on the grid leaves
# a margin for pre-aggregation error.
_GRID_TOLERANCE_DEGREES = 0.5
_EVENT_TOLERANCE_DEGREES = 0.95

_SAME_POINT_EPSILON = 1e-24
_SCHEMA = "centre_id int, x double, y double, z double"


@dataclass(frozen=True)
class HotspotModel:
    """Cluster centres as unit vectors, one per row. A centre's id is its row index."""

    centres: np.ndarray

    @classmethod
    def fit(cls, events: DataFrame, count: int = 20, seed: int = 0) -> HotspotModel:
        """Fit ``count`` centres on progressively finer grid aggregates, then on the raw events.

        Most k-means iterations therefore scan a table of bounded size. The events are scanned once
        for pre-aggregation, and usually once more to confirm convergence.
        """
        points = _points(events).withColumn("weight", F.lit(1.0))
        fine_cells = materialize(_preaggregate_points(points))
        coarse_cells = (
            fine_cells.groupBy("seed_area").agg(_weighted_vector_sum()).collect()
        )
        vector_sums = np.array([cell.total for cell in sorted(coarse_cells)]).reshape(
            -1, 3
        )
        model = cls(_init_centres(vector_sums, count, seed))._settled(
            fine_cells, count, _GRID_TOLERANCE_DEGREES
        )
        return model._settled(points, count, _EVENT_TOLERANCE_DEGREES)

    def _settled(
        self, points: DataFrame, count: int, tolerance_degrees: float
    ) -> HotspotModel:
        model = self
        while len(model.centres) and (
            updated := model._improved(points, count, tolerance_degrees)
        ):
            model = updated
        return model

    def _improved(
        self, points: DataFrame, count: int, tolerance_degrees: float
    ) -> HotspotModel | None:
        """Run one k-means iteration, reseeding missing centres from the clusters' farthest points.

        Returns None on convergence: no centre is added or dropped, and none moves more than ``tolerance_degrees``.
        """
        farthest = F.array(
            F.max("cost"), *(F.max_by(axis, "cost") for axis in _AXES)
        ).alias("farthest")
        clusters = sorted(
            self._assigned(points)
            .groupBy("centre_id")
            .agg(_weighted_vector_sum(), farthest)
            .collect()
        )
        old_centres = self.centres[[row.centre_id for row in clusters]]
        new_centres = _normalize_vectors(
            np.array([row.total for row in clusters]), old_centres
        )
        candidates = sorted(
            (row.farthest for row in clusters if row.farthest[0] > _SAME_POINT_EPSILON),
            reverse=True,
        )
        reseeded_centres = [point[1:] for point in candidates[: count - len(clusters)]]
        within_tolerance = (new_centres * old_centres).sum(axis=1).min() >= math.cos(
            math.radians(tolerance_degrees)
        )
        if (
            within_tolerance
            and not reseeded_centres
            and len(clusters) == len(self.centres)
        ):
            return None
        return HotspotModel(np.vstack([new_centres, *reseeded_centres]))

    def save(self, spark: SparkSession, path: str) -> None:
        write_parquet(self._table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HotspotModel:
        rows = sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
        return cls(np.array([row[1:] for row in rows]).reshape(-1, 3))

    def assign(self, events: DataFrame) -> DataFrame:
        """Add the nearest ``centre_id`` and the squared distance to that centre as ``cost``."""
        return self._assigned(_points(events)).drop(*_AXES)

    def summary(self, events: DataFrame) -> DataFrame:
        """Return each centre's coordinates, event count and total cost."""
        centre_sql = f"{self._vectors()}[centre_id]"
        return (
            self.assign(events)
            .groupBy("centre_id")
            .agg(F.expr("count(*) AS event_count"), F.expr("sum(cost) AS cost"))
            .selectExpr("*", f"{centre_sql} AS centre")
            .selectExpr(
                "centre_id",
                "degrees(atan2(centre.z, hypot(centre.x, centre.y))) AS latitude",
                "degrees(atan2(centre.y, centre.x)) AS longitude",
                "event_count",
                "cost",
            )
        )

    def _assigned(self, points: DataFrame) -> DataFrame:
        costs_sql = ", ".join(
            " + ".join(
                f"pow({axis} - {value}D, 2)" for axis, value in zip(_AXES, centre)
            )
            for centre in self.centres.tolist()
        )
        return points.selectExpr(
            "*", f"CAST(array({costs_sql}) AS array<double>) AS costs"
        ).selectExpr(
            *points.columns,
            "CAST(array_position(costs, array_min(costs)) - 1 AS int) AS centre_id",
            "array_min(costs) AS cost",
        )

    def _vectors(self) -> str:
        vectors_sql = ", ".join(
            f"struct({x}D, {y}D, {z}D)" for x, y, z in self.centres.tolist()
        )
        return (
            f"CAST(array({vectors_sql}) AS array<struct<x double, y double, z double>>)"
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        exploded = spark.range(1, numPartitions=1).selectExpr(
            f"posexplode({self._vectors()}) AS (centre_id, centre)"
        )
        return exploded.select("centre_id", "centre.*")


def _points(events: DataFrame) -> DataFrame:
    return events.filter(has_valid_latitude()).withColumns(to_cartesian())


def _weighted_vector_sum() -> Column:
    return F.array(*(F.sum(F.col("weight") * F.col(axis)) for axis in _AXES)).alias(
        "total"
    )


def _preaggregate_points(points: DataFrame) -> DataFrame:
    """Aggregate to one point per grid cell, weighted to preserve the vector sum of the cell's points."""
    return (
        points.groupBy(
            area_id(_INIT_GRID_DEGREES).alias("seed_area"),
            area_id(_PREAGG_GRID_DEGREES),
        )
        .agg(*(F.sum(axis).alias(axis) for axis in _AXES))
        .withColumn("weight", F.hypot("x", F.hypot("y", "z")))
        .select(
            "seed_area",
            "weight",
            *((F.col(axis) / F.col("weight")).alias(axis) for axis in _AXES),
        )
    )


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _init_centres(vector_sums: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Return the best centres from several weighted k-means++ runs over the per-cell sums of unit vectors."""
    if len(vector_sums) <= count:
        return _normalize_vectors(vector_sums, vector_sums)
    rng = np.random.default_rng(seed)
    weights = np.linalg.norm(vector_sums, axis=1)
    unit_vectors = _normalize_vectors(vector_sums, vector_sums)
    candidates = []
    for _ in range(_INIT_RUNS):
        seed_indices = []
        min_distance = np.full(len(unit_vectors), 2.0)
        for _ in range(count):
            sampling_weights = weights * min_distance + _SAME_POINT_EPSILON
            seed_indices.append(
                rng.choice(
                    len(unit_vectors), p=sampling_weights / sampling_weights.sum()
                )
            )
            min_distance = np.minimum(
                min_distance,
                np.maximum(1 - unit_vectors @ unit_vectors[seed_indices[-1]], 0),
            )
        centres = unit_vectors[seed_indices]
        for _ in range(_INIT_MAX_ITERATIONS):
            cluster_sums = np.zeros_like(centres)
            np.add.at(
                cluster_sums, (unit_vectors @ centres.T).argmax(axis=1), vector_sums
            )
            centres = _normalize_vectors(cluster_sums, centres)
        candidates.append(centres)
    return max(
        candidates, key=lambda centres: (vector_sums @ centres.T).max(axis=1).sum()
    )
