"""Estimate typical event depth by location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.functions.globe import area_id
from seismark.functions.numbers import clip
from seismark.sources.folders import write_parquet

# Grid cell sizes in degrees, from global to finest. Each grid nests within the previous one.
GRID_DEGREES = (360, 18, 6, 2, 1)

_SCALE_KM = 10
_VALID_DEPTH_RANGE_KM = (-10, 1000)

# Weight of the parent cell's estimate, as a pseudo-count of events.
_PARENT_WEIGHT = 0.5
_SCHEMA = (
    "grid int, area int, events bigint, total double, least double, greatest double"
)


def log_depth() -> Column:
    """Return asinh-scaled ``depth_km``, which is linear near the surface and logarithmic at depth."""
    return F.asinh(clip("depth_km", *_VALID_DEPTH_RANGE_KM) / _SCALE_KM)


@dataclass(frozen=True)
class DepthModel:
    """Mean depths on nested grids, with each cell shrunk toward its parent according to its event count.

    Depths are averaged on a log scale, which approximates the median and keeps a few very deep
    events from skewing the estimate for a shallow area.
    """

    squares: DataFrame

    @classmethod
    def fit(cls, events: DataFrame) -> DepthModel:
        finest_grid_stats = (
            events.filter("depth_km IS NOT NULL")
            .groupBy(F.array(*map(area_id, GRID_DEGREES)).alias("areas"))
            .agg(
                F.expr("count(*) AS events"),
                F.sum(log_depth()).alias("total"),
                F.expr("min(depth_km) AS least"),
                F.expr("max(depth_km) AS greatest"),
            )
        )
        return cls(
            finest_grid_stats.selectExpr("*", "posexplode(areas) AS (grid, area)")
            .groupBy("grid", "area")
            .agg(
                F.expr("sum(events) AS events"),
                F.expr("sum(total) AS total"),
                F.expr("min(least) AS least"),
                F.expr("max(greatest) AS greatest"),
            )
        )

    def save(self, path: str) -> None:
        write_parquet(self.squares, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DepthModel:
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``estimated_depth_km``, clipped to the training range, or null if there were no training depths."""
        # Safe to broadcast: all grids combined have fewer than 100,000 cells.
        cell_stats = F.broadcast(
            self.squares.selectExpr("grid", "area", "struct(*) AS square")
        )
        joined = events
        for grid, degrees in enumerate(GRID_DEGREES):
            joined = (
                joined.withColumns({"grid": F.lit(grid), "area": area_id(degrees)})
                .join(cell_stats, ["grid", "area"], "left")
                .withColumnRenamed("square", f"square_{grid}")
            )
        global_cell, *finer_cells = (
            F.col(f"square_{grid}") for grid in range(len(GRID_DEGREES))
        )
        estimate = global_cell["total"] / global_cell["events"]
        for cell in finer_cells:
            weight = F.zeroifnull(cell["events"]) + _PARENT_WEIGHT
            estimate = (
                F.zeroifnull(cell["total"]) + _PARENT_WEIGHT * estimate
            ) / weight
        depth_km = F.least(
            F.greatest(_SCALE_KM * F.sinh(estimate), global_cell["least"]),
            global_cell["greatest"],
        )
        return joined.select(*events.columns, depth_km.alias("estimated_depth_km"))
