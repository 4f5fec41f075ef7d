"""Downsample events for map rendering with adaptive tiles and weighted samples."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS, with_cells
from seismark.functions.magnitudes import STRONG_MAGNITUDE


def build_adaptive_tiles(
    events: DataFrame, capacity: int = 200, max_level: int = 16
) -> DataFrame:
    """Return the non-empty leaf tiles of a quadtree that splits tiles with more than ``capacity`` events.

    Counts never increase with depth, so a tile is in the tree exactly when its parent exceeds capacity.
    This avoids a level-by-level traversal: all levels are aggregated at once from the finest tiles.
    """
    tiles_per_side = 2**max_level

    def to_tile_index(col_name: str, max_degrees: int) -> Column:
        return F.least(
            F.floor(F.col(col_name) * tiles_per_side / (2 * max_degrees))
            + tiles_per_side // 2,
            F.lit(tiles_per_side - 1),
        ).cast("int")

    base_tiles = (
        events.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .groupBy(
            to_tile_index("longitude", 180).alias("x"),
            to_tile_index("latitude", 90).alias("y"),
        )
        .agg(F.count("*").alias("events"), F.max("magnitude").alias("magnitude"))
    )
    tiles = (
        base_tiles.withColumn(
            "levels_up", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
        )
        .withColumns(
            {
                "x": F.expr("shiftright(x, levels_up)"),
                "y": F.expr("shiftright(y, levels_up)"),
            }
        )
        .withColumn("level", max_level - F.col("levels_up"))
    )

    def aggregate_child(east: int, north: int) -> Column:
        is_child = (F.col("x") % 2 == east) & (F.col("y") % 2 == north)
        return F.struct(
            F.lit(east).alias("east"),
            F.lit(north).alias("north"),
            F.sum(F.when(is_child, F.col("events"))).alias("event_count"),
            F.max(F.when(is_child, F.col("magnitude"))).alias("max_magnitude"),
        )

    # Group by parent and aggregate each child conditionally to get parent and child counts in one shuffle.
    children = F.array(
        *(aggregate_child(east, north) for east, north in product((0, 1), repeat=2))
    )
    level = F.col("level")
    event_count = F.col("event_count")
    return (
        tiles.groupBy(
            "level",
            F.shiftright("x", 1).alias("parent_x"),
            F.shiftright("y", 1).alias("parent_y"),
        )
        .agg(F.sum("events").alias("parent_events"), children.alias("children"))
        .filter((level == 0) | (F.col("parent_events") > capacity))
        .select("level", "parent_x", "parent_y", F.inline("children"))
        .filter(
            event_count.isNotNull() & ((event_count <= capacity) | (level == max_level))
        )
        .selectExpr(
            "level",
            "2 * parent_x + east AS tile_x",
            "2 * parent_y + north AS tile_y",
            "event_count",
            "max_magnitude",
        )
    )


def sample_markers(
    events: DataFrame, max_per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Keep all strong events and sample up to ``max_per_cell`` others per cell, with a sampling ``weight``.

    The events with the lowest id hashes are selected, so the sample is uniform and deterministic
    regardless of row order or task retries.
    """
    cell_events = with_cells(events).select("event_id", *CELL_COLUMNS, "magnitude")
    weaker_events = cell_events.filter(F.col("magnitude") < STRONG_MAGNITUDE)
    sample_window = Window.partitionBy(*CELL_COLUMNS).orderBy(
        F.xxhash64(F.lit(seed), "event_id"), "event_id"
    )
    sampled = (
        weaker_events.withColumn("lot", F.row_number().over(sample_window))
        .filter(F.col("lot") <= max_per_cell)
        .join(weaker_events.groupBy(*CELL_COLUMNS).count(), list(CELL_COLUMNS))
        .selectExpr(
            *cell_events.columns, f"count / least(count, {max_per_cell:d}) AS weight"
        )
    )
    return (
        cell_events.filter(F.col("magnitude") >= STRONG_MAGNITUDE)
        .withColumn("weight", F.lit(1.0))
        .union(sampled)
    )
