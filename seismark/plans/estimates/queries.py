"""Approximate queries with known error bounds, and map tiling and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.operators import maps, sketches
from seismark.session import new_run_dir
from seismark.sources.captures import read_capture
from seismark.sources.folders import save


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cardinality sketch of each day's ids and estimate daily and weekly distinct event counts."""
    daily_sketches = sketches.build_daily_id_sketches(
        read_capture(spark, data_dir, "quake_messages")
    )
    return sketches.distinct_ids(
        save(daily_sketches, new_run_dir(spark, "id-sketches"))
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of magnitude and depth, per day and overall."""
    return sketches.estimate_daily_quantiles(read_capture(spark, data_dir, "quakes"))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells with a large share of all events (heavy hitters) without counting every cell."""
    return sketches.estimate_busy_cells(read_capture(spark, data_dir, "quakes"))


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored ids and test the staged ids for membership using only the filter."""
    bloom_filter = save(
        sketches.id_filter(read_capture(spark, data_dir, "quakes")),
        new_run_dir(spark, "id-filter"),
    )
    staged = read_capture(spark, data_dir, "staged_quakes").filter(
        "event_id IS NOT NULL"
    )
    return sketches.probe_bloom_filter(
        staged.groupBy("event_id").agg(F.count("*").alias("staged_rows")), bloom_filter
    )


def adaptive_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the globe into tiles of at most 200 events, so that a map loads in evenly sized chunks."""
    return maps.build_adaptive_tiles(read_capture(spark, data_dir, "quakes"))


def map_marker_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample events for rendering, keeping all strong events and a weighted sample of the rest per cell."""
    return maps.sample_markers(read_capture(spark, data_dir, "quakes"))
