"""Reports over the whole event table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from seismark.operators import regions
from seismark.plans import CAPTURE_CLOCK, new_store
from seismark.sources.captures import read_capture


def missing_region_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the region of each event without a place from the nearest event that has one."""
    return regions.fill_missing_regions(read_capture(spark, data_dir, "quakes"))
