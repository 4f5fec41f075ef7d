"""Mergeable aggregates over activity intervals, and gap-based sessionization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName
from seismark.functions.grid import CELL_COLUMNS
from seismark.functions.times import epoch_hour

ACTIVITY_SCHEMA = "first_time timestamp, last_time timestamp, event_count bigint, max_magnitude double, magnitude_sum double"
AVG_MAGNITUDE_EXPR = "magnitude_sum / event_count AS avg_magnitude"


def to_activity(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each event to a single-event activity interval."""
    return events.selectExpr(
        *keys,
        "event_time AS first_time",
        "event_time AS last_time",
        "1L AS event_count",
        "magnitude AS max_magnitude",
        "magnitude AS magnitude_sum",
    )


def merge_activity(
    intervals: DataFrame, keys: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Merge activity intervals into one row per group."""
    return intervals.groupBy(*keys).agg(
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        F.expr("sum(event_count) AS event_count"),
        F.expr("max(max_magnitude) AS max_magnitude"),
        F.expr("sum(magnitude_sum) AS magnitude_sum"),
        *extra_aggs,
    )


def aggregate_hourly_activity(events_with_cells: DataFrame) -> DataFrame:
    """Aggregate events per cell and hour. A session gap of an hour or more never splits such a bucket."""
    return merge_activity(
        to_activity(events_with_cells, CELL_COLUMNS),
        [*CELL_COLUMNS, epoch_hour("first_time").alias("hour")],
    ).drop("hour")


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each group's intervals into sessions, starting a new one after a gap longer than ``gap_seconds``."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    active_until = F.max(F.unix_micros("last_time")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = intervals.withColumn(
        "starts", F.unix_micros("first_time") - active_until > gap_seconds * 1_000_000
    )
    with_session_ids = with_start_flags.withColumn(
        "session", F.count_if("starts").over(window)
    )
    return merge_activity(with_session_ids, [*keys, "session"]).drop("session")
