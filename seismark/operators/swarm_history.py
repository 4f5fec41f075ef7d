"""Swarm detection over the full history rather than at a single point in time.

Windows here run over hourly or daily counts, so the size of a cell's partition depends on the length
of the history, not on the number of events in the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS, grid_millidegrees, with_cells
from seismark.functions.times import HOUR_MICROS, epoch_hour, hour_start, utc_date
from seismark.operators.components import connected_components
from seismark.operators.ordering import number_rows
from seismark.settings import SwarmRule

ROWS_PER_BLOCK = 100_000


def with_cell_and_hour(
    events: DataFrame, radius_km: int = SwarmRule.radius_km
) -> DataFrame:
    """Add each event's grid cell and its UTC ``hour``, as hours since the epoch."""
    return with_cells(events, radius_km).withColumn("hour", epoch_hour("event_time"))


def _find_busy_hours(binned_events: DataFrame, min_events: int) -> DataFrame:
    return (
        binned_events.groupBy(*CELL_COLUMNS, "hour")
        .agg(F.expr("count(*) AS events"), F.expr("max(magnitude) AS max_magnitude"))
        .filter(F.col("events") >= min_events)
    )


def find_episode_hours(binned_events: DataFrame, min_events: int) -> DataFrame:
    """Return the cell-hours with at least ``min_events`` events, and the ``first_hour`` of their consecutive run."""
    cell_window = Window.partitionBy(*CELL_COLUMNS).orderBy("hour")
    hour = F.col("hour")
    is_run_start = ~F.lag(hour).over(cell_window).eqNullSafe(hour - 1)
    return (
        _find_busy_hours(binned_events, min_events)
        .withColumn("first_hour", F.when(is_run_start, hour))
        .withColumn("first_hour", F.max("first_hour").over(cell_window))
    )


def episodes(events: DataFrame, rule: SwarmRule = SwarmRule()) -> DataFrame:
    """Return one row per run of consecutive hours in which a cell had at least ``rule.min_events`` events per hour."""
    return (
        find_episode_hours(with_cell_and_hour(events, rule.radius_km), rule.min_events)
        .groupBy(*CELL_COLUMNS, hour_start("first_hour").alias("start_hour"))
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(events) AS event_count"),
            F.expr("max(max_magnitude) AS max_magnitude"),
            hour_start(F.expr("min_by(hour, struct(-events, hour))")).alias(
                "peak_hour"
            ),
            F.expr("max(events) AS peak_events"),
        )
    )


def onsets(
    events: DataFrame,
    rule: SwarmRule = SwarmRule(),
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return the events at which a cell's trailing window count rose to at least ``rule.min_events``.

    The last ``min_events`` distinct timestamps determine whether a window has reached the threshold,
    and at an onset the window contains no others. The timestamps can therefore be split into
    equal-sized blocks, each overlapping the previous block by only that many rows.
    """
    threshold = rule.min_events
    timestamp_counts = (
        with_cells(events, rule.radius_km)
        .groupBy(*CELL_COLUMNS, "event_time")
        .agg(
            F.expr("min(event_id) AS event_id"),
            F.expr("count(*) AS events"),
            F.expr("max(magnitude) AS magnitude"),
        )
    )
    blocks = number_rows(timestamp_counts, [*CELL_COLUMNS, "event_time"]).selectExpr(
        "*",
        "unix_micros(event_time) AS micros",
        f"explode(sequence(position DIV {rows_per_block}, (position + {threshold}) DIV {rows_per_block}))"
        " AS block",
    )
    block_window = Window.partitionBy("block", *CELL_COLUMNS).orderBy("micros")
    cumulative_window = block_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_window = block_window.rangeBetween(
        Window.unboundedPreceding, -rule.hours * HOUR_MICROS - 1
    )
    # Subtract two running sums: unlike a sliding sum, their cost per row does not grow with event density.
    trailing_count = F.sum("events").over(cumulative_window) - F.zeroifnull(
        F.sum("events").over(expired_window)
    )
    recent_rows = F.collect_list(F.struct("micros", "magnitude")).over(
        block_window.rowsBetween(1 - threshold, 0)
    )
    return (
        blocks.withColumns(
            {"trailing_count": trailing_count, "last_instants": recent_rows}
        )
        .withColumn("count_before", F.lag("trailing_count", 1, 0).over(block_window))
        .filter(f"block = position DIV {rows_per_block}")
        .filter(f"trailing_count >= {threshold} AND count_before < {threshold}")
        .selectExpr(
            "event_id",
            *CELL_COLUMNS,
            "event_time",
            "trailing_count",
            "array_max(filter(last_instants, "
            f"i -> i.micros >= micros - {rule.hours * HOUR_MICROS}).magnitude) AS trailing_max",
        )
    )


def detection_delays(events: DataFrame, rule: SwarmRule = SwarmRule()) -> DataFrame:
    """Return when each hourly swarm reached the threshold, by event time and by ingestion time."""
    keys = [*CELL_COLUMNS, "hour"]
    arrivals = with_cell_and_hour(events, rule.radius_km).selectExpr(
        *keys, "event_time", "coalesce(ingested_at, event_time) AS arrival"
    )
    swarms = (
        arrivals.groupBy(keys)
        .agg(
            F.expr("count(*) AS event_count"),
            F.count_if(F.col("arrival") <= hour_start(F.col("hour") + 1)).alias(
                "on_time_events"
            ),
        )
        .filter(F.col("event_count") >= rule.min_events)
    )
    # Filtering on this rank lets Spark keep only the top rows of each group in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*keys, "is_arrival").orderBy("moment")
    )
    threshold_times = (
        arrivals.selectExpr(
            *keys, "stack(2, false, event_time, true, arrival) AS (is_arrival, moment)"
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") == rule.min_events)
        .groupBy(keys)
        .agg(
            F.expr("max(moment) FILTER (WHERE NOT is_arrival) AS reached_at"),
            F.expr("max(moment) FILTER (WHERE is_arrival) AS visible_at"),
        )
    )
    return swarms.join(threshold_times, keys).select(
        *CELL_COLUMNS,
        hour_start("hour").alias("hour_start"),
        "event_count",
        "reached_at",
        "visible_at",
        "on_time_events",
        (F.col("on_time_events") < rule.min_events).alias("missed"),
    )


def detect_rate_anomalies(
    events: DataFrame, min_events: int = 10, factor: int = 5, prior_days: int = 7
) -> DataFrame:
    """Find the days when a cell's count reached both ``min_events`` and ``factor`` times its ``prior_days`` mean."""
    baseline_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-prior_days, -1)
    )
    return (
        with_cells(events)
        .groupBy(*CELL_COLUMNS, utc_date("event_time").alias("event_date"))
        .agg(
            F.expr("count(*) AS event_count"), F.expr("max(magnitude) AS max_magnitude")
        )
        .withColumn(
            "prior_events", F.zeroifnull(F.sum("event_count").over(baseline_window))
        )
        .filter(
            f"event_count >= {min_events} AND {prior_days} * event_count >= {factor} * prior_events"
        )
        .selectExpr(
            *CELL_COLUMNS,
            "event_date",
            "event_count",
            "prior_events",
            f"try_divide({prior_days} * event_count, prior_events) AS rate_ratio",
            "max_magnitude",
        )
    )


def merged_swarms(
    events: DataFrame, rule: SwarmRule = SwarmRule(), min_block_events: int = 3
) -> DataFrame:
    """Merge busy cell-hours ("blocks") that are adjacent in space and time into swarms, using connected components.

    The grid wraps at the antimeridian here, so ``lon_cell`` starts at 0 and runs once around the globe.
    """
    num_lon_cells = round(360_000 / grid_millidegrees(rule.radius_km))
    wrapped_events = with_cell_and_hour(events, rule.radius_km).withColumn(
        "lon_cell", F.expr(f"pmod(lon_cell, {num_lon_cells})")
    )
    blocks = number_rows(
        _find_busy_hours(wrapped_events, min_block_events),
        ["hour", *CELL_COLUMNS],
        "node",
    )

    # Half of the 26 neighbours suffice, because each undirected edge is found from its earlier endpoint.
    offsets = [
        (h, y, x)
        for h in (0, 1)
        for y in (-1, 0, 1)
        for x in (-1, 0, 1)
        if (h, y, x) > (0, 0, 0)
    ]
    neighbours = blocks.selectExpr(
        "*",
        f"inline(array({', '.join(f'struct({h} AS h, {y} AS y, {x} AS x)' for h, y, x in offsets)}))",
    ).selectExpr(
        "node AS a",
        "hour + h AS hour",
        "lat_cell + y AS lat_cell",
        f"pmod(lon_cell + x, {num_lon_cells}) AS lon_cell",
    )
    edges = neighbours.join(
        blocks.selectExpr("node AS b", "hour", *CELL_COLUMNS), ["hour", *CELL_COLUMNS]
    )

    return (
        blocks.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("swarm"))
        .agg(
            F.expr("min(struct(hour, lat_cell, lon_cell)) AS origin"),
            F.expr("max(hour) AS last_hour"),
            F.expr("count(*) AS blocks"),
            F.expr("count(DISTINCT lat_cell, lon_cell) AS cells"),
            F.expr("sum(events) AS event_count"),
            F.expr("max(max_magnitude) AS max_magnitude"),
        )
        .filter(F.col("event_count") >= rule.min_events)
        .select(
            hour_start("origin.hour").alias("first_hour"),
            "origin.lat_cell",
            "origin.lon_cell",
            hour_start("last_hour").alias("last_hour"),
            "blocks",
            "cells",
            "event_count",
            "max_magnitude",
        )
    )
