"""Queries for swarms and other spatiotemporal patterns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seismark.operators import (
    aftershocks,
    clusters,
    duplicates,
    networks,
    sequences,
    swarm_history,
    swarms,
)
from seismark.operators.dashboard import apply_headings
from seismark.plans import CAPTURE_CLOCK, new_store
from seismark.settings import SwarmRule
from seismark.sources.captures import read_capture


def swarm_detection(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    rule: SwarmRule = SwarmRule(),
) -> DataFrame:
    """Find active swarms, largest first (by default, 50 km cells with at least 10 events in the last hour)."""
    return swarms.rank_by_size(
        swarms.detect_swarms(read_capture(spark, data_dir, "quakes"), as_of, rule)
    )


def swarm_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    rule: SwarmRule = SwarmRule(hours=6, min_events=3, radius_km=200),
) -> DataFrame:
    """Publish the labelled swarm report using relaxed thresholds, and return the swarms with map zone radii."""
    swarm_zones = swarms.with_zone_radius(
        swarm_detection(spark, data_dir, as_of, rule), rule
    )
    report = apply_headings(swarm_zones, swarms.REPORT_HEADINGS)
    new_store(spark, "swarm-report").publish_table("swarm_report", report)
    return swarm_zones.selectExpr(
        "lat_cell",
        "lon_cell",
        "latitude AS lat",
        "longitude AS lon",
        "event_count AS events",
        "max_magnitude AS max_m",
        "avg_magnitude AS avg_m",
        "duration_minutes AS duration_min",
        "swarm_radius",
        "position",
    )


def swarm_members(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURE_CLOCK,
    rule: SwarmRule = SwarmRule(),
) -> DataFrame:
    """List the events in each active swarm, in sequence."""
    return swarms.members(read_capture(spark, data_dir, "quakes"), as_of, rule)


def swarm_parameter_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = CAPTURE_CLOCK
) -> DataFrame:
    """Count active swarms for each combination of radius, window and event threshold, for parameter tuning."""
    events = read_capture(spark, data_dir, "quakes")
    return swarms.sweep_parameters(
        events, as_of, range(10, 201, 10), max_hours=24, thresholds=range(3, 31)
    )


def swarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List historical swarms, merging a cell's consecutive swarm hours into one episode."""
    return swarm_history.episodes(read_capture(spark, data_dir, "quakes"))


def swarm_sequence_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify historical episodes as true swarms or foreshock/aftershock sequences of a mainshock."""
    return sequences.sequence_types(read_capture(spark, data_dir, "quakes"))


def swarm_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the migration speed and direction of each historical episode."""
    return sequences.migration(read_capture(spark, data_dir, "quakes"))


def swarm_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events at which a cell's trailing one-hour count reached the swarm threshold."""
    return swarm_history.onsets(read_capture(spark, data_dir, "quakes"))


def swarm_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection delay of each hourly swarm and identify undetected swarms."""
    return swarm_history.detection_delays(read_capture(spark, data_dir, "quakes"))


def cell_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a cell's event rate far exceeded its baseline from the previous week."""
    return swarm_history.detect_rate_anomalies(read_capture(spark, data_dir, "quakes"))


def swarm_cell_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge active cells adjacent in space and time to recover swarms split by grid boundaries."""
    return swarm_history.merged_swarms(read_capture(spark, data_dir, "quakes"))


def swarm_distance_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swarms without a grid, as connected components of events linked within 50 km and one hour."""
    return clusters.distance_clusters(read_capture(spark, data_dir, "quakes"))


def aftershock_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event to its mainshock through earlier, stronger events in the same cell."""
    return aftershocks.aftershock_chains(read_capture(spark, data_dir, "quakes"))


def duplicate_event_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate events stored under IDs from different networks."""
    return duplicates.duplicate_candidates(read_capture(spark, data_dir, "quakes"))


def network_magnitude_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude bias between pairs of networks reporting the same earthquakes."""
    return networks.compute_magnitude_bias(duplicate_event_candidates(spark, data_dir))


def merged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event catalogue, deduplicated across networks."""
    events = read_capture(spark, data_dir, "quakes")
    deduplicated = networks.merged_catalogue(
        events, duplicates.duplicate_candidates(events)
    )
    return new_store(spark, "shocks").publish_table("shocks", deduplicated)
