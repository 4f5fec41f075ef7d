"""Analyse the revisions that are lost by storing only the first version of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.magnitudes import band_name
from seismark.functions.numbers import to_ten_thousandths
from seismark.operators.feed import SNAPSHOT_ORDER, filter_well_formed
from seismark.operators.keys import first_per_key, last_per_key
from seismark.operators.ordering import OrderedGroups

_TRACKED_FIELDS = ("magnitude", "event_time", "latitude", "longitude", "depth_km")


def build_version_history(features: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per archived event version, with its range of valid snapshots.

    A new version starts when the magnitude, time or position differs from the event's previous record.
    """
    records = filter_well_formed(features, SNAPSHOT_ORDER).selectExpr(
        "event_id", *SNAPSHOT_ORDER, f"struct({', '.join(_TRACKED_FIELDS)}) AS reported"
    )
    deduplicated = first_per_key(
        records, ["event_id", "snapshot_id"], ["feature_index"]
    )
    change_flag_sql = "CAST(NOT reported <=> previous.reported AS int)"
    versioned = (
        OrderedGroups.of(deduplicated, ["event_id"], ["snapshot_id"])
        .accumulate(maxima={"previous": F.struct("snapshot_id", "reported")})
        .accumulate(sums={"versions_before": F.expr(change_flag_sql)})
        .result()
        .selectExpr(
            "*", f"CAST(versions_before + {change_flag_sql} AS int) AS own_version"
        )
    )
    # A version's first record is also emitted for the previous version, to set that version's to_snapshot.
    return (
        versioned.selectExpr(
            "*",
            "explode(sequence(CAST(greatest(versions_before, 1) AS int), own_version)) AS version",
        )
        .groupBy("event_id", "version")
        .agg(
            F.expr("min_by(reported, snapshot_id) AS reported"),
            F.expr("min(snapshot_id) AS from_snapshot"),
            F.expr(
                "max(snapshot_id) FILTER (WHERE own_version > version) AS to_snapshot"
            ),
            F.expr("count_if(own_version = version) AS sightings"),
        )
        .select(
            "event_id",
            "version",
            "reported.*",
            "from_snapshot",
            "to_snapshot",
            "sightings",
        )
    )


def find_lost_events(features: DataFrame, stored: DataFrame) -> DataFrame:
    """Find events whose first record lacks a magnitude or position but that were completed later.

    Publishing only the first record drops these events; ``is_stored`` flags those that were stored anyway.
    """
    completed_later = (
        filter_well_formed(features, SNAPSHOT_ORDER)
        .selectExpr(
            "event_id",
            "struct(snapshot_id, feature_index, magnitude, event_time) AS listing",
            "magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS complete",
        )
        .groupBy("event_id")
        .agg(
            F.expr("min(listing) AS earliest"),
            F.expr("min(listing) FILTER (WHERE complete) AS completed"),
        )
        .filter("earliest < completed")
    )
    return completed_later.join(
        stored.selectExpr("event_id", "true AS found"), "event_id", "left"
    ).selectExpr(
        "event_id",
        "earliest.snapshot_id AS first_snapshot",
        "completed.snapshot_id AS complete_snapshot",
        "completed.magnitude AS magnitude",
        "completed.event_time AS event_time",
        "found IS NOT NULL AS is_stored",
    )


def compute_magnitude_drift(features: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarise the differences between stored and latest magnitudes, grouped by stored and latest band."""
    reports = features.filter("event_id IS NOT NULL AND magnitude IS NOT NULL").select(
        "event_id", *SNAPSHOT_ORDER, to_ten_thousandths("magnitude").alias("latest")
    )
    magnitude_pairs = last_per_key(reports, ["event_id"], SNAPSHOT_ORDER).join(
        stored.select("event_id", to_ten_thousandths("magnitude").alias("stored")),
        "event_id",
    )
    return magnitude_pairs.groupBy(
        band_name(F.expr("stored / 10000")).alias("stored_band"),
        band_name(F.expr("latest / 10000")).alias("latest_band"),
    ).agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(latest > stored) AS raised"),
        F.expr("count_if(latest < stored) AS lowered"),
        F.expr("avg(abs(latest - stored)) / 10000 AS mean_abs_change"),
        F.expr("max(abs(latest - stored)) / 10000 AS max_abs_change"),
    )
