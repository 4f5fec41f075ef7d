"""Build the tables that back the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions import magnitudes
from seismark.functions.numbers import format_count, format_fixed, to_ten_thousandths
from seismark.functions.times import hours_before, format_timestamp
from seismark.operators.figures import figures
from seismark.operators.ordering import number_rows
from seismark.settings import DashboardSettings

LISTED_FIELDS = (
    "magnitude",
    "place",
    "event_time",
    "latitude",
    "longitude",
    "depth_km",
    "tsunami",
    "title",
)

# Column name to display heading for the recent-events table.
RECENT_HEADINGS = {
    "time_utc": "Time (UTC)",
    "magnitude": "Magnitude",
    "depth_km": "Depth (km)",
    "location": "Location",
    "tsunami": "Tsunami",
}
SORTABLE_FIELDS = ("event_time", "magnitude", "depth_km", "place", "tsunami")
_SORT_DIRECTIONS = ("asc", "desc")

# Histogram bin widths in hundredths of a magnitude: 1, 2, 5, 10, 20, 50 and so on.
_BIN_WIDTHS = tuple(step * 10**power for power in range(18) for step in (1, 2, 5))


def trailing(events: DataFrame, as_of: datetime, hours: float) -> DataFrame:
    """Filter to events at most ``hours`` before ``as_of``. Events after ``as_of`` are also kept."""
    return events.filter(F.col("event_time") >= hours_before(as_of, hours))


def _newest_first() -> list[Column]:
    return [F.desc("event_time"), F.asc("event_id")]


def list_events(events: DataFrame) -> DataFrame:
    """Return each event's ``LISTED_FIELDS`` and its ``position``, numbered newest first."""
    numbered = number_rows(events.select("event_id", *LISTED_FIELDS), _newest_first())
    return numbered.select("event_id", "position", *LISTED_FIELDS)


def compute_window_kpis(
    events: DataFrame, swarms: DataFrame, as_of: datetime, window_hours: Sequence[int]
) -> DataFrame:
    """Compute KPIs and display labels in a single pass, one row per trailing window, including empty ones."""
    event_time = F.col("event_time")
    flagged = trailing(events, as_of, max(window_hours)).withColumns(
        {
            f"within_{hours}": event_time >= hours_before(as_of, hours)
            for hours in window_hours
        }
    )
    kpi_structs = (
        F.struct(F.lit(hours).alias("window_hours"), *figures(f"within_{hours}"))
        for hours in window_hours
    )
    return (
        flagged.agg(F.array(*kpi_structs).alias("windows"))
        .select(F.inline("windows"))
        .withColumns(
            {
                "active_swarms": swarms.agg(F.count("*")).scalar(),
                "total_label": format_count("total_events"),
                "strongest_label": format_fixed("strongest", 1, prefix="M "),
                "avg_magnitude_label": format_fixed("avg_magnitude", 2, prefix="M "),
                "avg_depth_label": format_fixed("avg_depth_km", 1, suffix=" km"),
            }
        )
    )


def magnitude_histogram(
    events: DataFrame, max_bins: int = DashboardSettings.max_bins
) -> DataFrame:
    """Count events per non-empty bin, using the smallest round width that needs at most ``max_bins`` bins.

    Events are aggregated once into bins of 0.01, then rolled up to the chosen width. Binning uses
    integer arithmetic because 4.6 / 0.2 is slightly less than 23 in floating point.
    """
    base_bins = events.groupBy(
        F.floor(to_ten_thousandths("magnitude") / 100).alias("hundredths")
    ).count()
    # Referencing the count keeps this aggregation identical in both plan branches, so they share one scan.
    bounds = base_bins.filter("count > 0").agg(
        F.min("hundredths").alias("low"), F.max("hundredths").alias("high")
    )

    def fits_max_bins(width: Column) -> Column:
        return F.floor(F.col("high") / width) - F.floor(F.col("low") / width) < max_bins

    bin_width = bounds.select(
        F.get(F.filter(F.expr(f"array{_BIN_WIDTHS}"), fits_max_bins), 0)
    )
    return (
        base_bins.withColumn("width", bin_width.scalar())
        .groupBy("width", F.expr("floor(hundredths / width) AS bin_index"))
        .agg(F.expr("sum(count) AS event_count"))
        .selectExpr(
            "bin_index",
            "bin_index * width / 100 AS bin_start",
            "(bin_index + 1) * width / 100 AS bin_end",
            "event_count",
        )
    )


def latest_events(
    events: DataFrame, limit: int = DashboardSettings.recent_rows
) -> DataFrame:
    """Return the latest ``limit`` events with their ``position``. Each task emits only its local top N."""
    fields = ("event_id", *SORTABLE_FIELDS)
    sorted_events_sql = f"sort_array(collect_list(struct(-unix_micros(event_time), {', '.join(fields)})))"
    return (
        events.orderBy(_newest_first())
        .limit(limit)
        .selectExpr(f"{sorted_events_sql} AS latest")
        .selectExpr("posexplode(latest) AS (index, event)")
        .selectExpr(*(f"event.{name}" for name in fields), "index + 1 AS position")
    )


def build_recent_table(recent_events: DataFrame) -> DataFrame:
    """Format the latest events for the dashboard's recent-events table."""
    return recent_events.select(
        "event_id",
        "position",
        format_timestamp("event_time").alias("time_utc"),
        "magnitude",
        "depth_km",
        F.col("place").alias("location"),
        "tsunami",
        format_fixed("magnitude", 1).alias("magnitude_label"),
        format_fixed("depth_km", 1).alias("depth_label"),
    )


def compute_sort_positions(
    recent_events: DataFrame, fields: Sequence[str] = SORTABLE_FIELDS
) -> DataFrame:
    """Compute each recent event's row number for every sort field, ascending and descending."""

    def build_sort_key(field: str, direction: str) -> Column:
        value = F.expr(
            f"if(sort_column = '{field}' AND direction = '{direction}', {field}, NULL)"
        )
        return (
            F.asc_nulls_last(value) if direction == "asc" else F.desc_nulls_last(value)
        )

    sort_keys = (
        build_sort_key(field, direction)
        for field in fields
        for direction in _SORT_DIRECTIONS
    )
    window = Window.partitionBy("sort_column", "direction").orderBy(
        *sort_keys, "recent_position"
    )
    return (
        recent_events.withColumnRenamed("position", "recent_position")
        .withColumn("sort_column", F.explode(F.lit(list(fields))))
        .withColumn("direction", F.explode(F.lit(list(_SORT_DIRECTIONS))))
        .select(
            "sort_column",
            "direction",
            F.row_number().over(window).alias("position"),
            "event_id",
            "recent_position",
        )
    )


def build_map_markers(events: DataFrame) -> DataFrame:
    """Build the colour, size, position and tooltip of each event's map marker."""
    styled = events.withColumns(
        {
            "color": magnitudes.band_color("magnitude"),
            "radius": magnitudes.marker_radius("magnitude"),
            "event_time_str": format_timestamp("event_time"),
        }
    )
    # Cast to 32-bit float so measurements print as reported: 4.6, not 4.599999904632568.
    description_sql = """concat_ws(' | ', title, 'Magnitude ' || CAST(magnitude AS float),
        'Depth ' || CAST(depth_km AS float) || ' km', event_time_str || ' UTC')"""
    return styled.select(
        "event_id",
        magnitudes.band_name("magnitude").alias("band"),
        "color",
        "radius",
        (F.col("radius") * magnitudes.GLOW_SCALE).alias("glow_radius"),
        magnitudes.glow_color("color").alias("glow_color"),
        F.expr("array(longitude, latitude) AS position"),
        "event_time_str",
        F.expr(description_sql).alias("description"),
    )


def apply_headings(df: DataFrame, headings: dict[str, str]) -> DataFrame:
    """Sort by ``position``, select the display columns and rename them to their headings."""
    return df.orderBy("position").select(*headings).withColumnsRenamed(headings)
