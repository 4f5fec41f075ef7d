"""Gutenberg-Richter law: log10(N) = a - b * M, where N is the number of events of magnitude M or greater."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions.globe import area_box
from seismark.functions.magnitudes import FEED_MIN_MAGNITUDE, STRONG_MAGNITUDE
from seismark.functions.numbers import to_ten_thousandths

# Binning correction: magnitudes are reported in steps of 0.01, so the lowest bin starts half a
# step below its reported value.
_HALF_BIN_WIDTH = 0.005

_GUTENBERG_RICHTER_EXPRS = (
    f"log10(e()) / (avg_magnitude - (lowest - {_HALF_BIN_WIDTH}D)) AS b_value",
    "b_value / sqrt(event_count) AS b_error",
)


def fit_by_area(
    events: DataFrame, area_degrees: int = 10, min_events: int = 30
) -> DataFrame:
    """Fit the law per area by maximum likelihood (Aki, 1965), using the feed's minimum magnitude as the cutoff."""
    return (
        events.filter(F.col("magnitude") >= FEED_MIN_MAGNITUDE)
        .groupBy(area_box(area_degrees))
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("avg(magnitude) AS avg_magnitude"),
            F.expr(f"count_if(magnitude >= {STRONG_MAGNITUDE}) AS observed_strong"),
            F.lit(FEED_MIN_MAGNITUDE).alias("lowest"),
        )
        .filter(F.col("event_count") >= min_events)
        .selectExpr(
            "lat_box",
            "lon_box",
            "event_count",
            "avg_magnitude",
            *_GUTENBERG_RICHTER_EXPRS,
            "log10(event_count) + lowest * b_value AS a_value",
            f"pow(10, a_value - {STRONG_MAGNITUDE} * b_value) AS expected_strong",
            "observed_strong",
        )
    )


def estimate_completeness_by_area(
    events: DataFrame, area_degrees: int = 10, min_events: int = 30
) -> DataFrame:
    """Estimate each area's magnitude of completeness and fit the b-value to the events at or above it.

    Where station coverage is sparse, small events go unreported and a fit from the feed's minimum badly
    underestimates b. Counts should keep rising as magnitude decreases, so the modal 0.1-wide bin marks
    the completeness threshold (maximum curvature; Wiemer and Wyss, 2000).
    """
    area_window = Window.partitionBy("lat_box", "lon_box")
    return (
        events.withColumn("units", to_ten_thousandths("magnitude"))
        .groupBy(*area_box(area_degrees), F.expr("floor(units / 1000) AS bin"))
        .agg(
            F.expr("count(*) AS events"), F.expr("sum(units / 10000) AS magnitude_sum")
        )
        .withColumn(
            "fullest", F.expr("min_by(bin, struct(-events, bin))").over(area_window)
        )
        .filter("bin >= fullest")
        .groupBy("lat_box", "lon_box", F.expr("fullest / 10 AS lowest"))
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("sum(magnitude_sum) / sum(events) AS avg_magnitude"),
        )
        .filter(F.col("event_count") >= min_events)
        .selectExpr(
            "lat_box",
            "lon_box",
            "lowest AS complete_from",
            "event_count",
            "avg_magnitude",
            *_GUTENBERG_RICHTER_EXPRS,
        )
    )
