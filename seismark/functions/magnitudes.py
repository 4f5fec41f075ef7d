"""Colour bands, marker sizes and seismic moment by magnitude."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName, as_column


class MagnitudeBand(NamedTuple):
    name: str
    lowest: float | None
    rgba: tuple[int, int, int, int]


# Bands in ascending order: name, minimum magnitude (inclusive) and marker colour.
BANDS = (
    MagnitudeBand("green", None, (50, 205, 110, 195)),
    MagnitudeBand("yellow", 4.0, (250, 205, 0, 210)),
    MagnitudeBand("orange", 5.0, (255, 115, 0, 225)),
    MagnitudeBand("red", 6.0, (215, 20, 20, 235)),
    MagnitudeBand("purple", 7.0, (190, 0, 245, 240)),
)
UNKNOWN_BAND = MagnitudeBand("unknown", None, (100, 120, 145, 140))

# Marker sizes in metres, and settings for the glow drawn behind each marker.
MIN_MARKER_RADIUS = 35_000.0
RADIUS_PER_SQUARED_MAGNITUDE = 7_000.0
GLOW_SCALE = 2.4
GLOW_ALPHA = 28

# Minimum magnitudes (inclusive) for an event to appear in the feed and to be classified as strong.
FEED_MIN_MAGNITUDE = 2.5
STRONG_MAGNITUDE = 5.0

# Alert levels defined by the feed, in ascending order of severity.
ALERT_LEVELS = ("green", "yellow", "orange", "red")

# Moment magnitude scale: log10 of the moment in newton-metres is 1.5 M + 9.1.
_MOMENT_SLOPE = 1.5
_MOMENT_INTERCEPT = 9.1


def _map_by_band(
    magnitude: ColumnOrName, get_value: Callable[[MagnitudeBand], object]
) -> Column:
    magnitude = as_column(magnitude)
    # Spark treats NaN as greater than any number, so check for it first.
    case_expr = F.when(
        magnitude.isNull() | F.isnan(magnitude), F.lit(get_value(UNKNOWN_BAND))
    )
    for band in reversed(BANDS[1:]):
        case_expr = case_expr.when(magnitude >= band.lowest, F.lit(get_value(band)))
    return case_expr.otherwise(F.lit(get_value(BANDS[0])))


def band_name(magnitude: ColumnOrName) -> Column:
    """Return the name of the magnitude's colour band."""
    return _map_by_band(magnitude, lambda band: band.name)


def band_color(magnitude: ColumnOrName) -> Column:
    """Return the RGBA colour of the magnitude's band."""
    return _map_by_band(magnitude, lambda band: list(band.rgba))


def glow_color(color: ColumnOrName) -> Column:
    """Return ``color`` with its alpha channel set to ``GLOW_ALPHA``."""
    return F.array_append(F.slice(color, 1, 3), GLOW_ALPHA)


def marker_radius(magnitude: ColumnOrName) -> Column:
    """Return the marker radius in metres, using the minimum radius for a null or NaN magnitude."""
    filled_magnitude = F.nanvl(magnitude, F.lit(0.0))
    return F.greatest(
        filled_magnitude * filled_magnitude * RADIUS_PER_SQUARED_MAGNITUDE,
        F.lit(MIN_MARKER_RADIUS),
    )


def seismic_moment(magnitude: ColumnOrName) -> Column:
    """Convert a magnitude to seismic moment in newton-metres. Unlike magnitudes, moments are additive."""
    return F.pow(10.0, as_column(magnitude) * _MOMENT_SLOPE + _MOMENT_INTERCEPT)


def moment_magnitude(moment: ColumnOrName) -> Column:
    """Convert a seismic moment to the equivalent single-event magnitude."""
    return (F.log10(moment) - _MOMENT_INTERCEPT) / _MOMENT_SLOPE
