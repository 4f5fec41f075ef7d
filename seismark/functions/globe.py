"""Geospatial expressions over ``latitude`` and ``longitude``, assuming a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_CURVE_BITS = 16
# (shift, mask) steps that spread 16 bits over the even bit positions for Morton encoding.
_SPREAD_STEPS = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))


def has_valid_latitude() -> Column:
    """Check that latitude is in [-90, 90]. Longitude needs no check because it wraps: 190 equals -170."""
    return F.col("latitude").between(-90, 90)


def to_cartesian(radius: float = 1.0) -> dict[str, Column]:
    """Return Cartesian ``x``, ``y`` and ``z``, which need no special handling at the poles or the date line."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = F.cos(latitude) * radius
    return {
        "x": axis_distance * F.cos(longitude),
        "y": axis_distance * F.sin(longitude),
        "z": F.sin(latitude) * radius,
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def area_box(degrees: int) -> list[Column]:
    """Bucket the coordinates by ``degrees`` into ``lat_box`` and ``lon_box``, without clamping or wrapping."""
    return [
        F.floor(F.col("latitude") / degrees).alias("lat_box"),
        F.floor(F.col("longitude") / degrees).alias("lon_box"),
    ]


def grid_row(degrees: float) -> Column:
    """Return the global grid row, counted from the south. Out-of-range latitudes clamp to the nearest pole."""
    row = F.floor((F.col("latitude") + 90) / degrees)
    return F.least(F.greatest(row, F.lit(0)), F.lit(math.ceil(180 / degrees) - 1)).cast(
        "int"
    )


def grid_column(degrees: float) -> Column:
    """Return the global grid column, counted eastwards from the date line. Out-of-range longitudes wrap."""
    column = F.floor((F.col("longitude") + 180) / degrees)
    return F.pmod(column, F.lit(math.ceil(360 / degrees))).cast("int")


def area_id(degrees: float) -> Column:
    """Return the global grid cell id. Its cardinality is bounded, which caps the size of tables keyed by it."""
    return grid_row(degrees) * math.ceil(360 / degrees) + grid_column(degrees)


def z_order() -> Column:
    """Return the Z-order (Morton) index of the coordinates, which preserves spatial locality.

    Out-of-range coordinates are clamped to the edge of the map, where they widen the min/max
    statistics of the fewest files.
    """

    def quantize_and_spread(col_name: str, max_degrees: int) -> Column:
        bucket = F.floor(
            (F.col(col_name) + max_degrees) * (2**_CURVE_BITS / (2 * max_degrees))
        )
        bits = F.least(F.greatest(bucket, F.lit(0)), F.lit(2**_CURVE_BITS - 1))
        for shift, mask in _SPREAD_STEPS:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return F.shiftleft(quantize_and_spread("longitude", 180), 1).bitwiseOR(
        quantize_and_spread("latitude", 90)
    )
