"""Spatiotemporal bounding boxes for distance searches that avoid all-pairs joins in dense regions.

A *point* has a time ``t`` in microseconds, a position ``x``, ``y``, ``z`` in kilometres and the
id of the ``box`` it is in. A box summarises its points: most proximity checks are resolved from
its bounds or from its first and last point, and a box is split only when those are inconclusive.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.globe import (
    EARTH_RADIUS_KM,
    to_cartesian,
    chord_km,
    has_valid_latitude,
)
from seismark.functions.times import SECOND_MICROS
from seismark.operators.keys import join_lookup
from seismark.session import materialize

SPATIAL_AXES = ("x", "y", "z")
AXES = ("t", *SPATIAL_AXES)
BLOCK_KEYS = tuple(f"block_{axis}" for axis in AXES)

# A box with at most this many points is split directly into single points.
MAX_LEAF_POINTS = 32

# Pad the search radius by a millimetre so that rounding errors cannot exclude a neighbouring block.
_MARGIN_KM = 1e-6


@dataclass(frozen=True)
class ProximityThreshold:
    """A maximum straight-line distance and time gap, with SQL predicates for point and bounds columns."""

    km: float
    micros: int

    @classmethod
    def of(cls, surface_km: float, seconds: float) -> ProximityThreshold:
        return cls(chord_km(surface_km), round(seconds * SECOND_MICROS))

    def covers(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two points are within the threshold of each other."""
        return self._within(
            {axis: f"abs({left}.{axis} - {right}.{axis})" for axis in AXES}
        )

    def may_cover(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two ``bounds`` could contain points within the threshold of each other."""
        return self._within(
            {
                axis: f"greatest({left}.{axis}_low - {right}.{axis}_high, {right}.{axis}_low - {left}.{axis}_high, 0)"
                for axis in AXES
            }
        )

    def _within(self, gaps: Mapping[str, str]) -> str:
        squared_distance = " + ".join(
            f"{gaps[axis]} * {gaps[axis]}" for axis in SPATIAL_AXES
        )
        return f"({gaps['t']} <= {self.micros} AND {squared_distance} <= {self.km**2}D)"


def to_points(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert events to Cartesian points, dropping those with an invalid latitude."""
    coordinates = (
        column.alias(name) for name, column in to_cartesian(EARTH_RADIUS_KM).items()
    )
    return events.filter(has_valid_latitude()).select(
        "event_id", F.unix_micros("event_time").alias("t"), *coordinates, *extra_columns
    )


def bounds() -> Column:
    """Return the ``bounds`` aggregate: the number of points and the range of each axis."""
    ranges = ", ".join(
        f"min({axis}) AS {axis}_low, max({axis}) AS {axis}_high" for axis in AXES
    )
    return F.expr(f"struct(count(*) AS points, {ranges}) AS bounds")


def point_bounds_sql(point: str) -> str:
    """Return a SQL expression for the ``bounds`` of a single point."""
    ranges = ", ".join(
        f"{point}.{axis} AS {axis}_low, {point}.{axis} AS {axis}_high" for axis in AXES
    )
    return f"struct({ranges})"


def explode_to_nearby_blocks(
    boxes: DataFrame, bounds_column: str, radius_km: float, block_km: float
) -> DataFrame:
    """Replicate each box to every block (``block_x``, ``block_y``, ``block_z``) within ``radius_km`` along each axis."""
    padded_radius_km = radius_km + _MARGIN_KM
    for axis in SPATIAL_AXES:
        first_block = (
            f"floor(({bounds_column}.{axis}_low - {padded_radius_km}D) / {block_km}D)"
        )
        last_block = (
            f"floor(({bounds_column}.{axis}_high + {padded_radius_km}D) / {block_km}D)"
        )
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block_{axis}"
        )
    return boxes


def split(
    points: DataFrame, boxes: DataFrame, splits_per_axis: Mapping[str, str]
) -> DataFrame:
    """Reassign the points of the given ``boxes`` to child boxes, recording the old box as ``parent``.

    ``splits_per_axis`` gives the number of equal-width bins for each axis, as SQL over the box's bounds.
    The bins span the box's own range, so its outermost points always end up in different children.
    """
    bin_indices = ", ".join(
        f"least({num_bins} - 1, floor(coalesce(try_divide({axis} - {axis}_low, {axis}_high - {axis}_low), 0)"
        f" * {num_bins}))"
        for axis, num_bins in splits_per_axis.items()
    )
    child_id = (
        f"if(points <= {MAX_LEAF_POINTS}, event_id, concat_ws('.', {bin_indices}))"
    )
    passthrough_columns = [
        name for name in points.columns if name not in ("box", "parent")
    ]
    return materialize(
        join_lookup(points, boxes.select("box", "bounds.*"), ["box"]).selectExpr(
            *passthrough_columns,
            "box AS parent",
            f"concat(box, '/', {child_id}) AS box",
        )
    )
