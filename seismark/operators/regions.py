"""Impute missing event regions from the nearest event that has one."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions.globe import EARTH_RADIUS_KM, to_cartesian, has_valid_latitude
from seismark.operators import boxes
from seismark.operators.boxes import SPATIAL_AXES
from seismark.operators.keys import first_per_key, join_lookup
from seismark.session import materialize

REGION_EXPR = "nullif(lower(trim(substring_index(place, ',', -1))), '')"

# The search starts from a global grid of 500 km cubes, about 3,000 of which intersect the Earth's surface.
_CUBE_KEY_EXPR = "concat_ws('.', floor(x / 500), floor(y / 500), floor(z / 500))"

# Subdivisions of a box along each axis. About 50 of the child boxes intersect the Earth's surface.
_SPLITS_PER_AXIS = 6


def fill_missing_regions(events: DataFrame) -> DataFrame:
    """Return the nearest donor's ``donor_id``, ``distance_m`` and ``region`` for each event without a region.

    Donors are events with valid coordinates and a region of their own. Great-circle distances are rounded
    to whole metres before comparison, and ties are broken by the lowest id. All three columns are null
    if the event has invalid coordinates or there are no donors.
    """
    coordinates = {
        axis: F.when(has_valid_latitude(), value)
        for axis, value in to_cartesian(EARTH_RADIUS_KM).items()
    }
    with_region = events.selectExpr(
        "event_id",
        f"{REGION_EXPR} AS region",
        "latitude",
        "pmod(longitude, 360) AS longitude",
    )
    with_coordinates = with_region.withColumns(coordinates).select(
        "event_id", "region", *SPATIAL_AXES
    )
    missing_region = materialize(
        with_coordinates.filter("region IS NULL").drop("region")
    )
    donors = first_per_key(
        with_coordinates.filter("region IS NOT NULL AND x IS NOT NULL"),
        SPATIAL_AXES,
        ["event_id"],
    )
    nearest_donors = _find_nearest_donors(
        missing_region.filter("x IS NOT NULL").select(*SPATIAL_AXES).distinct(), donors
    )
    return join_lookup(missing_region, nearest_donors, SPATIAL_AXES, "left").select(
        "event_id", "donor_id", "distance_m", "region"
    )


def _find_nearest_donors(query_points: DataFrame, donors: DataFrame) -> DataFrame:
    """Find each query point's nearest donor by branch and bound, so its cost grows only with tree depth.

    Each point starts with the candidate cubes for its own cube. The lowest-id donor in each box gives an
    upper bound on the nearest distance, and boxes beyond that bound are pruned. A box whose donors all
    round to the same distance resolves to its lowest-id donor. The remaining boxes are split, and only
    their donors enter the next iteration.
    """
    donor_points = materialize(
        donors.selectExpr("*", "0L AS t", f"{_CUBE_KEY_EXPR} AS box", "box AS parent")
    )
    query_points = query_points.selectExpr(
        "*", f"{_CUBE_KEY_EXPR} AS cube", "CAST(NULL AS bigint) AS reach"
    )
    pending = join_lookup(
        query_points,
        _find_candidate_cubes(query_points.select("cube"), donor_points.select("box")),
        ["cube"],
    )
    resolved = []
    first_donor_sql = "min(struct(event_id AS donor_id, region, x AS donor_x, y AS donor_y, z AS donor_z)) AS first"
    distance_exprs = (
        _arc_metres_sql(
            lambda axis: f"greatest({axis}_low - {axis}, {axis} - {axis}_high, 0)",
            "near",
        ),
        _arc_metres_sql(
            lambda axis: f"greatest({axis} - {axis}_low, {axis}_high - {axis})", "far"
        ),
        _arc_metres_sql(lambda axis: f"({axis} - donor_{axis})", "distance_m"),
    )
    while True:
        bounding_boxes = donor_points.groupBy("parent", "box").agg(
            boxes.bounds(), F.expr(first_donor_sql)
        )
        point_box_pairs = join_lookup(
            pending.selectExpr(*SPATIAL_AXES, "reach", "box AS parent"),
            bounding_boxes.select("parent", "box", "bounds.*", "first.*"),
            ["parent"],
        ).selectExpr(
            *SPATIAL_AXES, "reach", "box", "donor_id", "region", *distance_exprs
        )
        upper_bound = F.least(
            "reach", F.min("distance_m").over(Window.partitionBy(*SPATIAL_AXES))
        )
        prefiltered = point_box_pairs.filter("reach IS NULL OR near <= reach")
        candidates = materialize(
            prefiltered.withColumn("reach", upper_bound).filter("near <= reach")
        )
        resolved.append(
            candidates.filter("near = far").select(
                *SPATIAL_AXES, "donor_id", "distance_m", "region"
            )
        )
        pending = candidates.filter("near < far")
        if pending.isEmpty():
            return first_per_key(
                reduce(DataFrame.union, resolved),
                SPATIAL_AXES,
                ["distance_m", "donor_id"],
            )
        boxes_to_split = bounding_boxes.join(
            pending.select("box").distinct(), "box", "left_semi"
        )
        donor_points = boxes.split(
            donor_points,
            boxes_to_split,
            dict.fromkeys(SPATIAL_AXES, str(_SPLITS_PER_AXIS)),
        )


def _find_candidate_cubes(query_cubes: DataFrame, donor_cubes: DataFrame) -> DataFrame:
    """Pair each query ``cube`` with every donor ``box`` whose minimum distance is within the smallest maximum distance."""
    query_keys, donor_keys = (
        df.distinct().toArrow()[0].to_pylist() for df in (query_cubes, donor_cubes)
    )
    donor_corners = np.array([key.split(".") for key in donor_keys], int).reshape(-1, 3)
    candidates = []
    for query_key in query_keys:
        offsets = np.abs(donor_corners - np.array(query_key.split("."), int))
        min_dist_sq, max_dist_sq = (np.maximum(offsets - 1, 0) ** 2).sum(axis=1), (
            (offsets + 1.0) ** 2
        ).sum(axis=1)
        candidates.append(
            [
                donor_keys[index]
                for index in np.flatnonzero(
                    min_dist_sq <= max_dist_sq.min(initial=np.inf)
                )
            ]
        )
    table = pa.table(
        {
            "cube": pa.array(query_keys, pa.string()),
            "boxes": pa.array(candidates, pa.list_(pa.string())),
        }
    )
    return query_cubes.sparkSession.createDataFrame(table).selectExpr(
        "cube", "explode(boxes) AS box"
    )


def _arc_metres_sql(axis_delta: Callable[[str], str], alias: str) -> str:
    """Build SQL for a chord's arc length in whole metres. It is non-decreasing in each absolute ``axis_delta``."""
    chord = f"sqrt({' + '.join(f'{axis_delta(axis)} * {axis_delta(axis)}' for axis in SPATIAL_AXES)})"
    return f"floor({2000 * EARTH_RADIUS_KM}D * asin(least({chord} / {2 * EARTH_RADIUS_KM}D, 1D)) + 0.5D) AS {alias}"
