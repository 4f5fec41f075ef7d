"""Square grid used for swarm detection.

Each cell is a square in degrees, centred on a multiple of the grid size. Cells are not corrected for
latitude, wrapped at the date line or clamped at the poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from seismark.functions import ColumnOrName, as_column
from seismark.functions.numbers import round_to_integer
from seismark.settings import SwarmRule

KM_PER_DEGREE = 111
CELL_COLUMNS = ("lat_cell", "lon_cell")


def grid_millidegrees(radius_km: int | Column) -> int | Column:
    """Return the grid size in integer millidegrees, e.g. 450 for 50 km."""
    millidegrees = radius_km * 1000 / KM_PER_DEGREE
    return (
        round_to_integer(millidegrees)
        if isinstance(radius_km, Column)
        else round(millidegrees)
    )


def cell_index(degrees: ColumnOrName, radius_km: int | Column) -> Column:
    """Return the index of the cell whose centre is nearest to ``degrees``."""
    return round_to_integer(as_column(degrees) / (grid_millidegrees(radius_km) / 1000))


def cell_centre(index: ColumnOrName, radius_km: int | Column) -> Column:
    """Return the centre of the cell at ``index``, in degrees."""
    return as_column(index).cast("double") * grid_millidegrees(radius_km) / 1000


def with_cells(
    events: DataFrame, radius_km: int | Column = SwarmRule.radius_km
) -> DataFrame:
    """Add each event's ``lat_cell`` and ``lon_cell``."""
    return events.withColumns(
        {
            "lat_cell": cell_index("latitude", radius_km),
            "lon_cell": cell_index("longitude", radius_km),
        }
    )
