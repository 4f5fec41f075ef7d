"""Numeric rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName, as_column

# Floating-point error can leave a decimal tie just below .5: 2.925 / 0.45 gives
# 6.499999999999999. Scaling up by one part in 10^15 makes such values round correctly.
_ROUNDING_TOLERANCE = 1 + 1e-15


def round_to_integer(value: Column) -> Column:
    """Round to a bigint, with decimal ties rounded away from zero."""
    return (value * _ROUNDING_TOLERANCE + F.signum(value) * 0.5).try_cast("bigint")


def round_to_one_decimal(value: Column) -> Column:
    """Round to one decimal place, with decimal ties rounded away from zero."""
    return round_to_integer(value * 10) / 10


def to_ten_thousandths(value: ColumnOrName) -> Column:
    """Convert to a fixed-point integer in units of 0.0001, discarding float32 precision noise."""
    return round_to_integer(as_column(value) * 10_000)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def clip(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    """Clamp a value to [``low``, ``high``]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def format_fixed(
    value: ColumnOrName, decimals: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format with a fixed number of decimal places, rounding the exact binary value half to even."""
    formatted = F.call_function(
        "format_number", as_column(value), F.lit("0." + "0" * decimals)
    )
    return F.concat(F.lit(prefix), formatted, F.lit(suffix))


def format_count(value: ColumnOrName) -> Column:
    """Format a count with thousands separators."""
    return F.format_number(value, 0)
