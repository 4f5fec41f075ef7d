"""NOT NULL constraints for the event table. Value ranges are not validated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.numbers import finite_or_null
from seismark.schemas import MEASUREMENT_FIELDS

# Required fields in validation order, mapped to the reject reason used when the field is null.
_REASON_BY_FIELD = {
    "event_id": "no_id",
    "magnitude": "no_magnitude",
    "event_time": "no_time",
    "latitude": "no_latitude",
    "longitude": "no_longitude",
}
REQUIRED_FIELDS = tuple(_REASON_BY_FIELD)

# A row with an id and a magnitude describes a real event, so it is quarantined for manual review.
QUARANTINE_REASONS = ("no_time", "no_latitude", "no_longitude")

REJECT_REASON_EXPR = "CASE {} END".format(
    " ".join(
        f"WHEN {field} IS NULL THEN '{reason}'"
        for field, reason in _REASON_BY_FIELD.items()
    )
)


class ConstraintViolation(ValueError):
    """Raised when a strict load receives events with a missing time or position."""


def is_valid() -> Column:
    return F.expr(" AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS))


def action_for(reason_col: str) -> Column:
    """Map the reject reason in ``reason_col`` to 'quarantined' or 'dropped', or null for a valid row."""
    return F.expr(
        f"CASE WHEN {reason_col} IN {QUARANTINE_REASONS} THEN 'quarantined' "
        f"WHEN {reason_col} IS NOT NULL THEN 'dropped' END AS action"
    )


def normalize_events(events: DataFrame) -> DataFrame:
    """Normalize decoded events to the values that the event table would store.

    Measurements are rounded to 32-bit float precision, and non-finite values become null. ``tsunami``
    defaults to false only if the column is missing from the input; existing nulls are preserved.
    """
    columns = {
        name: finite_or_null(F.col(name).cast("float").cast("double"))
        for name in MEASUREMENT_FIELDS
        if name in events.columns
    }
    if "tsunami" not in events.columns:
        columns["tsunami"] = F.lit(False)
    return events.withColumns(columns)


def validate_events(events: DataFrame) -> DataFrame:
    """Apply ``normalize_events`` and add ``reason`` and ``action`` columns, which are null for valid rows."""
    return (
        normalize_events(events)
        .selectExpr("*", f"{REJECT_REASON_EXPR} AS reason")
        .select("*", action_for("reason"))
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Apply ``normalize_events`` and keep only the rows that pass validation."""
    return normalize_events(events).filter(is_valid())
