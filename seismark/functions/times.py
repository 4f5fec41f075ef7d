"""UTC date arithmetic and ISO-8601 parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName, as_column
from seismark.functions.numbers import round_to_integer

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS

_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

_DATE_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

# Normalize other ISO-8601 variants (no separators, decimal comma, omitted seconds) to the format above.
_ISO_NORMALIZATIONS = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3T$4:$5"),
    (r"(?<=:\d\d),", "."),
    (rf"\A({_DATE_MINUTE_PATTERN})(?!:)", "$1:00"),
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def hours_before(dt: datetime, hours: float) -> datetime:
    """Return the start of the trailing window that ends at ``dt``."""
    return as_utc(dt) - timedelta(hours=hours)


def datetime_to_epoch_hour(dt: datetime) -> int:
    """Return the ``epoch_hour`` of a Python datetime."""
    return int(as_utc(dt).timestamp() // 3600)


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def hour_start(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an ``epoch_hour``."""
    return F.timestamp_seconds(as_column(hour) * 3600)


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole UTC days since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / 86400)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp).cast("int"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    in_range = millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS)
    return F.timestamp_millis(F.when(in_range, millis))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end``, rounded to whole minutes."""
    return round_to_integer((F.unix_micros(end) - F.unix_micros(start)) / MINUTE_MICROS)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as a UTC string like ``2024-01-30 23:59:59``, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as a UTC string like ``2024-01-30T23:00:00.123000+00:00``, omitting a zero fraction."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(SECOND_MICROS))
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        F.replace(format_timestamp(timestamp), F.lit(" "), F.lit("T")),
        F.when(micros > 0, fraction).otherwise(""),
        F.lit("+00:00"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, returning null if it is invalid. Strings without an offset are treated as UTC.

    Spark's cast also accepts forms such as ``2024`` and time zone names, so the format is validated first.
    """
    normalized = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), _ISO_NORMALIZATIONS, text
    )
    tz_aware_pattern = rf"\A{_DATE_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
    naive_pattern = rf"\A{_DATE_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"
    return (
        F.when(text.rlike(tz_aware_pattern), text)
        .when(normalized.rlike(tz_aware_pattern), normalized)
        .when(normalized.rlike(naive_pattern), F.concat(normalized, F.lit("Z")))
        .try_cast("timestamp")
    )
