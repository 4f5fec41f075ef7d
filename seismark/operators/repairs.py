"""Recover rejected messages by parsing them again with more lenient rules.

Only unambiguous errors are repaired. A timestamp such as ``03/01/2024`` could be either of two
dates, so its message stays in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.documents import decode_utf8, with_strict_json
from seismark.functions.times import parse_iso_timestamp
from seismark.operators.validation import filter_valid_events
from seismark.schemas import EVENT_FIELDS, MEASUREMENT_FIELDS, to_ddl

_ALL_STRINGS_SCHEMA = f"struct<{to_ddl(dict.fromkeys(EVENT_FIELDS, 'string'))}>"

_ARRAY_PATTERN = r"(?s)\A\s*\[(.*)\]\s*\z"
_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Return the valid events recovered from ``rejects``, with their ``msg_offset`` and rejection ``reason``.

    Accepts events wrapped in a single-element array, quoted numbers, and 0 or 1 for ``tsunami``.
    """
    unwrapped_json = F.regexp_replace(
        decode_utf8(F.col("payload")), _ARRAY_PATTERN, "$1"
    )
    parsed = with_strict_json(
        rejects, "event", unwrapped_json, _ALL_STRINGS_SCHEMA
    ).select("msg_offset", "reason", "event.*")
    tsunami = F.col("tsunami")
    typed = parsed.withColumns(
        {
            **{
                name: _null_unless_matches(name, _NUMBER_PATTERN).try_cast("float")
                for name in MEASUREMENT_FIELDS
            },
            "event_time": parse_iso_timestamp(F.col("event_time")),
            "tsunami": F.when(tsunami.isin("true", "1"), True).when(
                tsunami.isin("false", "0"), False
            ),
            "sig": _null_unless_matches("sig", _INTEGER_PATTERN).try_cast("int"),
        }
    )
    return filter_valid_events(typed)


def _null_unless_matches(column_name: str, pattern: str) -> Column:
    return F.when(F.col(column_name).rlike(pattern), F.col(column_name))
