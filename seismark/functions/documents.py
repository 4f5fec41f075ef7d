"""JSON parsing that is strict about syntax and lenient about types."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(payload.cast("string"))


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``. A missing or mistyped field nulls only that field.

    If the schema has a string field named ``faulty``, it receives the raw text of corrupt records.
    The parse is wrapped in ``explode`` because Catalyst would otherwise inline it into every
    downstream filter on one of its fields.
    """
    return df.withColumn(
        output_col, F.explode(F.array(F.from_json(text, schema, _JSON_OPTIONS)))
    )


def with_strict_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Like ``with_parsed_json``, but the column is null unless the text is exactly one valid JSON object.

    Spark ignores content after the first value and cannot distinguish ``{}`` from malformed input. Wrapping
    the text in an array with a trailing sentinel element solves both problems. The sentinel and the array
    use a random key, so input cannot close the array early and spoof the sentinel. Spark marks both type
    and syntax errors as corrupt, so the few corrupt records are parsed again to check syntax only.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        text,
        F.lit(f',{{"{_SENTINEL_KEY}":true}}],"closed":true}}'),
    )
    is_struct = schema.startswith("struct<")
    element_schema = (
        schema.replace("<", f"<{_SENTINEL_KEY} boolean, ", 1) if is_struct else schema
    )
    elements = F.col("_frame")[_SENTINEL_KEY]
    has_valid_syntax = F.from_json("_frame.faulty", "closed boolean", _JSON_OPTIONS)[
        "closed"
    ]
    is_valid = (
        (F.size(elements) == 2)
        & F.get(elements, 1)[_SENTINEL_KEY].isNotNull()
        & (F.isnull("_frame.faulty") | has_valid_syntax)
    )
    document = (
        F.get(elements, 0).dropFields(_SENTINEL_KEY)
        if is_struct
        else F.get(elements, 0)
    )
    return (
        with_parsed_json(
            df,
            "_frame",
            wrapped_json,
            f"{_SENTINEL_KEY} array<{element_schema}>, closed boolean, faulty string",
        )
        .withColumn(output_col, F.when(is_valid, document))
        .drop("_frame")
    )
