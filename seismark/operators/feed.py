"""Parse feed responses into flat event records.

Raw polls and archived snapshots are both exploded into *features*: one row per array element, with
the twelve event fields, a ``feature_index`` and a ``fault`` code that is null for well-formed rows.
A malformed feature never affects the other features in the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.documents import with_strict_json, with_parsed_json
from seismark.functions.numbers import finite_or_null
from seismark.functions.times import from_epoch_millis
from seismark.operators.keys import first_per_key
from seismark.schemas import EVENT_FIELDS

POLL_ORDER = ("poll_id", "feature_index")
SNAPSHOT_ORDER = ("snapshot_id", "feature_index")
POLL_ERRORS = ("http_error", "bad_json", "no_features")

# Read features as strings first, because a type mismatch in one element would make Spark discard
# the whole array.
_BODY_SCHEMA = "struct<features array<string>>"
_FEATURE_SCHEMA = """
    id string,
    properties struct<mag double, place string, time bigint, alert string,
                      tsunami double, sig int, magType string, title string>,
    geometry struct<coordinates array<{coordinate}>>
"""

# Matches a JSON string that starts with a literal or escaped brace, after optional whitespace.
_STRINGIFIED_OBJECT_PATTERN = r'"(?: |\\[nrt])*+(?:\{|\\u00(?:7[bB]|20|0[9aAdD]))'

_POLL_ERROR_EXPR = """
    CASE WHEN NOT http_status <=> 200 THEN 'http_error'
         WHEN document IS NULL THEN 'bad_json'
         WHEN document.features IS NULL THEN 'no_features' END
"""
_FEATURE_ERROR_EXPR = """
    CASE WHEN feature.id IS NULL THEN 'no_id'
         WHEN feature.properties.time IS NULL THEN 'no_time'
         WHEN NOT size(feature.geometry.coordinates) <=> 3 THEN 'bad_coordinates' END
"""


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add ``poll_fault`` for failed polls and ``features``, an array of raw JSON strings, for successful ones."""
    parsed = with_strict_json(
        polls, "document", F.col("body"), _BODY_SCHEMA
    ).selectExpr("*", f"{_POLL_ERROR_EXPR} AS poll_fault")
    features = _quote_string_features(F.col("document.features"), F.col("body"))
    return parsed.withColumn("features", F.when(F.isnull("poll_fault"), features)).drop(
        "document"
    )


def _quote_string_features(features: Column, body: Column) -> Column:
    """Restore the quotes on string elements so that stringified JSON is not mistaken for a feature object.

    Detecting them requires a slow second parse, so it only runs on bodies that may contain one.
    """
    variant_features = F.from_json(body, "features array<variant>")["features"]

    def quote_if_string(text: Column, value: Column) -> Column:
        return F.when(
            F.schema_of_variant(value) == "STRING", F.to_json(value)
        ).otherwise(text)

    return F.when(
        body.rlike(_STRINGIFIED_OBJECT_PATTERN),
        F.zip_with(features, F.coalesce(variant_features, F.array()), quote_if_string),
    ).otherwise(features)


def explode_poll_features(polls: DataFrame, keep_bare_polls: bool = False) -> DataFrame:
    """Explode successful polls into one row per feature, including its ``raw_text``.

    With ``keep_bare_polls``, a failed or empty poll produces one row with a null ``feature_index``.
    """
    explode_func = "posexplode_outer" if keep_bare_polls else "posexplode"
    exploded = parse_polls(polls).selectExpr(
        "poll_id",
        "run_id",
        "polled_at",
        "poll_fault",
        "if(poll_fault IS NULL, NULL, body) AS failed_body",
        f"{explode_func}(features) AS (feature_index, raw_text)",
    )
    return _flatten_features(_parse_features(exploded), "magType")


def explode_snapshot_features(snapshots: DataFrame) -> DataFrame:
    """Explode archived snapshots into one row per feature, keeping the original struct as ``feature``."""
    exploded = snapshots.selectExpr(
        "snapshot_id", "posexplode(features) AS (feature_index, feature)"
    )
    return _flatten_features(exploded, "magtype")


def _parse_features(raw_features: DataFrame) -> DataFrame:
    """Parse each ``raw_text`` into a ``feature``.

    A type mismatch in one coordinate would null out the others. Parsing coordinates as variants
    avoids that but is slow, so it is only used as a fallback for features with a parse error.
    """
    typed = with_parsed_json(
        raw_features,
        "typed",
        F.col("raw_text"),
        _FEATURE_SCHEMA.format(coordinate="double") + ", faulty string",
    )
    reparsed = with_parsed_json(
        typed,
        "untyped",
        F.col("typed.faulty"),
        _FEATURE_SCHEMA.format(coordinate="variant"),
    )
    coordinates = F.transform("untyped.geometry.coordinates", _json_number)
    fallback_feature = F.col("untyped").withField("geometry.coordinates", coordinates)
    feature = F.when(
        F.isnull("typed.faulty"), F.col("typed").dropFields("faulty")
    ).otherwise(fallback_feature)
    return reparsed.withColumn("feature", feature).drop("typed", "untyped")


def _json_number(variant: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast("double"),
    )


def _flatten_features(features: DataFrame, mag_type_key: str) -> DataFrame:
    longitude, latitude, depth_km = (
        finite_or_null(F.get("feature.geometry.coordinates", index))
        for index in range(3)
    )
    return features.selectExpr(
        "*",
        f"{_FEATURE_ERROR_EXPR} AS fault",
        "feature.id AS event_id",
        "feature.properties.place AS place",
        "feature.properties.alert AS alert",
        "coalesce(feature.properties.tsunami != 0, false) AS tsunami",
        "feature.properties.sig AS sig",
        f"feature.properties.{mag_type_key} AS mag_type",
        "feature.properties.title AS title",
    ).withColumns(
        {
            "magnitude": finite_or_null(F.col("feature.properties.mag")),
            "event_time": from_epoch_millis(F.col("feature.properties.time")),
            "latitude": latitude,
            "longitude": longitude,
            "depth_km": depth_km,
        }
    )


def filter_well_formed(features: DataFrame, order_cols: tuple[str, str]) -> DataFrame:
    """Filter to well-formed features and select ``order_cols`` and the twelve event fields."""
    return features.filter("fault IS NULL").select(*order_cols, *EVENT_FIELDS)


def get_first_seen_events(
    features: DataFrame, order_cols: tuple[str, str]
) -> DataFrame:
    """Deduplicate by event id, keeping the first well-formed record even if incomplete; revisions are ignored."""
    return first_per_key(
        filter_well_formed(features, order_cols), ["event_id"], order_cols
    )


def get_poll_listings(polls: DataFrame) -> DataFrame:
    """Return one row per feature with its event fields, plus one per failed poll with ``feature_index`` -1.

    Failed polls and malformed features have a ``reason``, and only those rows keep their ``raw_text``.
    """
    return (
        explode_poll_features(polls, keep_bare_polls=True)
        .filter("poll_fault IS NOT NULL OR feature_index IS NOT NULL")
        .selectExpr(
            "poll_id",
            "coalesce(feature_index, -1) AS feature_index",
            *EVENT_FIELDS,
            "coalesce(poll_fault, fault) AS reason",
            "if(fault IS NULL, NULL, coalesce(failed_body, raw_text)) AS raw_text",
        )
    )


def rejected(listings: DataFrame) -> DataFrame:
    """Filter the output of ``get_poll_listings`` to the rows to quarantine."""
    return listings.filter("reason IS NOT NULL").select(
        *POLL_ORDER, "event_id", "reason", "raw_text"
    )


def get_poll_rejects(polls: DataFrame) -> DataFrame:
    """Return failed polls and malformed features with their raw text."""
    return rejected(get_poll_listings(polls))


def get_snapshot_rejects(features: DataFrame) -> DataFrame:
    """Return malformed snapshot features, serialized as JSON."""
    return features.filter("fault IS NOT NULL").selectExpr(
        *SNAPSHOT_ORDER, "event_id", "fault AS reason", "to_json(feature) AS raw_text"
    )
