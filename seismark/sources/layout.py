"""Copies of the event table, each clustered by one key for efficient range queries.

Parquet stores min/max statistics for each column per file, row group and page. Sorting by the
filter key lets readers skip most of the data, much like an index.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.globe import z_order
from seismark.sources.folders import Folder, write_parquet

LAYOUT_KEYS: dict[str, Callable[[], Column]] = {
    "time": lambda: F.col("event_time"),
    "magnitude": lambda: F.col("magnitude"),
    "location": z_order,
}

# Target about 128 MB per file. Smaller tables are still split into a few files to allow data
# skipping, unless the files would be too small.
ROWS_PER_FILE = 2_000_000
SMALL_FILE_COUNT = 8
TINY_FILE_ROWS = 2_000


class CopyMismatchError(RuntimeError):
    """Raised when a rewritten table's rows do not match its source."""


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and a checksum of all values that is independent of row order."""
    # xxhash64 skips nulls, so the IS NULL flags are needed to detect a value shifting to an adjacent null column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    row_count, checksum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_inputs}) AS decimal(28)))"
    ).first()
    return row_count, int(checksum or 0)


def rewrite_with_layout(
    events: DataFrame, layout: str, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write ``events`` to the new folder ``path``, clustered by one of ``LAYOUT_KEYS``.

    The output is committed only after the copy has been verified. The sort key includes the event ID
    so that skewed values are spread across as many files as needed.
    """
    spark = events.sparkSession
    source_fingerprint = fingerprint(events)
    row_count = source_fingerprint[0]
    file_count = max(
        math.ceil(row_count / rows_per_file),
        min(SMALL_FILE_COUNT, row_count // TINY_FILE_ROWS),
        1,
    )
    sorted_df = (
        events.withColumn("_key", LAYOUT_KEYS[layout]())
        .repartitionByRange(file_count, "_key", "event_id")
        .sortWithinPartitions("_key", "event_id")
        .drop("_key")
    )
    with Folder(spark, path).staged() as staging_dir:
        write_parquet(sorted_df, staging_dir.path)
        if (
            fingerprint(spark.read.schema(events.schema).parquet(staging_dir.path))
            != source_fingerprint
        ):
            raise CopyMismatchError(f"The copy for {path} differs from its source")
    return spark.read.schema(events.schema).parquet(path)


def in_bounding_box(south: float, north: float, west: float, east: float) -> Column:
    """Return an inclusive bounding box filter that supports Parquet predicate pushdown.

    If ``west`` is greater than ``east``, the box crosses the antimeridian.
    """
    longitude = F.col("longitude")
    if west <= east:
        in_longitude_range = longitude.between(west, east)
    else:
        in_longitude_range = longitude.between(west, 180) | longitude.between(
            -180, east
        )
    return F.col("latitude").between(south, north) & in_longitude_range
