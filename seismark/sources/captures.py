"""Read captured tables (one Parquet file or directory each) and replay them as streams."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark import schemas
from seismark.sources.batches import BatchLog

SCHEMAS = {
    "quakes": schemas.STORED_EVENT_SCHEMA,
    "quake_messages": schemas.MESSAGE_SCHEMA,
    "staged_quakes": schemas.STAGED_EVENT_SCHEMA,
    "feed_polls": schemas.POLL_SCHEMA,
    "feed_archive": schemas.SNAPSHOT_SCHEMA,
    "dashboard_views": schemas.DASHBOARD_VIEW_SCHEMA,
}

# Sort expressions that define each capture's arrival order.
_ARRIVAL_ORDER = {
    "quakes": ["unix_seconds(coalesce(ingested_at, event_time))"],
    "quake_messages": ["msg_offset"],
    "staged_quakes": ["batch_id", "row_id"],
    "feed_polls": ["poll_id"],
}

_MIN_ROWS_PER_FILE = 500
_MOST_ROWS_PER_FILE = 100_000


def capture_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(capture_path(data_dir, name))


class CaptureReplay:
    """Replays a capture, unchanged and in arrival order, into a streaming job's input directory.

    Capture files are unordered, but the jobs rely on arrival order across batches.
    The capture is split into consecutive chunks, between which a backfill can stop and resume. Each
    chunk is range-partitioned into files of bounded size, which a micro-batch reads up to its size limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        input_dir: str,
        parts: int = 2,
    ):
        self.inbox = BatchLog(spark, input_dir, SCHEMAS[name])
        self._rows = read_capture(spark, data_dir, name)
        self._order = [F.expr(sort_expr) for sort_expr in _ARRIVAL_ORDER[name]]
        self._parts = parts

    def deliveries(self) -> Iterator[int]:
        """Write one chunk per iteration and yield its batch ID, for a total of ``parts`` chunks."""
        arrival_key = self._order[0]
        percentiles = [part / self._parts for part in range(1, self._parts + 1)]
        row_count, bounds = self._rows.agg(
            F.count("*"), F.percentile_approx(arrival_key, percentiles, 100)
        ).first()
        # The job reads each file in one task, so a chunk needs one file per core for full parallelism.
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        rows_per_file = min(
            max(row_count / (self._parts * parallelism), _MIN_ROWS_PER_FILE),
            _MOST_ROWS_PER_FILE,
        )
        num_files = max(math.ceil(row_count / self._parts / rows_per_file), 1)
        remaining = self._rows
        for batch_id, upper_bound in enumerate(bounds or [0] * self._parts):
            chunk = (
                remaining
                if batch_id == self._parts - 1
                else remaining.filter(arrival_key <= upper_bound)
            )
            self.inbox.append(
                batch_id,
                chunk.repartitionByRange(num_files, *self._order),
                in_order=True,
            )
            remaining = self._rows.filter(arrival_key > upper_bound)
            yield batch_id
