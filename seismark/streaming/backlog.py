"""Stream a directory of Parquet files in row arrival order rather than file order.

Spark's file source processes the oldest files first. A copy or restore changes their modification times,
and an export may distribute rows randomly across files. A backlog spanning several micro-batches would
then store a later version of an event as the first, and fail jobs that require a single ordered log.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark.sources.batches import BatchLog, get_max_batch_bytes
from seismark.sources.manifests import TASK_BYTES
from seismark.streaming.runner import finish, validate_checkpoint_matches_log, start


class SortedBacklog:
    """Copies each row of ``source`` exactly once to a log under ``path``, ordered by the ``arrival`` columns.

    Files discovered together are range-partitioned in one shuffle and appended after those discovered earlier.
    Each partition is written as a small file, so downstream jobs still read bounded micro-batches, and the
    read order is independent of the batch size and of the source files' names and modification times.
    """

    def __init__(self, source: BatchLog, arrival: Sequence[str], path: str):
        self._source = source
        self._arrival = arrival
        self._checkpoint = f"{path}/progress"
        self._log = BatchLog(source.spark, f"{path}/rows", source.schema)

    def start(self, interval: float | None = None) -> list[StreamingQuery]:
        """Copy all available data, then keep copying every ``interval`` if set; return any active query."""
        validate_checkpoint_matches_log(self._log, self._checkpoint)
        file_metadata = F.struct("_metadata.file_path", "_metadata.file_size").alias(
            "_file"
        )
        source_df = self._source.stream(bounded=False, ignoreMissingFiles=True).select(
            "*", file_metadata
        )
        finish(start(source_df, self._copy, self._checkpoint, None))
        return (
            []
            if interval is None
            else [start(source_df, self._copy, self._checkpoint, interval)]
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the copied rows in arrival order."""
        return self._log.stream()

    def _copy(self, batch_df: DataFrame, batch_id: int) -> None:
        file_counts_df = batch_df.groupBy("_file").count()
        row_count, total_bytes = file_counts_df.agg(
            F.sum("count"), F.sum("_file.file_size")
        ).first()
        if row_count:
            num_partitions = min(
                math.ceil(
                    total_bytes
                    / min(TASK_BYTES, get_max_batch_bytes(batch_df.sparkSession))
                ),
                row_count,
            )
            partitioned_df = batch_df.drop("_file").repartitionByRange(
                num_partitions, *self._arrival
            )
            self._log.append(batch_id, partitioned_df, in_order=True)
