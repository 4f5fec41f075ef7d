"""Shared utilities for building and running streaming queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark.session import WRITE_DEFAULTS, default_settings, is_local, new_run_dir
from seismark.sources.batches import BatchLog, Feeder
from seismark.sources.folders import Folder

_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# For runs that bulk-load their state. A changelog would be replayed key by key on every restart,
# whereas a snapshot of the state store's files only has to be copied.
BULK_STATE_DEFAULTS = {_CHANGELOG_CHECKPOINTING_KEY: "false"}

# Seen ids never expire, so state must be stored on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk on every start, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Every batch is replanned, and propagating constraints through the many aliases of a parsed event takes
# seconds without ever pruning anything.
_PLANNING_DEFAULTS = {"spark.sql.constraintPropagation.enabled": "false"}

# A plain rename is atomic on a local filesystem. The default manager spawns several processes per rename.
_LOCAL_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class TableJob(ABC):
    """A streaming job that maintains a table. Both the checkpoint and the table are stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.checkpoint = f"{path}/progress"

    @abstractmethod
    def start(self, *streams: DataFrame, interval: float | None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last written batch."""


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: float | None,
    is_written: Callable[[int], bool] | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` on each batch, unless ``is_written`` is true for it."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_written is not None and is_written(batch_id):
            # A crash left the output written but the state uncommitted, so run the batch to update the state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval:f} seconds"}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    defaults = {**WRITE_DEFAULTS, **_STATE_DEFAULTS, **_PLANNING_DEFAULTS}
    if is_local(spark):
        # Each shuffle partition has its own state store; Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        if Folder(spark, checkpoint).path.startswith("file:"):
            defaults |= _LOCAL_FOLDER_DEFAULTS
    # A query retains the session configuration it was started with.
    with default_settings(spark, defaults):
        return writer.option("checkpointLocation", checkpoint).start()


def start_appending(
    stream: DataFrame, log: BatchLog, checkpoint: str, interval: float | None
) -> StreamingQuery:
    """Append the updated rows of each batch to ``log``, exactly once."""
    return start(
        stream,
        lambda batch, batch_id: log.append(batch_id, batch),
        checkpoint,
        interval,
        log.has,
    )


def start_timer(
    spark: SparkSession, callback: Callable[[], object], interval: float
) -> StreamingQuery:
    """Invoke ``callback`` every ``interval`` seconds."""
    # The rate source only triggers batches, so later runs do not need its checkpoint.
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(
        rate_stream,
        lambda _batch, _batch_id: callback(),
        new_run_dir(spark, "timer"),
        interval,
    )


def start_feeding(feeder: Feeder, interval: float | None) -> list[StreamingQuery]:
    """Run the feeder now and, if ``interval`` is set, periodically. Return a list with the timer query, if any."""
    feeder.catch_up()
    return (
        []
        if interval is None
        else [start_timer(feeder.spark, feeder.catch_up, interval)]
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(0.2)]
    finally:
        for query in queries:
            query.stop()


def add_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``. It is checkpointed with the batch's offsets, so a replay gets the same value."""
    return stream.withColumn("batch_time", F.current_timestamp())


def deduplicate_by_arrival(
    stream: DataFrame, key: str, arrival: Sequence[str]
) -> DataFrame:
    """Emit the first row per ``key`` in ``arrival`` order, once, in the first batch that contains the key.

    ``dropDuplicates`` would keep an arbitrary row within a batch. A running minimum keeps the first,
    and partial aggregation reduces a hot key to one row per task before the shuffle. A row that sorts
    earlier but arrives in a later batch does not replace the emitted row. The query progress counts
    such keys in the ``overtaken`` field of the observed metric ``arrivals``.
    """
    value_columns = [
        name for name in stream.columns if name != key and name not in arrival
    ]
    out_of_order_count = F.expr(
        "count_if(NOT is_new AND first.batch_time = current_timestamp()) AS overtaken"
    )
    return (
        add_batch_time(stream)
        .groupBy(key)
        .agg(
            F.min(F.struct(*arrival, "batch_time", *value_columns)).alias("first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .observe("arrivals", out_of_order_count)
        .filter("is_new")
        .select(key, "first.*")
        .drop("batch_time")
    )


def validate_checkpoint_matches_log(log: BatchLog, checkpoint: str) -> None:
    """Reject a new checkpoint for a non-empty ``log``: batch ids would restart at 0 and be skipped as written."""
    if log.folder.numbered_children() and not Folder(log.spark, checkpoint).exists():
        raise ValueError(
            f"{log.folder.path} was filled under other progress than {checkpoint}; use a new folder"
        )
