"""Idempotent sinks that write each batch ID exactly once, even when it is replayed."""

from __future__ import annotations

import json
import time
from abc import ABC, abstractmethod
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seismark.session import (
    WRITE_DEFAULTS,
    default_settings,
    empty_dataframe,
    run_writes_concurrently,
)
from seismark.settings import BATCH_BYTES, BATCH_BYTES_SETTING
from seismark.sources.folders import Folder, OwnedFolder, write_parquet

_SNAPSHOT_SUFFIX = "-snapshot"

_FILE_SOURCE_OPTIONS = {
    # By default, the file source skips files over a week older than the newest, which could drop restored files.
    "maxFileAge": "365000d",
    # Hadoop's checksummed local file system fails on colons, which appear in timestamped file names.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class IncompleteBatchError(RuntimeError):
    """Raised when a batch does not have the expected row count."""


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a file stream reads per micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))


class BatchLog:
    """An append-only table with one subdirectory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    def has(self, batch_id: int) -> bool:
        return self.folder.child(batch_id).exists()

    def append(
        self,
        batch_id: int,
        rows: DataFrame,
        in_order: bool = False,
        expected: int | None = None,
    ) -> bool:
        """Append a batch idempotently. If the batch is empty, store nothing and return False.

        Set ``in_order`` to preserve the partition order of ``rows`` for streams that read a few files per trigger.
        Raises ``IncompleteBatchError`` if ``expected`` is given and does not match the row count.
        """
        if self.has(batch_id):
            return True
        with self.folder.child(batch_id).staged() as staging_dir:
            observation = Observation()
            write_parquet(
                rows.observe(observation, F.expr("count(*) AS rows")), staging_dir.path
            )
            count = observation.get["rows"]
            if expected not in (None, count):
                raise IncompleteBatchError(
                    f"Batch {batch_id} of {self.folder.path} has {count} rows, not {expected}"
                )
            if not count:
                staging_dir.discard()
            elif in_order:
                _set_mtimes_in_partition_order(staging_dir)
        return count > 0

    def read(self) -> DataFrame:
        if not self.folder.exists():
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.folder.child(batch_id).path
        )

    def read_latest(self) -> DataFrame:
        """Read only the latest batch."""
        batch_ids = self.folder.numbered_children()
        return (
            self.read_batch(batch_ids[-1])
            if batch_ids
            else empty_dataframe(self.spark, self.schema)
        )

    def stream(self, bounded: bool = True, **options: object) -> DataFrame:
        """Stream all files regardless of age, oldest first. If ``bounded``, limit the bytes per trigger."""
        self.folder.create()
        if bounded:
            options["maxBytesPerTrigger"] = get_max_batch_bytes(self.spark)
        reader = self.spark.readStream.schema(self.schema).options(
            **_FILE_SOURCE_OPTIONS, **options
        )
        return reader.option("recursiveFileLookup", True).parquet(self.folder.path)


class Feeder(ABC):
    """Copies a source that Spark cannot stream directly into a ``BatchLog``, exactly once and in order."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self._log = BatchLog(spark, path, schema)

    @abstractmethod
    def catch_up(self) -> None:
        """Copy new data since the last saved position, in batches of bounded size."""

    def read(self) -> DataFrame:
        """Read all rows copied so far."""
        return self._shown(self._log.read())

    def stream(self) -> DataFrame:
        """Stream the copied rows as ``catch_up`` appends them."""
        return self._shown(self._log.stream())

    def _shown(self, rows: DataFrame) -> DataFrame:
        return rows


def _set_mtimes_in_partition_order(folder: OwnedFolder) -> None:
    """Set file modification times 1 ms apart in partition order, since tasks can finish in any order."""
    file_names = sorted(
        (name for name in folder.child_names() if name.startswith("part-")),
        key=lambda name: (len(name), name),
    )
    now = time.time()
    for index, name in enumerate(file_names):
        folder.child(name).set_modified(now + index / 1000)


class BatchMetricsLog:
    """Integer counters for each batch of a job. A batch's first record is never overwritten."""

    def __init__(self, spark: SparkSession, path: str, counters: Sequence[str]):
        self._folder = Folder(spark, path)
        self._schema = ", ".join(f"{name} bigint" for name in counters)

    def record(self, counts: Mapping[str, int]) -> None:
        """Write ``counts``, which must include ``batch_id``, unless the batch is already recorded."""
        entry = self._folder.child(f"{counts['batch_id']}.json")
        if not entry.exists():
            with entry.staged() as staging_file:
                staging_file.write_text(json.dumps(counts))

    def get(self, batch_id: int) -> dict[str, int]:
        entry = self._folder.child(f"{batch_id}.json")
        return json.loads(entry.read_text()) if entry.exists() else {}

    def read(self) -> DataFrame:
        spark = self._folder.spark
        return (
            spark.read.json(self._folder.path, self._schema)
            if self._folder.exists()
            else empty_dataframe(spark, self._schema)
        )


class PartitionedLog:
    """An append-only table partitioned by an integer key, such as a day, so reads can prune partitions.

    Once a partition has more than ``most_changes`` active directories, ``compact_fn`` compacts them into
    a snapshot, which bounds the number of directories per read. Directories written by this instance
    are deleted once two snapshots have superseded them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        most_changes: int = 16,
    ):
        self.spark = spark
        self._folder = Folder(spark, f"{path}/parts")
        self._done = Folder(spark, f"{path}/batches")
        self._schema = schema
        self._fold = compact_fn
        self._most_changes = most_changes
        self._written: dict[int, list[tuple[int, OwnedFolder]]] = defaultdict(list)

    def has(self, batch_id: int) -> bool:
        return self._done.child(batch_id).exists()

    def append(self, batch_id: int, rows: DataFrame, part: Column) -> None:
        """Append a batch idempotently, completing any partial write from an earlier attempt."""
        if self.has(batch_id):
            return
        with self._folder.child("new").staged() as staging_dir:
            with default_settings(rows.sparkSession, WRITE_DEFAULTS):
                rows.withColumn("part", part).hint(
                    "rebalance", "part"
                ).write.partitionBy("part").parquet(staging_dir.path)
            for name in (
                name for name in staging_dir.child_names() if name.startswith("part=")
            ):
                self._add(
                    int(name.removeprefix("part=")), batch_id, staging_dir.child(name)
                )
            staging_dir.discard()
        self._done.child(batch_id).create()

    def read(
        self, parts: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``parts`` for batch IDs below ``before``. Defaults to all partitions and all committed batches."""
        if before is None:
            before = max(self._done.numbered_children(), default=-1) + 1
        partitions = map(int, self._names(self._folder)) if parts is None else parts
        paths = [
            f"{self._folder.path}/{part}/{name}"
            for part in partitions
            for name in self._live(part, before)
        ]
        return (
            self.spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self._schema)
        )

    def release(self, below: int) -> None:
        """Delete the data this instance wrote to partitions with keys less than ``below``."""
        for part in [part for part in self._written if part < below]:
            for _, folder in self._written.pop(part):
                folder.discard()

    def _add(self, part: int, batch_id: int, rows: OwnedFolder) -> None:
        partition_dir = self._folder.child(part)
        partition_dir.create()
        if not partition_dir.child(batch_id).exists():
            rows.move_to(partition_dir.child(batch_id))
            self._written[part].append((batch_id, rows))
        active_dirs = self._live(part, batch_id + 1)
        if len(active_dirs) > self._most_changes:
            with partition_dir.child(
                f"{batch_id}{_SNAPSHOT_SUFFIX}"
            ).staged() as snapshot:
                write_parquet(
                    self._fold(self.read([part], batch_id + 1)).hint("rebalance"),
                    snapshot.path,
                )
            written = [*self._written[part], (batch_id, snapshot)]
            min_retained_id = _parse_batch_id(active_dirs[0])
            self._written[part] = [
                (entry_id, folder)
                for entry_id, folder in written
                if entry_id >= min_retained_id
            ]
            for _, folder in (entry for entry in written if entry[0] < min_retained_id):
                folder.discard()

    def _live(self, part: int, before: int) -> list[str]:
        """Return the directory names of the latest snapshot and later deltas, for batch IDs below ``before``."""
        names = [
            name
            for name in self._names(self._folder.child(part))
            if _parse_batch_id(name) < before
        ]
        names.sort(
            key=lambda name: (_parse_batch_id(name), name.endswith(_SNAPSHOT_SUFFIX))
        )
        return names[
            max(
                (i for i, name in enumerate(names) if name.endswith(_SNAPSHOT_SUFFIX)),
                default=0,
            ) :
        ]

    @staticmethod
    def _names(folder: Folder) -> list[str]:
        return [name for name in folder.child_names() if not name.startswith("_")]


def _parse_batch_id(name: str) -> int:
    return int(name.removesuffix(_SNAPSHOT_SUFFIX))


class VersionedTables:
    """A set of tables published atomically as numbered versions.

    A version becomes visible only after all of its tables are written, so a failed attempt leaves the
    previous version in place. The latest ``keep`` versions written by this instance are retained so
    that in-flight reads have time to finish.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._keep = keep
        self._written: deque[OwnedFolder] = deque()
        self._schemas: dict[str, StructType] = {}

    def latest(self) -> int | None:
        return max(self.folder.numbered_children(), default=None)

    def has(self, version: int) -> bool:
        return self.folder.child(version).exists()

    def path_of(self, table_name: str) -> str | None:
        """Return the table's path in the latest version, or None if nothing is published."""
        version = self.latest()
        return None if version is None else f"{self.folder.path}/{version}/{table_name}"

    def publish(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Write the tables concurrently as ``version``, which defaults to the next version number."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        spark = next(iter(tables.values())).sparkSession
        with self.folder.child(version).staged() as staging_dir:
            writes = (
                partial(write_parquet, df, f"{staging_dir.path}/{name}")
                for name, df in tables.items()
            )
            run_writes_concurrently(spark, *writes)
        self._schemas.update({name: df.schema for name, df in tables.items()})
        self._written.append(staging_dir)
        while len(self._written) > self._keep:
            self._written.popleft().discard()

    def read(self, table_name: str, schema: str | None = None) -> DataFrame:
        """Read a table's latest version. If none exists and ``schema`` is given, return an empty DataFrame."""
        path = self.path_of(table_name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"Nothing is published in {self.folder.path}")
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(
            path, "parquet", schema or self._schemas.get(table_name)
        )
