"""A manifest that tracks which files in a folder to read, in what order, and in which batches.

Spark's file sources select files by modification time, skip empty files and names starting with a dot
or an underscore, and fail on names containing a colon. The manifest relies on names only: each new file
is registered once, sorted bytewise by name, and assigned to a batch by size. Both listing and reading
run on the executors, so the driver holds neither file names nor contents.
"""

from __future__ import annotations

import hashlib
import io
import math
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial, reduce
from itertools import accumulate, groupby, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seismark.operators.keys import filter_by_keys
from seismark.operators.ordering import OrderedGroups
from seismark.session import new_run_dir, register_pickle_by_value
from seismark.sources.batches import BatchLog
from seismark.sources.folders import Folder, OwnedFolder, save

register_pickle_by_value(__name__)

Record = tuple[int, bytes | None]

# Target input size per task. Also the maximum split size for uncompressed line-delimited files.
TASK_BYTES = 16 * 2**20

# Estimated cost of opening a file, so that batches of tiny or empty files are also bounded.
_FILE_OPEN_COST_BYTES = 4096

# Magic bytes per codec. The bzip2 signatures include the first block header, as text may start with "BZh".
_CODEC_SIGNATURES = {
    b"\x1f\x8b": "gzip",
    b"\x28\xb5\x2f\xfd": "zstd",
    **{b"BZh%d1AY&SY" % level: "bz2" for level in range(1, 10)},
}

# Matches the errors that Arrow's codecs raise for corrupt or truncated input.
_CORRUPT_ARCHIVE_PATTERN = re.compile(
    "Truncated compressed stream|(inflate|decompress(ion)?) failed"
)

# Number of bytes hashed from each end of a file to compute its fingerprint (the ``seal`` column).
_FINGERPRINT_BYTES = 4096

# Reading small remote files is dominated by latency, so each task opens several concurrently.
_MAX_OPEN_FILES = 8

_SPLIT_SCHEMA = (
    "name binary, file_name string, modified timestamp, seal binary, codec string,"
    " start long, length long, before long, batch_id long, listing int"
)
_FILE_STATE_SCHEMA = pa.schema(
    {"done": pa.int64(), "seal": pa.binary(), "codec": pa.string()}
)
_RECORDS_TYPE = pa.list_(pa.struct({"position": pa.int64(), "content": pa.binary()}))
_LISTING_SCHEMA = pa.schema(
    {
        "name": pa.binary(),
        "file_name": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)


class Batch(NamedTuple):
    """A batch's split count (``pieces``) and its byte range (``first`` to ``end``) within the listing."""

    batch_id: int
    pieces: int
    first: int
    end: int


class FileManifest:
    """Tracks the files under ``folder`` by relative path, in a manifest stored at ``path``.

    Each file, optionally compressed, is one record, or one record per non-blank line with ``by_lines``.
    When its size or modification time changes, the stored fingerprint identifies the kind of change.
    Touched or restored files are not reread. For appends to uncompressed line-delimited files, only the
    new lines and any partially written line are registered. Any other file is treated as replaced and
    registered in full.
    *Subfolders* whose names start with a dot or an underscore hold in-progress writes and are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path: str,
        batch_bytes: int,
        by_lines: bool = False,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder).path
        self._listings = BatchLog(spark, path, _SPLIT_SCHEMA)
        self._batch_bytes = batch_bytes
        self._by_lines = by_lines
        self._last_listed: list[dict] = []

    def extend(self, first_batch_id: int) -> bool:
        """Register new data in batches starting at ``first_batch_id``; return whether any file changed."""
        scratch_dir = OwnedFolder(self._spark, new_run_dir(self._spark, "listing"))
        appended = False
        try:
            files, checksums = self._list(scratch_dir)
            if checksums != self._last_listed:
                listing_id = (
                    max(self._listings.folder.numbered_children(), default=-1) + 1
                )
                changed = save(
                    self._inspected(files, is_first=not listing_id),
                    scratch_dir.child("changed").path,
                )
                splits = self._in_batches(changed, first_batch_id).withColumn(
                    "listing", F.lit(listing_id)
                )
                appended = self._listings.append(listing_id, splits)
        finally:
            scratch_dir.discard()
        self._last_listed = checksums
        return appended

    def latest_batches(self) -> list[Batch]:
        """Return the batches of the latest listing, ordered by batch id."""
        end = F.max(F.col("before") + F.col("length") + _FILE_OPEN_COST_BYTES)
        splits = self._listings.read_latest().where("batch_id IS NOT NULL")
        summary = splits.groupBy("batch_id").agg(F.count("*"), F.min("before"), end)
        return sorted(Batch(*row) for row in summary.collect())

    def read(self, batch: Batch) -> DataFrame:
        """Return the splits of a batch from ``latest_batches`` with their ``records`` (null for missing files).

        Each record holds the ``content`` starting at byte offset ``position``. Manifest order is preserved
        across and within partitions. Compressed line-delimited files are not splittable, so each is returned
        as several rows of bounded size, and only the first row carries the split's ``length``.
        """
        size = batch.end - batch.first
        parallelism = self._spark.sparkContext.defaultParallelism
        num_tasks = min(max(math.ceil(size / TASK_BYTES), parallelism), batch.pieces)
        splits = (
            self._listings.read_latest()
            .where(F.col("batch_id") == batch.batch_id)
            .repartitionById(
                num_tasks,
                F.expr(
                    f"CAST((before - {batch.first}) * {num_tasks} DIV {size} AS int)"
                ),
            )
            .sortWithinPartitions("before")
        )
        read_splits = partial(
            _add_records, folder=self._folder, by_lines=self._by_lines
        )
        return splits.mapInArrow(
            read_splits,
            f"{_SPLIT_SCHEMA}, records array<struct<position long, content binary>>",
        )

    def _list(self, scratch_dir: OwnedFolder) -> tuple[DataFrame, list[dict]]:
        """Return all files and per-level metadata checksums. Subfolders at the same depth are listed in parallel."""
        folders = self._spark.range(1, numPartitions=1).select(F.lit(b"").alias("name"))
        levels = []
        checksums = []
        parallelism = self._spark.sparkContext.defaultParallelism
        list_entries = partial(_entries, folder=self._folder)
        while not checksums or checksums[-1]["folders"]:
            observation = Observation()
            entries = folders.mapInArrow(
                list_entries, from_arrow_schema(_LISTING_SCHEMA)
            )
            metrics = (
                "count_if(is_folder) AS folders",
                "bit_xor(xxhash64(name, size, modified)) AS files",
            )
            level = save(
                entries.observe(observation, *map(F.expr, metrics)),
                scratch_dir.child(len(levels)).path,
            )
            levels.append(level.where("NOT is_folder").drop("is_folder"))
            checksums.append(observation.get)
            folders = (
                level.where("is_folder").select("name").repartition(parallelism, "name")
            )
        return reduce(DataFrame.union, levels), checksums

    def _inspected(self, files: DataFrame, is_first: bool) -> DataFrame:
        """Return the ``files`` that are new or changed in size or mtime, with their ``_get_file_state`` columns."""
        if is_first:
            changed = files.selectExpr("*", "0L AS entered", "X'' AS entered_seal")
        else:
            latest_expr = "max_by(struct(start + length AS size, modified, seal), struct(listing, start)) AS last"
            known = (
                filter_by_keys(self._listings.read(), files, ["name"])
                .groupBy("name")
                .agg(F.expr(latest_expr))
            )
            changed = (
                files.join(known, "name", "left")
                .where("NOT (size <=> last.size AND modified <=> last.modified)")
                .selectExpr(
                    "* EXCEPT (last)",
                    "coalesce(last.size, 0) AS entered",
                    "last.seal AS entered_seal",
                )
            )
        repartitioned = changed.repartition(
            self._spark.sparkContext.defaultParallelism, "name"
        )
        schema = (
            f"{files.schema.toDDL()}, {from_arrow_schema(_FILE_STATE_SCHEMA).toDDL()}"
        )
        return repartitioned.mapInArrow(
            partial(_add_file_states, folder=self._folder, by_lines=self._by_lines),
            schema,
        )

    def _in_batches(self, files: DataFrame, first_batch_id: int) -> DataFrame:
        """Assign unread splits to batches. Files with no new data are recorded unbatched to avoid reopening them."""
        max_split_size = f"{min(TASK_BYTES, self._batch_bytes)}L"
        split_size = f"if({self._by_lines} AND codec IS NULL, {max_split_size}, greatest(size, 1))"
        unread = files.where("done IS NOT NULL")
        split_starts = unread.selectExpr(
            "*",
            f"explode(sequence(done, greatest(size - 1, 0), {split_size})) AS start",
        )
        splits = split_starts.selectExpr(
            "* EXCEPT (size, done)", f"least(size - start, {split_size}) AS length"
        )
        sizes = {"before": F.col("length") + _FILE_OPEN_COST_BYTES}
        with_offsets = (
            OrderedGroups.of(splits, [], ["name", "start"])
            .accumulate(sums=sizes)
            .result()
        )
        batched = with_offsets.selectExpr(
            "*", f"{first_batch_id} + before DIV {self._batch_bytes} AS batch_id"
        )
        unchanged = files.where("done IS NULL").selectExpr(
            "* EXCEPT (size, done)", "size AS start", "0L AS length"
        )
        return batched.unionByName(unchanged, allowMissingColumns=True)


class _RawFolder:
    """Folder access that bypasses Hadoop, whose paths cannot represent every file name. Names are bytes."""

    def __init__(self, folder: str):
        scheme, _, path = folder.partition(":")
        if scheme == "file":
            self._remote, self._root = None, os.fsencode(path)
        else:
            self._remote, self._root = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}:{quote(path, '/:@')}"
            )

    def entries(self, subfolder: bytes) -> Iterator[dict]:
        """Yield the direct children of ``subfolder``, whose name must be empty or end in a slash."""
        list_entries = (
            self._local_entries if self._remote is None else self._remote_entries
        )
        for base_name, is_folder, size, mtime_ns in list_entries(subfolder):
            if not (is_folder and base_name.startswith((b".", b"_"))):
                name = subfolder + base_name + b"/" * is_folder
                values = (
                    name,
                    name.decode(errors="backslashreplace"),
                    is_folder,
                    size,
                    mtime_ns // 1000,
                )
                yield dict(zip(_LISTING_SCHEMA.names, values))

    def open(self, name: bytes) -> BinaryIO:
        if self._remote is None:
            return open(os.path.join(self._root, name), "rb")
        return io.BufferedReader(
            self._remote.open_input_file(f"{self._root}/{name.decode()}"), 2**16
        )

    def _local_entries(
        self, subfolder: bytes
    ) -> Iterator[tuple[bytes, bool, int, int]]:
        # The folder may not exist yet, and entries may be deleted during the listing.
        with suppress(FileNotFoundError), os.scandir(
            os.path.join(self._root, subfolder)
        ) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    if entry.is_file() or entry.is_dir(follow_symlinks=False):
                        yield entry.name, entry.is_dir(), entry.stat().st_size, entry.stat().st_mtime_ns

    def _remote_entries(
        self, subfolder: bytes
    ) -> Iterator[tuple[bytes, bool, int, int]]:
        selector = fs.FileSelector(
            f"{self._root}/{subfolder.decode()}".rstrip("/"), allow_not_found=True
        )
        for info in self._remote.get_file_info(selector):
            yield info.base_name.encode(), not info.is_file, info.size or 0, info.mtime_ns or 0


def _entries(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    raw_folder = _RawFolder(folder)
    entries = (
        entry
        for batch in batches
        for name in batch["name"].to_pylist()
        for entry in raw_folder.entries(name)
    )
    while chunk := list(islice(entries, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def _add_file_states(
    batches: Iterator[pa.RecordBatch], folder: str, by_lines: bool
) -> Iterator[pa.RecordBatch]:
    raw_folder = _RawFolder(folder)

    def read_state(entry: dict) -> dict:
        try:
            with raw_folder.open(entry["name"]) as file:
                return _get_file_state(
                    file,
                    entry["size"],
                    entry["entered"],
                    entry["entered_seal"],
                    by_lines,
                )
        except FileNotFoundError:
            return {"done": 0}

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for batch in batches:
            states = pa.RecordBatch.from_pylist(
                list(pool.map(read_state, batch.to_pylist())), _FILE_STATE_SCHEMA
            )
            listing = batch.drop_columns(["entered", "entered_seal"])
            yield pa.record_batch(
                listing.columns + states.columns,
                listing.column_names + states.column_names,
            )


def _get_file_state(
    file: BinaryIO, size: int, old_size: int, old_digest: bytes | None, by_lines: bool
) -> dict:
    """Return a file's fingerprint (``seal``), ``codec`` and resume offset (``done``, None if it has no new data)."""
    digest = _compute_fingerprint(file, size)
    codec = _detect_codec(file) if by_lines else None
    if size == old_size and digest == old_digest:
        resume_offset = None
    elif (
        by_lines
        and codec is None
        and 0 < old_size < size
        and _compute_fingerprint(file, old_size) == old_digest
    ):
        resume_offset = _find_resume_offset(file, old_size)
    else:
        resume_offset = 0
    return {"done": resume_offset, "seal": digest, "codec": codec}


def _compute_fingerprint(file: BinaryIO, size: int) -> bytes:
    """Hash the head and tail of the file's first ``size`` bytes."""
    file.seek(0)
    head = file.read(min(size, _FINGERPRINT_BYTES))
    tail_start = file.seek(max(size - _FINGERPRINT_BYTES, len(head)))
    return hashlib.blake2b(head + file.read(size - tail_start), digest_size=16).digest()


def _detect_codec(file: BinaryIO) -> str | None:
    file.seek(0)
    head = file.read(max(map(len, _CODEC_SIGNATURES)))
    return next(
        (
            codec
            for signature, codec in _CODEC_SIGNATURES.items()
            if head.startswith(signature)
        ),
        None,
    )


def _find_resume_offset(file: BinaryIO, old_size: int) -> int:
    """Return the offset to resume from after an append: ``old_size``, or the start of a partially written line."""
    file.seek(old_size)
    if file.read(2).startswith((b"\n", b"\r\n")):
        return old_size
    for end in range(old_size, 0, -io.DEFAULT_BUFFER_SIZE):
        start = file.seek(max(end - io.DEFAULT_BUFFER_SIZE, 0))
        if (line_break := file.read(end - start).rfind(b"\n")) >= 0:
            return start + line_break + 1
    return 0


def _add_records(
    batches: Iterator[pa.RecordBatch], folder: str, by_lines: bool
) -> Iterator[pa.RecordBatch]:
    raw_folder = _RawFolder(folder)

    def read_split(name: bytes, start: int, length: int) -> list[Record] | None:
        try:
            with raw_folder.open(name) as file:
                return (
                    _read_lines(file, start, start + length)
                    if by_lines
                    else [(0, _try_decompress(file.read()))]
                )
        except FileNotFoundError:
            return None

    def read_compressed(name: bytes, codec: str) -> Iterator[list[Record] | None]:
        try:
            with raw_folder.open(name) as file:
                yield from _read_compressed_lines(file, codec)
        except FileNotFoundError:
            yield None

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for codec, splits in (chunk for batch in batches for chunk in _runs(batch)):
            if codec is None:
                records = pool.map(
                    read_split,
                    *(
                        splits[column].to_pylist()
                        for column in ("name", "start", "length")
                    ),
                )
                yield splits.append_column("records", pa.array(records, _RECORDS_TYPE))
                continue
            for lines in read_compressed(splits["name"][0].as_py(), codec):
                yield splits.append_column("records", pa.array([lines], _RECORDS_TYPE))
                splits = splits.set_column(
                    splits.schema.get_field_index("length"), "length", pa.array([0])
                )


def _runs(splits: pa.RecordBatch) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    """Yield ``(codec, splits)`` in order: uncompressed splits in chunks, compressed files one at a time."""
    start = 0
    for codec, group in groupby(splits["codec"].to_pylist()):
        end, step = start + len(list(group)), 256 if codec is None else 1
        yield from (
            (codec, splits[offset : min(offset + step, end)])
            for offset in range(start, end, step)
        )
        start = end


def _read_compressed_lines(
    file: BinaryIO, codec: str, chunk_bytes: int = 2**20
) -> Iterator[list[Record]]:
    """Yield a compressed file's lines in chunks of about ``chunk_bytes``. Null content marks a corrupt stream."""
    lines, chunk_start, position = [], 0, 0
    with io.BufferedReader(pa.CompressedInputStream(file, codec)) as decompressed:
        try:
            for line in decompressed:
                if line.strip():
                    lines.append((position, line.removesuffix(b"\n")))
                position += len(line)
                if position - chunk_start >= chunk_bytes:
                    yield lines
                    lines, chunk_start = [], position
        except OSError as error:
            # An I/O failure does not mean the file is corrupt, so re-raise and let Spark retry the task.
            if not _CORRUPT_ARCHIVE_PATTERN.search(str(error)):
                raise
            lines.append((position, None))
    yield lines


def _try_decompress(content: bytes) -> bytes:
    """Decompress ``content``, or return it unchanged if it is uncompressed or corrupt."""
    for signature, codec in _CODEC_SIGNATURES.items():
        if content.startswith(signature):
            with suppress(OSError):
                return pa.CompressedInputStream(pa.BufferReader(content), codec).read()
    return content


def _read_lines(file: BinaryIO, start: int, end: int) -> list[Record]:
    """Read each non-blank line starting in the byte range ``[start, end)``, even if it extends past ``end``."""
    if start:
        file.seek(start - 1)
        file.readline()
    if (first_offset := file.tell()) >= end:
        return []
    lines = (file.read(end - 1 - first_offset) + file.readline()).split(b"\n")
    positions = accumulate((len(line) + 1 for line in lines), initial=first_offset)
    return [
        (position, line) for position, line in zip(positions, lines) if line.strip()
    ]
