"""Shared logic for the two exact deduplication operators: shuffle windows into buckets and find duplicates.

Consecutive windows of a document are shuffled together as one *segment*. The segments that a batch sends
to one bucket are compressed into one block, which is much smaller than one row per segment. With a very
large number of buckets those blocks would be tiny, so the shuffle then runs in two stages: segments go
to a coarse range of buckets first, and are repartitioned into their final buckets from there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    binary_array,
    changes,
    flatten_strings,
    merge_spans,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from seismark.llm.frames import materialize
from seismark.llm.texts import byte_lengths, rebatch_by_bytes

BUCKET_BYTES = 4 * 2**20
MOST_BUCKETS = 2**20

# Above this many buckets, a batch has only one or two segments per bucket.
MOST_DIRECT_BUCKETS = 2**16

# Segments overlap, so a bucket holds about five bytes per byte of text. A task loads up to twice that at once.
_CHUNK_FACTOR = 10
_BATCH_BYTES = 4 * 2**20

# ``start`` is the position of the first window in the document. ``anchor`` is operator-specific,
# and ``bucket`` holds the final bucket during a two-stage shuffle.
SEGMENT_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("anchor", "u4"),
        ("length", "i4"),
        ("bucket", "i4"),
    ]
)

_BLOCK_SCHEMA = "bucket int, strands int, size long, fields binary, content binary"
_MATCH_SCHEMA = "doc_id long, start long, windows long, content binary"


class Segments(NamedTuple):
    """``SEGMENT_DTYPE`` records and their bytes. A segment with empty content is a known duplicate."""

    fields: np.ndarray
    content: pa.Array

    @classmethod
    def of(cls, content: pa.Array, **columns: np.ndarray) -> Segments:
        fields = np.zeros(len(content), SEGMENT_DTYPE)
        for name, values in {**columns, "length": byte_lengths(content)}.items():
            fields[name] = values
        return cls(fields, content)

    def take(self, indices: np.ndarray) -> Segments:
        return Segments(self.fields[indices], self.content.take(indices))


class WindowMatches(NamedTuple):
    """Individual windows from a bucket: confirmed duplicates, or unresolved candidates if ``content`` is set."""

    doc_id: np.ndarray
    start: np.ndarray
    content: pa.Array | None = None


def bucket_count(total_bytes: int, bucket_bytes: int) -> int:
    return min(max(math.ceil(total_bytes / bucket_bytes), 1), MOST_BUCKETS)


def is_later_occurrence(
    groups: np.ndarray, doc_id: np.ndarray, start: np.ndarray, within_documents: bool
) -> np.ndarray:
    """Flag rows whose group occurs in an earlier document or, with ``within_documents``, earlier in the same one."""
    num_groups = groups.max(initial=-1) + 1
    sentinel = np.iinfo(np.int64).max
    first_doc = np.full(num_groups, sentinel)
    np.minimum.at(first_doc, groups, doc_id)
    is_later = doc_id > first_doc[groups]
    if within_documents:
        first_start = np.full(num_groups, sentinel)
        np.minimum.at(first_start, groups[~is_later], start[~is_later].astype(np.int64))
        is_later |= start > first_start[groups]
    return is_later


def find_repeated_spans(
    texts: DataFrame,
    split_texts: Callable[[np.ndarray, pa.Array], tuple[Segments, np.ndarray]],
    match_windows: Callable[[Segments, bool], Iterable[WindowMatches]],
    *,
    window: int,
    within_documents: bool,
    buckets: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each ``doc_id`` that has any, unsorted and overlapping.

    ``split_texts`` turns ids and texts into segments and their buckets. ``match_windows`` finds repeated
    windows in a bucket's segments, and receives a flag indicating whether the bucket is complete.
    Segments are deduplicated both before and after the shuffle, which limits skew: a passage found in a
    third of all documents costs one segment per batch. A bucket that is still too large is processed in
    chunks, and any unresolved windows are then grouped by content.
    """
    # A range has as many tasks as buckets, so each task receives about one bucket's worth of data.
    buckets_per_range = 1 if buckets <= MOST_DIRECT_BUCKETS else math.isqrt(buckets)

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            segments, bucket = split_texts(batch["doc_id"].to_numpy(), batch["text"])
            is_duplicate = mark_duplicate_segments(segments, within_documents)
            duplicates = _known_repeat_segments(segments.fields[is_duplicate])
            unique_rows = np.flatnonzero(~is_duplicate)
            hash_bucket = (
                mix64(duplicates.fields["doc_id"]) % np.uint64(buckets)
            ).astype(np.int64)
            segments = _concat_segments([segments.take(unique_rows), duplicates])
            target = np.concatenate([bucket[unique_rows], hash_bucket])
            if buckets_per_range > 1:
                segments.fields["bucket"] = target
                target += (
                    TaskContext.get().partitionId() % buckets_per_range
                    - target % buckets_per_range
                )
            yield _serialize_blocks(segments, target)
            pa.default_memory_pool().release_unused()

    def repartition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments, _ in _iter_bucket_chunks(batches, _CHUNK_FACTOR * bucket_bytes):
            yield _serialize_blocks(segments, segments.fields["bucket"])

    def find_bucket_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments, is_complete in _iter_bucket_chunks(
            batches, _CHUNK_FACTOR * bucket_bytes
        ):
            is_duplicate = (segments.fields["length"] == 0) | mark_duplicate_segments(
                segments, within_documents
            )
            yield _build_repeat_batch(
                *(
                    segments.fields[name][is_duplicate]
                    for name in ("doc_id", "start", "windows")
                )
            )
            segments = segments.take(np.flatnonzero(~is_duplicate))
            for doc_id, start, content in match_windows(segments, is_complete):
                ones = np.ones(len(start), np.int64)
                yield (
                    _build_repeat_batch(doc_id, start, ones)
                    if content is None
                    else _build_match_batch(doc_id, start, ones, content)
                )
        pa.default_memory_pool().release_unused()

    blocks = texts.mapInArrow(partition_segments, _BLOCK_SCHEMA).repartitionById(
        buckets + -buckets % buckets_per_range, "bucket"
    )
    if buckets_per_range > 1:
        blocks = blocks.mapInArrow(repartition_segments, _BLOCK_SCHEMA).repartitionById(
            buckets, "bucket"
        )
    matches = materialize(
        blocks.mapInArrow(find_bucket_matches, _MATCH_SCHEMA), "window-verdicts"
    )

    position = F.struct("doc_id", "start") if within_documents else F.col("doc_id")
    unresolved = matches.filter("content IS NOT NULL")
    earliest = unresolved.groupBy("content").agg(F.min(position).alias("earliest"))
    later_occurrences = (
        unresolved.join(earliest, "content")
        .filter(position > F.col("earliest"))
        .drop("earliest")
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    repeats = matches.filter("content IS NULL").unionByName(later_occurrences)
    return repeats.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))


def merge_span_lists(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a column of span lists into maximal spans and return their rows, starts and ends."""
    flat = spans.flatten()
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return merge_spans(
        rows, flat.field("start").to_numpy(), flat.field("end").to_numpy()
    )


def build_span_lists(
    num_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a column of ``num_rows`` span lists. The input spans must be sorted by row."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32), spans
    )


def mark_duplicate_segments(segments: Segments, within_documents: bool) -> np.ndarray:
    """Return a mask of the segments that duplicate an earlier one in ``segments``."""
    groups = segments.content.dictionary_encode().indices.to_numpy()
    return is_later_occurrence(
        groups, segments.fields["doc_id"], segments.fields["start"], within_documents
    )


def _known_repeat_segments(fields: np.ndarray) -> Segments:
    doc_id, start, end = merge_spans(
        fields["doc_id"], fields["start"], fields["start"] + fields["windows"]
    )
    empty_content = binary_array(np.zeros(0, np.uint8), np.zeros(len(start) + 1))
    return Segments.of(empty_content, doc_id=doc_id, start=start, windows=end - start)


def _build_repeat_batch(
    doc_id: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    doc_id, start, end = merge_spans(doc_id, start, start + windows)
    return _build_match_batch(doc_id, start, end - start, pa.nulls(len(start)))


def _build_match_batch(
    doc_id: np.ndarray, start: np.ndarray, windows: np.ndarray, content: pa.Array
) -> pa.RecordBatch:
    columns = {"doc_id": doc_id, "start": start.astype(np.int64), "windows": windows}
    return pa.record_batch({**columns, "content": content.cast(pa.binary())})


def _concat_segments(parts: list[Segments]) -> Segments:
    return Segments(
        np.concatenate([part.fields for part in parts]),
        pa.concat_arrays([part.content for part in parts]),
    )


def _serialize_blocks(segments: Segments, bucket: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    fields, content = segments.take(order)
    data, offsets = flatten_strings(content)
    # Transpose the records into byte planes so that the mostly zero high-order bytes compress well.
    planes = fields.view(np.uint8).reshape(-1, SEGMENT_DTYPE.itemsize).T
    run_starts, counts = find_runs(changes(bucket[order]))
    bounds = list(zip(run_starts, run_starts + counts))
    codec = pa.Codec("zstd", 3)
    return pa.record_batch(
        {
            "bucket": pa.array(bucket[order[run_starts]], pa.int32()),
            "strands": pa.array(counts, pa.int32()),
            "size": offsets[run_starts + counts] - offsets[run_starts],
            "fields": pa.array(
                [codec.compress(planes[:, lo:hi].tobytes(), True) for lo, hi in bounds],
                pa.binary(),
            ),
            "content": pa.array(
                [
                    codec.compress(data[offsets[lo] : offsets[hi]], True)
                    for lo, hi in bounds
                ],
                pa.binary(),
            ),
        }
    )


def _iter_bucket_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[Segments, bool]]:
    """Yield a bucket's segments in chunks of about ``chunk_bytes``, each flagged if it is the complete bucket."""
    codec = pa.Codec("zstd")
    buffered = []
    buffered_bytes = 0
    is_complete = True
    for batch in batches:
        for count, length, planes, content in zip(
            *(column.to_pylist() for column in batch.columns[1:])
        ):
            if buffered_bytes > chunk_bytes:
                chunk = _concat_segments(buffered)
                buffered = []
                buffered_bytes = 0
                is_complete = False
                yield chunk, is_complete
            planes = np.frombuffer(
                codec.decompress(planes, count * SEGMENT_DTYPE.itemsize), np.uint8
            )
            fields = (
                planes.reshape(SEGMENT_DTYPE.itemsize, count)
                .T.copy()
                .view(SEGMENT_DTYPE)
                .ravel()
            )
            data = np.frombuffer(codec.decompress(content, length), np.uint8)
            buffered.append(
                Segments(
                    fields, binary_array(data, lengths_to_offsets(fields["length"]))
                )
            )
            buffered_bytes += length + fields.nbytes
    if buffered:
        chunk, buffered = _concat_segments(buffered), []
        yield chunk, is_complete
