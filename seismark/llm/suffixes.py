"""Exact cross-document deduplication of byte substrings using a range-partitioned suffix array.

The suffix array is sparse. Based only on its content, each window selects one suffix whose first
``PREFIX_BYTES`` bytes lie inside it, so identical windows select suffixes with the same prefix. About
one suffix in twenty is selected, and each is shuffled with the bytes of the windows that selected it.

Sampled splitters range-partition the suffixes by prefix, and each range is sorted with multikey
quicksort. A suffix's longest common prefix (LCP) with its neighbours determines which of its windows
may occur elsewhere, and only those candidates are sorted and compared in full. Splitters can divide a
frequent prefix between ranges, so windows at both ends of each range are also compared across boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    changes,
    uint64_view,
    flatten_strings,
    minimisers,
    mix64,
    multikey_quicksort,
    lengths_to_offsets,
    pad_bytes,
    ranges,
    find_runs,
    copy_slices,
)
from seismark.llm.frames import (
    join_doc_column,
    select_id_and_text,
    deduplicate_by_id,
    unique_column_name,
    text_bytes,
    with_batch_columns,
    materialize,
)
from seismark.llm.repeats import (
    BUCKET_BYTES,
    Segments,
    WindowMatches,
    bucket_count,
    is_later_occurrence,
    mark_duplicate_segments,
    find_repeated_spans,
    build_span_lists,
    merge_span_lists,
)
from seismark.llm.texts import TextBuffer, bounded_slices, covered, rebatch_by_bytes
from seismark.operators.ordering import number_rows

PREFIX_BYTES = 12

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
_KEY_DTYPE = np.dtype([("head", ">u8"), ("tail", ">u4"), ("salt", ">u4")])
_SAMPLES_PER_BUCKET = 128
_POSITIONS_PER_BATCH = 2**16
_WINDOWS_AT_ONCE = 2**17


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Matches may overlap, never span documents, and are found in the original input. Texts shorter than
    ``min_bytes`` and texts that only repeat themselves have nothing removed. Adds ``n_bytes``, ``n_removed``,
    ``removed_spans`` (maximal runs, as end-exclusive byte offsets) and ``kept_bytes``, which is binary
    because a span boundary can fall inside a multi-byte character. Rows that share an id are treated as
    one document, and rows with a null id have nothing removed.

    ``bucket_bytes`` is the text size per range and does not affect the result.
    """
    if min_bytes < PREFIX_BYTES:
        raise ValueError(f"Matches must be at least {PREFIX_BYTES} bytes long")
    docs = deduplicate_by_id(docs, id_column, text_column)
    texts = select_id_and_text(docs, id_column, text_column)
    splitters = _sample_range_bounds(texts, min_bytes, bucket_bytes)
    spans = find_repeated_spans(
        texts,
        partial(_range_partition_suffixes, window=min_bytes, splitters=splitters),
        partial(_compare_suffixes, window=min_bytes),
        window=min_bytes,
        within_documents=False,
        buckets=len(splitters) + 1,
        bucket_bytes=bucket_bytes,
    )
    spans_column = unique_column_name(docs, "_spans")
    joined_df = join_doc_column(docs, id_column, spans, "spans", spans_column)
    return with_batch_columns(
        joined_df,
        _RESULT_SCHEMA,
        _drop_bytes,
        text_bytes(text_column),
        F.col(spans_column),
    ).drop(spans_column)


def _sample_range_bounds(
    texts: DataFrame, window: int, bucket_bytes: int
) -> np.ndarray:
    """Sample 16-byte keys that split the suffixes into at most ``MOST_BUCKETS`` evenly sized ranges."""
    num_docs, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_buckets = bucket_count(total_bytes or 0, bucket_bytes)
    if num_buckets == 1:
        return np.zeros(0, f"S{_KEY_DTYPE.itemsize}")
    target_samples = _SAMPLES_PER_BUCKET * num_buckets
    fraction = min(1.0, target_samples / num_docs)
    estimated_suffixes = fraction * total_bytes * 2 / (window - PREFIX_BYTES + 2)
    stride = max(1, int(estimated_suffixes / target_samples))

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            segments, keys = _select_suffixes(
                batch["doc_id"].to_numpy(), batch["text"], window
            )
            # Duplicates in later documents are not shuffled, so exclude them from the sample too.
            is_shuffled = ~mark_duplicate_segments(segments, within_documents=False)
            sample_hashes = mix64(
                mix64(segments.fields["doc_id"])
                + segments.fields["start"].astype(np.uint64)
            )
            sampled_keys = keys[is_shuffled & (sample_hashes % np.uint64(stride) == 0)]
            offsets = np.arange(len(sampled_keys) + 1) * _KEY_DTYPE.itemsize
            yield pa.record_batch(
                {
                    "key": binary_array(sampled_keys.view(np.uint8), offsets).cast(
                        pa.binary()
                    )
                }
            )

    ranked_df = number_rows(
        materialize(
            texts.sample(fraction, seed=0).mapInArrow(sample_keys, "key binary"),
            "leads",
        ),
        ["key"],
    )
    step = ranked_df.count() // num_buckets + 1
    splitters = (
        ranked_df.filter(F.col("position") % step == 0).select("key").toArrow()["key"]
    )
    return np.unique(
        np.frombuffer(b"".join(splitters.to_pylist()), f"S{_KEY_DTYPE.itemsize}")
    )


def _select_suffixes(
    ids: np.ndarray, column: pa.Array, window: int
) -> tuple[Segments, np.ndarray]:
    """Return one segment per selected suffix, which starts at its byte ``anchor``, and the salted prefix keys."""
    texts = TextBuffer.of(column)
    view = uint64_view(texts.data)
    num_candidates = window - PREFIX_BYTES + 1
    num_positions = max(int(texts.offsets[-1]) - window, 0)
    suffix_starts = np.zeros(num_positions, np.uint32)
    for batch_start in range(0, num_positions, _POSITIONS_PER_BATCH):
        batch_end = (
            min(batch_start + _POSITIONS_PER_BATCH, num_positions) + num_candidates - 1
        )
        hashes = mix64(
            view[batch_start:batch_end] * GOLDEN_GAMMA
            + view[batch_start + PREFIX_BYTES - 8 : batch_end + PREFIX_BYTES - 8]
        )
        suffix_starts[batch_start : batch_start + _POSITIONS_PER_BATCH] = minimisers(
            hashes, num_candidates
        ) + np.uint32(batch_start)

    # Split segments where the selected suffix changes, and where windows start or stop fitting inside a text.
    has_window = texts.lengths >= window
    valid_starts = texts.offsets[:-1][has_window]
    valid_ends = texts.offsets[1:][has_window] - window
    is_run_start = changes(suffix_starts)
    is_run_start[valid_starts] = is_run_start[
        valid_ends[valid_ends < num_positions]
    ] = True
    run_starts, window_counts = find_runs(is_run_start)
    is_valid = covered(num_positions, valid_starts, valid_ends)[run_starts]
    run_starts = run_starts[is_valid]
    window_counts = window_counts[is_valid]
    doc_index = np.searchsorted(texts.offsets, run_starts, "right") - 1
    suffix_starts = suffix_starts[run_starts]

    keys = np.zeros(len(run_starts), _KEY_DTYPE)
    prefixes = uint64_view(texts.data, ">")
    keys["head"], keys["tail"], keys["salt"] = (
        prefixes[suffix_starts],
        prefixes[suffix_starts + PREFIX_BYTES - 8],
        mix64(ids)[doc_index],
    )
    content = copy_slices(texts.data, run_starts, window_counts + window - 1)
    start = run_starts - texts.offsets[doc_index]
    anchor = suffix_starts - run_starts
    return Segments.of(
        content,
        doc_id=ids[doc_index],
        start=start,
        windows=window_counts,
        anchor=anchor,
    ), keys.view(f"S{_KEY_DTYPE.itemsize}")


def _range_partition_suffixes(
    ids: np.ndarray, texts: pa.Array, window: int, splitters: np.ndarray
) -> tuple[Segments, np.ndarray]:
    segments, keys = _select_suffixes(ids, texts, window)
    return segments, np.searchsorted(splitters, keys)


def _compare_suffixes(
    strands: Segments, whole: bool, window: int
) -> Iterator[WindowMatches]:
    if not len(strands.fields):
        return
    data, offsets = flatten_strings(strands.content)
    data = pad_bytes(data, window)
    # Comparisons can read past the end of a suffix's segment, which can only overestimate the LCP.
    order, lcp = multikey_quicksort(
        data, offsets[:-1] + strands.fields["anchor"], window
    )
    fields = strands.fields[order]
    offsets = offsets[order]
    group_starts, group_sizes = find_runs(lcp < PREFIX_BYTES)
    group_ids = np.repeat(np.arange(len(group_starts)), group_sizes)
    at_boundary = (group_ids == 0) | (group_ids == group_ids[-1]) | (not whole)

    # Window j of a segment contains the first j + window - anchor bytes of the suffix.
    max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    candidate_counts = np.clip(
        max_lcp + fields["anchor"] - window + 1, 0, fields["windows"]
    )
    counts = np.where(at_boundary, fields["windows"], candidate_counts)

    bounds = np.append(group_starts, len(fields))
    for groups in bounded_slices(
        np.add.reduceat(counts, group_starts), _WINDOWS_AT_ONCE
    ):
        end = bounds[groups.stop]
        chunks = list(
            bounded_slices(counts[bounds[groups.start] : end], _WINDOWS_AT_ONCE)
        )
        for chunk in chunks:
            rows = np.arange(chunk.start, chunk.stop) + bounds[groups.start]
            segment_index = np.repeat(rows, counts[rows])
            window_index = ranges(0, counts[rows])
            window_order, window_lcp = multikey_quicksort(
                data, offsets[segment_index] + window_index, window
            )
            segment_index = segment_index[window_order]
            window_index = window_index[window_order]
            doc_id = fields["doc_id"][segment_index]
            start = fields["start"][segment_index] + window_index
            is_duplicate = is_later_occurrence(
                np.cumsum(window_lcp < window), doc_id, start, within_documents=False
            )
            yield WindowMatches(doc_id[is_duplicate], start[is_duplicate])

            unresolved = np.flatnonzero(
                ~is_duplicate & (at_boundary[segment_index] | (len(chunks) > 1))
            )
            content = copy_slices(
                data,
                (offsets[segment_index] + window_index)[unresolved],
                np.full(len(unresolved), window),
            )
            yield WindowMatches(doc_id[unresolved], start[unresolved], content)


def _drop_bytes(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    data, offsets = flatten_strings(texts)
    rows, starts, ends = merge_span_lists(spans)
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    kept_bytes = data[~covered(len(data), offsets[rows] + starts, offsets[rows] + ends)]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": removed_counts,
        "removed_spans": build_span_lists(len(texts), rows, starts, ends),
        "kept_bytes": binary_array(
            kept_bytes, lengths_to_offsets(np.diff(offsets) - removed_counts)
        ),
    }
