"""Exact deduplication of word windows using super-k-mer partitioning.

A window's *minimiser* is its word n-gram with the smallest hash. It depends only on the window's
content, so identical windows have the same minimiser. Consecutive windows usually share one, and each
such run (a *super-k-mer*) is shuffled to the minimiser's bucket as a single string. Each word is thus
shuffled about three times instead of once per window that contains it. Within a bucket, sorting groups
identical windows. Hashes are used only for partitioning; windows are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    binary_array,
    changes,
    flatten_strings,
    minimisers,
    mix64,
    multikey_quicksort,
    lengths_to_offsets,
    segment_ids,
    pad_bytes,
    ranges,
    find_runs,
    copy_slices,
    segment_sums,
    window_hashes,
)
from seismark.llm.frames import (
    join_doc_column,
    select_id_and_text,
    deduplicate_by_id,
    unique_column_name,
    text_bytes,
    with_batch_columns,
)
from seismark.llm.repeats import (
    BUCKET_BYTES,
    Segments,
    WindowMatches,
    bucket_count,
    is_later_occurrence,
    find_repeated_spans,
    build_span_lists,
    merge_span_lists,
)
from seismark.llm.texts import SPACE, TextBuffer, WordSpans, bounded_slices, covered

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"
_OPEN_BYTES = 16 * 2**20


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 20,
    *,
    minimiser: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower position in the same
    document. Windows are matched against the original input, and texts shorter than ``window`` words have
    nothing removed. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal runs, as zero-based,
    end-exclusive word indices) and ``kept_text`` (the remaining words, joined by single spaces). Rows that
    share an id are treated as one document, and rows with a null id have nothing removed.

    ``minimiser`` is the minimiser length in words and ``bucket_bytes`` is the text size per bucket.
    Neither affects the result.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("A window and a minimiser need at least one word")
    docs = deduplicate_by_id(docs, id_column, text_column)
    texts = select_id_and_text(docs, id_column, text_column)
    buckets = bucket_count(
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, bucket_bytes
    )
    spans = find_repeated_spans(
        texts,
        partial(
            _super_kmers,
            window=window,
            minimiser=min(minimiser, window),
            buckets=buckets,
        ),
        partial(_find_duplicate_windows, window=window),
        window=window,
        within_documents=True,
        buckets=buckets,
        bucket_bytes=bucket_bytes,
    )
    spans_column = unique_column_name(docs, "_spans")
    joined_df = join_doc_column(docs, id_column, spans, "spans", spans_column)
    return with_batch_columns(
        joined_df,
        _RESULT_SCHEMA,
        _drop_words,
        text_bytes(text_column),
        F.col(spans_column),
    ).drop(spans_column)


def _super_kmers(
    ids: np.ndarray, texts: pa.Array, window: int, minimiser: int, buckets: int
) -> tuple[Segments, np.ndarray]:
    words = TextBuffer.of(texts).words()
    counts = np.maximum(words.counts - window + 1, 0)
    window_starts = ranges(words.offsets[:-1], counts)
    doc_index = segment_ids(counts)
    hashes = window_hashes(words.hashes(), minimiser)
    minimiser_positions = minimisers(hashes, window - minimiser + 1)[window_starts]
    run_starts, window_counts = find_runs(changes(minimiser_positions))
    first_word = window_starts[run_starts]
    doc_index = doc_index[run_starts]

    # Minimiser hashes are biased towards small values, so rehash them to avoid bucket skew.
    partition_key = mix64(hashes[minimiser_positions[run_starts]])
    data, offsets = words.spaced()
    content = copy_slices(
        data,
        offsets[first_word],
        offsets[first_word + window_counts + window - 1] - offsets[first_word],
    )
    start = first_word - words.offsets[doc_index]
    anchor = partition_key >> np.uint64(32)
    segments = Segments.of(
        content,
        doc_id=ids[doc_index],
        start=start,
        windows=window_counts,
        anchor=anchor,
    )
    return segments, (partition_key % np.uint64(buckets)).astype(np.int64)


def _find_duplicate_windows(
    strands: Segments, whole: bool, window: int
) -> Iterator[WindowMatches]:
    """Sort a bucket's windows as word id sequences and report all but the earliest of each group as duplicates."""
    if whole:
        _, anchor_index, counts = np.unique(
            strands.fields["anchor"], return_inverse=True, return_counts=True
        )
        strands = strands.take(np.flatnonzero(counts[anchor_index] > 1))
    data, offsets = flatten_strings(strands.content)
    word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    word_ids = binary_array(data, word_offsets).dictionary_encode().indices.to_numpy()

    window_counts = strands.fields["windows"]
    window_starts = ranges(np.searchsorted(word_offsets, offsets[:-1]), window_counts)
    order, lcp = multikey_quicksort(
        pad_bytes(word_ids.view(np.uint8)), 4 * window_starts, 4 * window
    )
    doc_id = np.repeat(strands.fields["doc_id"], window_counts)[order]
    start = ranges(strands.fields["start"], window_counts)[order]
    is_duplicate = is_later_occurrence(
        np.cumsum(lcp < 4 * window), doc_id, start, within_documents=True
    )
    yield WindowMatches(doc_id[is_duplicate], start[is_duplicate])

    if not whole:
        doc_id = doc_id[~is_duplicate]
        start = start[~is_duplicate]
        window_starts = window_starts[order][~is_duplicate]
        byte_starts = word_offsets[window_starts]
        lengths = word_offsets[window_starts + window] - word_offsets[window_starts]
        for rows in bounded_slices(lengths, _OPEN_BYTES):
            yield WindowMatches(
                doc_id[rows],
                start[rows],
                copy_slices(data, byte_starts[rows], lengths[rows]),
            )


def _drop_words(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    words = TextBuffer.of(texts).words()
    rows, starts, ends = merge_span_lists(spans)
    keep_mask = ~covered(
        len(words.starts), words.offsets[rows] + starts, words.offsets[rows] + ends
    )
    kept_counts = segment_sums(keep_mask, words.offsets)
    kept_words = WordSpans(
        words.data,
        words.starts[keep_mask],
        words.lengths[keep_mask],
        lengths_to_offsets(kept_counts),
    )
    data, offsets = kept_words.spaced()
    bounds = offsets[kept_words.offsets]
    kept_texts = [
        data[start:end].tobytes()[:-1] for start, end in zip(bounds, bounds[1:])
    ]
    return {
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "removed_spans": build_span_lists(len(texts), rows, starts, ends),
        "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
    }
