"""Word shingle sets and a global shingle ordering that puts the rarest first."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seismark.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
    window_hashes,
)
from seismark.llm.texts import TextBuffer, rebatch_by_bytes

CELL_BITS = 22

_CELLS_PER_ROW = 2**14
_LEVEL_SHIFT = np.uint64(56)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle fingerprints, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle of
    all its words, and a text with no words produces none.
    """
    words = TextBuffer.of(texts).ascii_lower().words()
    # Zero-pad each text's word hashes so that a short text still fills one shingle.
    padded_offsets = words.offsets + (width - 1) * np.arange(len(words.offsets))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shingles = sort_segments(
        window_hashes(hashes, width)[ranges(padded_offsets[:-1], counts)], offsets
    )
    distinct_mask = changes(shingles, segment_ids(counts))
    return shingles[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, offsets)
    )


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort the values between consecutive offsets, in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    return values


def compute_rarity_levels(
    texts: DataFrame, width: int, cell_bits: int = CELL_BITS
) -> np.ndarray:
    """Count shingles in ``2 ** cell_bits`` hash cells and quantise each count to a one-byte level.

    Each count includes hash collision noise, which is similar across cells. The level grows with the
    logarithm of the count above that noise floor. The table size depends only on ``cell_bits``; more
    cells help distinguish rare shingles in a larger corpus.
    """
    num_cells = 2**cell_bits
    row_width = min(num_cells, _CELLS_PER_ROW)

    def serialize_counts(counts_by_part: dict[int, np.ndarray]) -> pa.RecordBatch:
        compressed = [
            pa.compress(counts, "zstd", asbytes=True)
            for counts in counts_by_part.values()
        ]
        return pa.record_batch(
            {
                "part": pa.array(list(counts_by_part), pa.int32()),
                "counts": pa.array(compressed, pa.binary()),
            }
        )

    def deserialize_counts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for part, compressed in zip(
            batch["part"].to_pylist(), batch["counts"].to_pylist()
        ):
            yield part, np.frombuffer(
                pa.decompress(compressed, 8 * row_width, "zstd"), np.int64
            )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in rebatch_by_bytes(batches):
            np.add.at(
                counts,
                _cell_indices(shingle_sets(batch["text"], width)[0], num_cells),
                1,
            )
        yield serialize_counts(
            {
                part: row
                for part, row in enumerate(counts.reshape(-1, row_width))
                if row.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(row_width, np.int64))
        for batch in batches:
            for part, counts in deserialize_counts(batch):
                totals[part] += counts
        yield serialize_counts(totals)

    schema = "part int, counts binary"
    count_table = np.zeros((num_cells // row_width, row_width), np.int64)
    totals_df = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .repartition("part")
        .mapInArrow(merge_counts, schema)
    )
    for batch in totals_df.toArrow().to_batches():
        for part, counts in deserialize_counts(batch):
            count_table[part] = counts
    denoised_counts = np.maximum(
        count_table.ravel() - np.quantile(count_table, 0.01, method="lower"), 0
    )
    return np.minimum(
        np.round(6 * np.log2(1 + denoised_counts.astype(np.float32))), 127
    ).astype(np.uint8)


def rank_by_rarity(
    shingles: np.ndarray, offsets: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Encode each set as ascending positive tokens: the level in the top byte, the fingerprint in the rest."""
    tokens = (
        levels[_cell_indices(shingles, len(levels))].astype(np.uint64) << _LEVEL_SHIFT
    )
    tokens |= mix64(shingles + GOLDEN_GAMMA) >> np.uint64(8)
    return sort_segments(tokens.view(np.int64), offsets)


def _cell_indices(shingles: np.ndarray, num_cells: int) -> np.ndarray:
    return (shingles & np.uint64(num_cells - 1)).astype(np.intp)
