"""Detect benchmark contamination in documents by approximate string matching with the q-gram lemma.

Texts are normalised to lowercase letters and digits. Each benchmark item is split into overlapping
*probes*. If a probe of m characters occurs with at most k edits, then at least m + 1 - q(k + 1) of its
q-grams occur unchanged, on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping diagonal bands, and only bands that reach this threshold are verified by alignment. The filter
has no false negatives within the edit budget. Items short enough to match approximately by chance are
instead matched exactly, at word boundaries.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    uint64_view,
    lengths_to_offsets,
    segment_ids,
    pad_bytes,
    ranges,
    find_runs,
)
from seismark.llm.frames import (
    iter_item_blocks,
    shared,
    unique_column_name,
    text_bytes,
    with_batch_columns,
    materialize,
)
from seismark.llm.texts import decode_strings
from seismark.operators.keys import join_lookup

Q = 8

_LEAK_SCHEMA = "struct<item_id: long, start: long, end: long, edits: int>"
_TABLE_BITS = 22
_BATCH_BYTES = 2**20
_HITS_AT_ONCE = 2**21
_BANDS_PER_BATCH = 2**12
_LOW_32_MASK = 0xFFFFFFFF

# Start and end code points of scripts written without spaces: Thai to Myanmar, Khmer, and kana and ideographs.
_UNSPACED_SCRIPT_RANGES = (
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x2E80,
    0xA000,
    0x20000,
    0x40000,
)


@dataclass(frozen=True)
class LeakCriteria:
    """Match thresholds: a leak is a probe of ``probe_chars`` alphanumerics with at most ``edit_percent`` percent edits.

    The stride between probes is a quarter of their length, and the last probe is aligned to the end of the
    item. A shorter item is a single probe. Items shorter than ``min_chars`` must match exactly and at word
    boundaries, where each character of a script without spaces counts as a word. There is no minimum item
    length, so filter out trivial items such as "yes" beforehand.
    """

    probe_chars: int = 80
    edit_percent: int = 10
    min_chars: int = 24

    def __post_init__(self) -> None:
        if (
            not Q <= self.min_chars <= self.probe_chars
            or not 0 <= self.edit_percent < 100 / Q
        ):
            raise ValueError(
                f"Need {Q} <= min_chars <= probe_chars, and fewer edits than one in {Q} characters"
            )

    def edits(self, length: np.ndarray) -> np.ndarray:
        return length * self.edit_percent // 100

    def gram_chars(self, length: np.ndarray) -> np.ndarray:
        """Return the largest q, up to ``Q``, that guarantees a shared q-gram for a probe of this length."""
        return np.minimum(length // (self.edits(length) + 1), Q)

    @property
    def stride(self) -> int:
        return self.probe_chars // 4

    @property
    def band(self) -> int:
        """The band stride in diagonals. Bands are twice this wide, so every match fits within one band."""
        return self.probe_chars * self.edit_percent // 100 + 1


class _NormalizedTexts(NamedTuple):
    """Case-folded alphanumeric code points, their positions in the original texts, and each text's offset."""

    codes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: LeakCriteria = LeakCriteria(),
    *,
    block_bytes: int = 4 * 2**20,
    text_column: str = "text",
) -> DataFrame:
    """Add ``leaks``, an array with one entry per ``benchmark`` item (``item_id``, ``text``) found in the document.

    Each entry has the item id, the code point span from the first matching probe to the end of the last, and
    the minimum ``edits`` of any probe. Documents and items with no letters or digits never match. Items are
    deduplicated, and items without an id are reported with a null id. Each document is processed independently.

    The benchmark is broadcast as text, one block at a time, in blocks whose measured size is ``block_bytes``.
    Each task builds its own index, using 16 bytes per character. Each additional block costs another pass
    over the documents but no additional memory.
    """
    spark = docs.sparkSession
    fold_table = _case_fold_table()
    text = text_bytes(text_column)
    items_df = benchmark.select(
        F.col("item_id").cast("long"), text_bytes("text").alias("text")
    ).distinct()

    def search_block(df: DataFrame, texts: Column, block: Broadcast) -> DataFrame:
        return with_batch_columns(
            df,
            f"leaks array<{_LEAK_SCHEMA}>",
            _LeakSearcher(block, overlap),
            texts,
            batch_bytes=_BATCH_BYTES,
        )

    # Rows may have no id, so matches from all but the last block use a hash of the text as the join key.
    last_block = None
    leak_dfs = []
    digest_col = unique_column_name(docs, "_digest")
    for items in iter_item_blocks(items_df, block_bytes):
        if last_block is not None:
            with shared(spark, last_block) as block:
                matched_df = search_block(
                    docs.select(text.alias("text")), F.col("text"), block
                ).filter("size(leaks) > 0")
                leaks = matched_df.select(
                    F.sha2("text", 256).alias(digest_col),
                    F.explode("leaks").alias("leak"),
                )
                leak_dfs.append(materialize(leaks.distinct(), "leaks"))
        last_block = items, fold_table
    if last_block is None:
        return docs.withColumn("leaks", F.array().cast(f"array<{_LEAK_SCHEMA}>"))
    result_df = search_block(docs, text, spark.sparkContext.broadcast(last_block))
    if not leak_dfs:
        return result_df.withColumn("leaks", F.sort_array("leaks"))
    json_col = unique_column_name(docs, "_earlier_leaks")
    lookup_df = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy(digest_col)
        .agg(F.to_json(F.collect_list("leak")).alias(json_col))
    )
    joined_df = join_lookup(
        result_df.withColumn(digest_col, F.sha2(text, 256)),
        lookup_df,
        [digest_col],
        "left",
    )
    leaks = F.concat(
        "leaks",
        F.from_json(F.coalesce(json_col, F.lit("[]")), f"array<{_LEAK_SCHEMA}>"),
    )
    return joined_df.withColumn("leaks", F.sort_array(leaks)).drop(digest_col, json_col)


def _case_fold_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 if it is not alphanumeric."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalnum() else 0
            for character in characters
        ],
        np.uint32,
    )


def _normalize_texts(texts: pa.Array, fold_table: np.ndarray) -> _NormalizedTexts:
    decoded = decode_strings(texts)
    folded = fold_table[np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)]
    alnum_indices = np.flatnonzero(folded)
    starts = lengths_to_offsets([len(text) for text in decoded])
    offsets = np.searchsorted(alnum_indices, starts)
    return _NormalizedTexts(
        folded[alnum_indices],
        alnum_indices - np.repeat(starts[:-1], np.diff(offsets)),
        offsets,
    )


def _qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Return a 31-bit hash of the q-gram at each position.

    Hash collisions, and characters with the same low byte, only add false-positive candidates.
    """
    qgrams = uint64_view(pad_bytes(codes.astype(np.uint8)))[: len(codes)] & np.uint64(
        256**q - 1
    )
    qgrams *= GOLDEN_GAMMA
    return (qgrams >> np.uint64(33)).view(np.int64)


class _LeakSearcher:
    """Searches batches of texts for one block of benchmark items, building the indexes lazily in each task."""

    def __init__(self, block: Broadcast, overlap: LeakCriteria):
        self._block, self._overlap = block, overlap

    @cached_property
    def _indexes(self) -> list[_ShortItemIndex | _QGramIndex]:
        items, fold_table = self._block.value
        codes, _, offsets = _normalize_texts(items["text"].combine_chunks(), fold_table)
        sizes, overlap = np.diff(offsets), self._overlap
        item_q = np.where(
            sizes < overlap.min_chars,
            0,
            overlap.gram_chars(np.minimum(sizes, overlap.probe_chars)),
        )
        qgram_indexes = (
            _QGramIndex(codes, offsets, item_q == q, q, overlap)
            for q in np.unique(item_q[item_q > 0]).tolist()
        )
        return [
            _ShortItemIndex(codes, offsets, (item_q == 0) & (sizes > 0)),
            *qgram_indexes,
        ]

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        items, fold_table = self._block.value
        normalized = _normalize_texts(texts, fold_table)
        leaks_by_row: list[dict[int, tuple[int, int, int]]] = [
            {} for _ in range(len(texts))
        ]
        for index in self._indexes:
            for columns in index.occurrences(normalized):
                for row, item, start, end, edits in zip(
                    *(column.tolist() for column in columns)
                ):
                    previous = leaks_by_row[row].get(item, (start, end, edits))
                    leaks_by_row[row][item] = (
                        min(start, previous[0]),
                        max(end, previous[1]),
                        min(edits, previous[2]),
                    )
        item_ids = items["item_id"]
        return {
            "leaks": [
                [(item_ids[item].as_py(), *leak) for item, leak in leaks.items()]
                for leaks in leaks_by_row
            ]
        }


class _ShortItemIndex:
    """Exact-match index of the items selected by ``item_mask``, grouped by length and sorted by normalised text."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, item_mask: np.ndarray):
        self._by_length, sizes = {}, np.diff(offsets)
        for length in np.unique(sizes[item_mask]).tolist():
            items = np.flatnonzero(sizes == length)
            patterns = _extract_substrings(codes, offsets[items], length)
            self._by_length[length] = np.sort(patterns), items[np.argsort(patterns)]

    def occurrences(self, texts: _NormalizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield exact whole-word matches as (row, item, start, end, edits) arrays."""
        if not self._by_length:
            return
        is_unspaced = (
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, texts.codes, "right") % 2 == 1
        )
        is_boundary = np.zeros(len(texts.codes) + 1 + max(self._by_length), bool)
        is_boundary[
            np.flatnonzero(
                (np.diff(texts.places) != 1) | is_unspaced[1:] | is_unspaced[:-1]
            )
            + 1
        ] = True
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[: len(texts.codes)])
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        for length, (patterns, items) in self._by_length.items():
            candidates = np.flatnonzero(
                is_boundary[starts + length]
                & (starts + length <= texts.offsets[rows + 1])
            )
            if len(candidates):
                substrings = _extract_substrings(
                    texts.codes, starts[candidates], length
                )
                left, right = (
                    np.searchsorted(patterns, substrings, side)
                    for side in ("left", "right")
                )
                matches = np.repeat(candidates, right - left)
                span = (
                    texts.places[starts[matches]],
                    texts.places[starts[matches] + length - 1] + 1,
                )
                yield rows[matches], items[
                    ranges(left, right - left)
                ], *span, np.zeros_like(matches)


def _extract_substrings(
    codes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return sliding_window_view(codes, length)[starts].view(f"U{length}").ravel()


class _QGramIndex:
    """Sorted index of the items selected by ``item_mask``, with one packed ``hash << 32 | position`` per q-gram."""

    def __init__(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        item_mask: np.ndarray,
        q: int,
        overlap: LeakCriteria,
    ):
        self._codes = codes
        self._offsets = offsets
        self._q = q
        self._overlap = overlap
        sizes = np.diff(offsets)
        self._item = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._lengths = np.minimum(sizes, overlap.probe_chars)
        self._needed = self._lengths + 1 - q * (overlap.edits(self._lengths) + 1)
        positions = ranges(offsets[:-1][item_mask], sizes[item_mask] - q + 1)
        self._entries = _qgram_hashes(codes, q)[positions]
        self._occupied = np.zeros(2**_TABLE_BITS, bool)
        self._occupied[self._entries >> 31 - _TABLE_BITS] = True
        self._entries <<= 32
        self._entries |= positions
        self._entries.sort()

    def occurrences(self, texts: _NormalizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield approximate matches as (row, item, start, end, edits) arrays."""
        for text_positions, block_positions in self._hits(texts.codes):
            probes, diagonals = self._promising_bands(text_positions, block_positions)
            for i in range(0, len(probes), _BANDS_PER_BATCH):
                probe = probes[i : i + _BANDS_PER_BATCH]
                diagonal = diagonals[i : i + _BANDS_PER_BATCH]
                item = self._item[probe]
                row, band, *span = _align_probes(
                    texts,
                    self._codes,
                    probe,
                    self._lengths[item],
                    diagonal,
                    self._overlap,
                )
                yield row, item[band], *span

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and block positions of shared q-grams, in chunks that overlap by the span of one match."""
        hashes = _qgram_hashes(codes, self._q)
        positions = np.flatnonzero(self._occupied[hashes >> 31 - _TABLE_BITS])
        # Sort the lookups for CPU cache locality.
        queries = np.sort(hashes[positions] << 32 | np.arange(len(positions)))
        entry_starts, counts = np.empty((2, len(positions)), np.int64)
        entry_starts[queries & _LOW_32_MASK] = np.searchsorted(
            self._entries, queries & ~_LOW_32_MASK
        )
        counts[queries & _LOW_32_MASK] = np.searchsorted(
            self._entries, queries | _LOW_32_MASK
        )
        counts -= entry_starts

        hit_offsets = lengths_to_offsets(counts)
        span = self._overlap.probe_chars + self._overlap.band
        start = 0
        while start < len(positions):
            next_start = max(
                start + 1,
                np.searchsorted(
                    hit_offsets, hit_offsets[start] + _HITS_AT_ONCE, "right"
                )
                - 1,
            )
            chunk = slice(
                start,
                np.searchsorted(positions, positions[next_start - 1] + span, "right"),
            )
            yield np.repeat(positions[chunk], counts[chunk]), self._entries[
                ranges(entry_starts[chunk], counts[chunk])
            ] & _LOW_32_MASK
            start = next_start

    def _promising_bands(
        self, text_positions: np.ndarray, block_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe's start in the block and in the text for each band that passes the q-gram filter.

        The text position is on the band's first diagonal. Hits are counted per item first, and only those
        in a passing band are then counted per probe.
        """
        overlap = self._overlap
        item = self._item[block_positions].astype(np.int64)
        diagonal_bin = (
            text_positions - block_positions + len(self._codes)
        ) // overlap.band
        item_bands = self._full_bands(item << 32 | diagonal_bin, lambda items: items)
        is_candidate = np.zeros(len(self._lengths), bool)
        is_candidate[item_bands >> 32] = True
        hits = np.flatnonzero(is_candidate[item])
        hits = hits[
            np.isin(item[hits] << 32 | diagonal_bin[hits], [item_bands, item_bands + 1])
        ]

        item = item[hits, None]
        position = block_positions[hits, None]
        first_probe = self._offsets[item]
        last_probe = self._offsets[item + 1] - self._lengths[item]
        lookback = overlap.stride * np.arange(overlap.probe_chars // overlap.stride + 1)
        strided_probes = position - (position - first_probe) % overlap.stride - lookback
        probes = np.hstack(
            [np.where(strided_probes < last_probe, strided_probes, -1), last_probe]
        )
        contains_hit = (
            (first_probe <= probes)
            & (probes <= position)
            & (position + self._q <= probes + self._lengths[item])
        )
        probe_bands = self._full_bands(
            (probes << 32 | diagonal_bin[hits, None])[contains_hit],
            lambda starts: self._item[starts],
        )
        return probe_bands >> 32, (probe_bands >> 32) + (
            probe_bands & _LOW_32_MASK
        ) * overlap.band - len(self._codes)

    def _full_bands(
        self, keys: np.ndarray, get_item: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the distinct keys whose diagonal bin, together with the next bin, reaches the hit threshold.

        Each key is one hit, with an item or probe in its upper 32 bits and a diagonal bin in its lower 32.
        """
        keys = np.sort(keys)
        run_starts, counts = find_runs(changes(keys))
        keys = keys[run_starts]
        counts[:-1] += counts[1:] * (np.diff(keys) == 1)
        return keys[counts >= self._needed[get_item(keys >> 32)]]


def _align_probes(
    texts: _NormalizedTexts,
    codes: np.ndarray,
    probe: np.ndarray,
    lengths: np.ndarray,
    diagonal: np.ndarray,
    overlap: LeakCriteria,
) -> tuple[np.ndarray, ...]:
    """Verify candidate probes, which are slices of ``codes``, by banded edit distance.

    Returns (row, band, start, end, edits) arrays for the probes that align in full within their edit budget.
    """
    max_edits = overlap.edits(lengths)
    # The alignment can deviate from the diagonals of its q-grams by up to the edit budget.
    origin = diagonal - overlap.band
    width = 4 * overlap.band

    # A band that crosses a text boundary is aligned against each text it overlaps.
    row_bounds = (
        np.searchsorted(texts.offsets, [origin, origin + width + lengths], "right") - 1
    )
    first_row, last_row = np.clip(row_bounds, 0, len(texts.offsets) - 2)
    row = ranges(first_row, last_row - first_row + 1)
    band = segment_ids(last_row - first_row + 1)
    probe = probe[band]
    origin = origin[band]
    lengths = lengths[band]
    max_edits = max_edits[band]
    text_start = texts.offsets[row]
    text_end = texts.offsets[row + 1]
    positions = origin + np.arange(width + overlap.probe_chars)[:, None]
    windows = np.where(
        (positions >= text_start) & (positions < text_end),
        texts.codes.take(positions, mode="clip"),
        0,
    )

    # Each dynamic programming cell stores ``edits * width`` plus the diagonal on which its alignment started.
    gap_costs = (np.arange(width, dtype=np.int32) * width)[:, None]
    cells = np.repeat(np.arange(width, dtype=np.int32)[:, None], len(row), axis=1)
    final_cells = cells.copy()
    for step in range(int(lengths.max())):
        next_cells = cells + (
            windows[step : step + width] != codes.take(probe + step, mode="clip")
        ) * np.int32(width)
        np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
        cells = np.minimum.accumulate(next_cells - gap_costs, axis=0) + gap_costs
        final_cells[:, lengths == step + 1] = cells[:, lengths == step + 1]

    edits, start_diagonal = np.divmod(final_cells.min(axis=0), width)
    is_match = edits <= max_edits
    start = np.clip(origin + start_diagonal, text_start, text_end - 1)[is_match]
    end = np.clip(
        origin + final_cells.argmin(axis=0) + lengths - 1, text_start, text_end - 1
    )[is_match]
    return (
        row[is_match],
        band[is_match],
        texts.places[start],
        texts.places[end] + 1,
        edits[is_match],
    )
