"""Contiguous UTF-8 buffers for batches of texts, with vectorised word splitting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seismark.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    uint64_view,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    pad_bytes,
    ranges,
    segment_sums,
)

BATCH_BYTES = 2 * 2**20
SPACE = 0x20

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most ``limit``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of ``text``, or a single oversized row."""
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), limit):
            yield batch[rows]


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]


class TextBuffer(NamedTuple):
    """Concatenated texts. Text ``i`` starts at ``offsets[i]`` in ``data`` and is followed by one space."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        data, offsets = flatten_strings(space_terminated)
        return cls(pad_bytes(data), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def ascii_lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def words(self) -> WordSpans:
        """Split on ASCII whitespace (space and U+0009 to U+000D)."""
        data = self.data[: self.offsets[-1]]
        return self._runs((data != SPACE) & ((data - np.uint8(9)) > 4))

    def terms(self) -> WordSpans:
        """Return the runs of ASCII letters, digits and non-ASCII characters."""
        data = self.data[: self.offsets[-1]]
        is_letter = ((data | np.uint8(32)) - np.uint8(ord("a"))) < 26
        return self._runs(is_letter | ((data - np.uint8(ord("0"))) < 10) | (data > 127))

    def _runs(self, word_mask: np.ndarray) -> WordSpans:
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        return WordSpans(
            self.data,
            starts,
            edges[1::2] - starts,
            np.searchsorted(starts, self.offsets),
        )


class WordSpans(NamedTuple):
    """Words as byte spans of ``data``. The words of text ``i`` start at word index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each word, computed over all of its bytes."""
        view = uint64_view(self.data)
        hashes = view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        chunk_offsets = 8 * ranges(1, chunk_counts)
        chunk_lengths = np.minimum(
            np.repeat(self.lengths[long_words], chunk_counts) - chunk_offsets, 8
        )
        chunks = (
            view[np.repeat(self.starts[long_words], chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(chunks) + chunk_offsets.astype(np.uint64)),
            lengths_to_offsets(chunk_counts),
        )
        return mix64(hashes + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_mask = covered(len(self.data), self.starts, self.starts + self.lengths)
        return binary_array(self.data[word_mask], lengths_to_offsets(self.lengths))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets into it."""
        offsets = lengths_to_offsets(self.lengths + 1)
        data = self.data[
            covered(len(self.data), self.starts, self.starts + self.lengths + 1)
        ]
        data[offsets[1:] - 1] = SPACE
        return data, offsets


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a length-``size`` mask of the positions inside the spans, which must be sorted and non-overlapping."""
    edges = np.column_stack([starts, ends]).ravel()
    in_span = np.arange(len(edges) + 1) % 2 == 1
    return np.repeat(in_span, np.diff(edges, prepend=0, append=size))
