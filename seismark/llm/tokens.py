"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismark.llm.arrays import (
    binary_array,
    flatten_strings,
    lengths_to_offsets,
    segment_ids,
    ranges,
)
from seismark.llm.frames import text_bytes
from seismark.llm.texts import decode_strings, rebatch_by_bytes

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_BATCH_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 32 * 2**20
_SPANS_PER_CALL = 2**12


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_WHITESPACE_MASK = _byte_mask(" \t\n\r")
_VISIBLE_MASK = _byte_mask(string.ascii_letters + string.digits + string.punctuation)


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text produces only that id.
    Only documents longer than ``capacity`` are split; every piece is full except possibly the first.
    ``ids`` holds little-endian uint32 values. Each input row is a separate document, even if its id is null
    or duplicated, and other columns are dropped. The tokenizer is broadcast, so executors do not need its file.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values between tasks, so the encoder and its cache are reused.
        if "encoder" not in broadcast_state.value:
            # Each Spark task gets one core, so the tokenizer's own threads would only contend for it.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            yield _pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class CachingEncoder:
    """Tokenizer wrapper that produces the same ids while encoding each distinct word only once.

    A plain byte-level tokenizer always starts a new token between certain pairs of ASCII characters,
    regardless of context. Texts are split at those boundaries, and the ids of the resulting spans are
    stored in a size-limited cache. With any other tokenizer, each text is encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_cut, self._opens = _find_safe_boundaries(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = flatten_strings(texts)
        span_offsets = self._cuts(data, text_offsets)
        spans = binary_array(data, span_offsets).dictionary_encode()
        cache_indices = self._remember(spans.dictionary)
        ids = (
            pa.LargeListArray.from_arrays(self._offsets, self._ids)
            .take(cache_indices)
            .take(spans.indices)
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(span_offsets, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # The last whitespace character before a word is never merged with the preceding whitespace.
        is_leading_space = _WHITESPACE_MASK[data[:-1]] & self._opens[data[1:]]
        is_leading_space[
            text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1
        ] = False
        is_boundary[: len(is_leading_space)] |= is_leading_space
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _remember(self, spans: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``spans``, encoding and caching any misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(spans), -1)
        span_indices = (
            pc.index_in(self._known, value_set=spans).fill_null(-1).to_numpy()
        )
        cache_indices[span_indices[span_indices >= 0]] = np.flatnonzero(
            span_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        # Arrow would otherwise retain memory from its hash tables and from this worker's earlier tasks.
        pa.default_memory_pool().release_unused()
        new_spans = spans.take(misses)
        encoded_batches = []
        for start in range(0, len(new_spans), _SPANS_PER_CALL):
            batch = decode_strings(new_spans[start : start + _SPANS_PER_CALL])
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        id_lists = pa.chunked_array(encoded_batches, _TOKEN_IDS_TYPE).combine_chunks()
        self._known = pa.concat_arrays([self._known, new_spans])
        self._ids = np.concatenate([self._ids, id_lists.flatten().to_numpy()])
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + id_lists.offsets.to_numpy()[1:]]
        )
        return cache_indices


def _find_safe_boundaries(definition: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the byte pairs this tokenizer always splits and the bytes guaranteed to start a word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    special_bytes = list("".join(token["content"] for token in added_tokens).encode())
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or is_context_sensitive
        or _WHITESPACE_MASK[special_bytes].any()
        or definition.get("normalizer")
    ):
        return np.zeros(2**16, bool), np.zeros(256, bool)
    # Special tokens are extracted before pre-tokenization, so boundaries around their characters are not guaranteed.
    punctuation_mask = _byte_mask(string.punctuation)
    word_start_mask = _VISIBLE_MASK.copy()
    punctuation_mask[special_bytes] = word_start_mask[
        [token["content"].encode()[0] for token in added_tokens]
    ] = False
    pairs = (
        (_VISIBLE_MASK, _WHITESPACE_MASK),
        (_byte_mask("\t\n\r"), word_start_mask),
        (_byte_mask(string.ascii_letters), punctuation_mask),
    )
    return np.any([np.outer(*pair) for pair in pairs], axis=0).ravel(), word_start_mask


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_index = segment_ids(piece_counts)
    piece = ranges(0, piece_counts)
    first_length = (token_counts - (piece_counts - 1) * capacity)[doc_index]
    length = np.where(piece == 0, first_length, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece.astype(np.int32),
            "start": np.where(piece == 0, 0, first_length + (piece - 1) * capacity),
            "length": length,
            "ids": binary_array(
                ids.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(length)
            ).cast(pa.binary()),
        }
    )
