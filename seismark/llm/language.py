"""Language identification using averaged hashed-subword embeddings and a linear softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample. Its confidence is then
calibrated by text length on a holdout split of that sample, which also determines the confidence
threshold below which predictions are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    binary_array,
    uint64_view,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    pad_bytes,
    ranges,
    segment_sums,
)
from seismark.llm.frames import with_batch_columns
from seismark.llm.texts import SPACE, TextBuffer, bounded_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_SIZES = (2, 3, 4, 6)
_BUCKETS = 2**16
_DIMENSIONS = 16
_EXCERPT_CHARS = 400
_VALUES_PER_BATCH = 2**22

# Confidence barely improves beyond this many words, and calibration examples never exceed this length.
_CONFIDENT_WORD_COUNT = 48


class _Subwords(NamedTuple):
    """The dictionary-encoded words of each text, and the subword hash buckets of each distinct word."""

    words: np.ndarray
    word_offsets: np.ndarray
    buckets: np.ndarray
    bucket_offsets: np.ndarray

    def of_words(self, start: int, end: int) -> np.ndarray:
        words = self.words[start:end]
        return self.buckets[
            ranges(
                self.bucket_offsets[words],
                self.bucket_offsets[words + 1] - self.bucket_offsets[words],
            )
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Bucket embeddings, softmax weights and calibration, which multiplies logits by ``scale * words ** power``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    power: float = 0.0
    min_confidence: float = 0.0

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the predicted ``language``, its ``confidence``, and a ``rejected`` flag for low-confidence predictions.

        Null texts and texts with no letters are labelled ``und`` with confidence 0 and rejected, as is every
        text if the model has no languages. Ties are broken by language name. Rows are scored independently.
        """
        class_names = np.array([*self.languages, UNDETERMINED], object)

        def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            class_ids = np.full(len(texts), len(self.languages))
            confidence = np.zeros(len(texts))
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            if self.languages and has_letters.any():
                subwords = _extract_subwords(texts.filter(has_letters))
                probs = self._chances(
                    self._averaged(subwords) @ self.weights,
                    np.diff(subwords.word_offsets),
                )
                class_ids[has_letters], confidence[has_letters] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            rejected = (class_ids == len(self.languages)) | (
                confidence < self.min_confidence
            )
            return {
                "language": class_names[class_ids],
                "confidence": confidence,
                "rejected": rejected,
            }

        return with_batch_columns(
            docs,
            "language string, confidence double, rejected boolean",
            predict_batch,
            _valid_text(text_column),
        )

    def _averaged(self, subwords: _Subwords) -> np.ndarray:
        """Return the mean subword embedding of each text. Subwords are summed only once per distinct word."""
        word_embeddings = _sum_embeddings(
            self.embeddings, subwords.buckets, subwords.bucket_offsets
        )
        counts = segment_sums(
            np.diff(subwords.bucket_offsets)[subwords.words], subwords.word_offsets
        )
        return (
            _sum_embeddings(word_embeddings, subwords.words, subwords.word_offsets)
            / np.maximum(counts, 1)[:, None]
        )

    def _chances(self, logits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * self.scale
            * np.clip(word_counts, 1, _CONFIDENT_WORD_COUNT)[:, None] ** self.power
        )


def fit_language_model(
    docs: DataFrame,
    *,
    max_excerpts: int = 16_000,
    steps: int = 60_000,
    precision: float = 0.99,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a classifier for the non-null labels of ``docs`` on at most ``max_excerpts`` 400-character excerpts.

    Excerpts are sampled by text hash from any position in any document. A fifth of the sample is split
    evenly across labels so that rare languages are represented. Each of up to ``steps`` updates uses a random
    word span from one excerpt. The rejection threshold is chosen so that accepted predictions reach ``precision``.
    """
    sample = _sample_excerpts(docs, label_column, text_column, max_excerpts)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(0)
    embeddings = rng.uniform(-0.01, 0.01, (_BUCKETS, _DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 1, (_DIMENSIONS, len(languages))).astype(np.float32)
    if not len(languages):
        return LanguageModel((), embeddings, weights)

    subwords = _extract_subwords(sample["excerpt"].combine_chunks())
    # Hold out every tenth excerpt per language, so no language is left without training data.
    rank = np.empty(len(labels), np.int64)
    rank[np.argsort(labels, kind="stable")] = ranges(0, np.bincount(labels))
    holdout_rows = np.flatnonzero(rank % 10 == 9)
    train_rows = np.flatnonzero(rank % 10 != 9)

    examples = rng.choice(train_rows, min(steps, 50 * len(train_rows) + 1000))
    learning_rates = np.linspace(
        0.5, 0, len(examples), endpoint=False, dtype=np.float32
    )
    for label, start, end, lr in zip(
        labels[examples], *_sample_word_spans(subwords, examples, rng), learning_rates
    ):
        buckets, counts = np.unique(subwords.of_words(start, end), return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        hidden = frequencies @ embeddings[buckets]
        error = _softmax(hidden @ weights)
        error[label] -= 1
        embeddings[buckets] -= np.outer(frequencies, lr * (weights @ error))
        weights -= np.outer(hidden, lr * error)

    model = LanguageModel(tuple(languages), embeddings, weights)
    return (
        _calibrate(model, subwords, labels, np.repeat(holdout_rows, 4), precision, rng)
        if len(holdout_rows)
        else model
    )


def _calibrate(
    model: LanguageModel,
    subwords: _Subwords,
    labels: np.ndarray,
    rows: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    starts, ends = _sample_word_spans(subwords, rows, rng)
    examples = subwords._replace(
        words=subwords.words[ranges(starts, ends - starts)],
        word_offsets=lengths_to_offsets(ends - starts),
    )
    logits = model._averaged(examples) @ model.weights
    true_labels = labels[rows]

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate._chances(logits, ends - starts)[np.arange(len(rows)), true_labels]
            + 1e-9
        ).sum()

    candidates = (
        LanguageModel(
            model.languages, model.embeddings, model.weights, float(scale), float(power)
        )
        for scale in np.geomspace(1 / 8, 4, 16)
        for power in np.linspace(0, 1, 6)
    )
    best = min(candidates, key=log_loss)
    probs = best._chances(logits, ends - starts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    meets_precision = np.cumsum(
        (probs.argmax(axis=1) == true_labels)[order]
    ) >= precision * np.arange(1, len(rows) + 1)
    min_confidence = probs.max(axis=1)[order][meets_precision].min(initial=1.0)
    return LanguageModel(
        best.languages,
        best.embeddings,
        best.weights,
        best.scale,
        best.power,
        float(min_confidence),
    )


def _valid_text(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _sample_excerpts(
    docs: DataFrame, label_column: str, text_column: str, max_excerpts: int
) -> pa.Table:
    rows = docs.select(
        F.col(label_column).cast("string").alias("label"),
        _valid_text(text_column).alias("text"),
    )
    rows = rows.filter("label IS NOT NULL AND text != ''").withColumn(
        "count", F.ceil(F.length("text") / _EXCERPT_CHARS)
    )
    counts = dict(rows.groupBy("label").sum("count").limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    base_rate = 0.8 * max_excerpts / max(sum(counts.values()), 1)
    label_quota = 0.2 * max_excerpts / max(len(counts), 1)
    rates = [
        F.lit(value)
        for label, count in counts.items()
        for value in (label, max(base_rate, label_quota / count))
    ]

    with_rates = rows.withColumns(
        {
            "seed": F.xxhash64("text"),
            "rate": F.create_map(*rates).cast("map<string, double>")[F.col("label")],
        }
    )
    sampled_positions = F.expr(
        "filter(sequence(0L, count - 1), place -> pmod(xxhash64(seed, place), 1L << 40) < rate * (1L << 40))"
    )
    excerpts = with_rates.select(
        "label", "text", F.explode(sampled_positions).alias("place")
    ).select(
        "label",
        F.expr(
            f"substring(text, place * {_EXCERPT_CHARS} + 1, {_EXCERPT_CHARS})"
        ).alias("excerpt"),
    )
    distinct_excerpts = excerpts.filter(F.col("excerpt").rlike(r"\p{L}")).distinct()
    return (
        distinct_excerpts.orderBy(F.xxhash64("excerpt"), "label")
        .limit(max_excerpts)
        .toArrow()
    )


def _extract_subwords(column: pa.Array) -> _Subwords:
    """Lowercase the texts, split them on non-letter ASCII characters, and hash each word's byte n-grams."""
    texts = TextBuffer.of(pc.utf8_lower(column))
    is_letter = ((texts.data - np.uint8(ord("a"))) < 26) | (texts.data >= 128)
    words = TextBuffer(
        np.where(is_letter, texts.data, np.uint8(SPACE)), texts.offsets
    ).words()
    encoded = binary_array(*words.spaced()).dictionary_encode()

    # Each distinct word ends in a space, which also marks the start of the next one.
    data, offsets = flatten_strings(encoded.dictionary)
    view = uint64_view(pad_bytes(np.insert(data, 0, SPACE)))
    lengths = np.diff(offsets)
    counts = np.column_stack(
        [np.maximum(lengths + 2 - size, 0) for size in _NGRAM_SIZES]
    ).ravel()
    masks = np.tile(
        np.array([256**size - 1 for size in _NGRAM_SIZES], np.uint64), len(lengths)
    )
    ngrams = view[
        ranges(np.repeat(offsets[:-1], len(_NGRAM_SIZES)), counts)
    ] & np.repeat(masks, counts)
    buckets = (mix64(ngrams) % np.uint64(_BUCKETS)).astype(np.int32)
    return _Subwords(
        encoded.indices.to_numpy(),
        words.offsets,
        buckets,
        lengths_to_offsets(counts)[:: len(_NGRAM_SIZES)],
    )


def _sample_word_spans(
    subwords: _Subwords, rows: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a word span of log-uniform length from each text in ``rows``, and return the start and end offsets."""
    text_starts = subwords.word_offsets[rows]
    word_counts = np.diff(subwords.word_offsets)[rows]
    lengths = np.minimum(
        (_CONFIDENT_WORD_COUNT ** rng.random(len(rows))).astype(np.int64), word_counts
    )
    starts = text_starts + rng.integers(word_counts - lengths + 1)
    return starts, starts + lengths


def _sum_embeddings(
    table: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the given ``rows`` of ``table`` between consecutive ``offsets``, in chunks to bound memory use."""
    totals = np.zeros((len(offsets) - 1, table.shape[1]), np.float32)
    for chunk in bounded_slices(np.diff(offsets), _VALUES_PER_BATCH // table.shape[1]):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        totals[chunk] = segment_sums(
            table.take(rows[chunk_offsets[0] : chunk_offsets[-1]], axis=0),
            chunk_offsets - chunk_offsets[0],
        )
    return totals


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
