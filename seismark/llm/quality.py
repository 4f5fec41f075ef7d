"""Document quality scoring with a Bradley-Terry ranking model.

The probability that one document is preferred to another is the sigmoid of the difference between their
strengths, and a strength is linear in document-level text features. Weights are learned from the
feature differences of preference pairs. Strengths are only relative, so the keep/reject threshold is
calibrated afterwards, at a quantile of the strengths over the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    find_runs,
    segment_sums,
    window_hashes,
)
from seismark.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    text_bytes,
    with_batch_columns,
)
from seismark.llm.texts import TextBuffer

# Score of a document whose strength is exactly at the threshold.
MIN_KEEP_SCORE = 0.3

_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"|",
)
_KNOTS = (0.01, 0.05, 0.15, 0.5, 0.85, 0.95, 0.99)
_RIDGE = 1e-4

# Bin width and clipping bound for strengths, which together limit the size of their histogram.
_STEP, _REACH = 0.01, 200.0


class Ranker(NamedTuple):
    """An additive model, piecewise linear in each feature; ``weights`` are the increments between adjacent knots."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    def basis(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features[:, self.feature] - self.low) / (self.high - self.low), 0, 1
        )

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (self.basis(features) * self.weights).sum(axis=1), -_REACH, _REACH
        )


@dataclass(frozen=True)
class QualityModel:
    """A ranker, its ``threshold`` at the ``reject_share`` quantile of the corpus, and the score calibration ``slope``."""

    ranker: Ranker
    threshold: float
    reject_share: float
    slope: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` from 0 to 1, and a ``keep`` flag that is true when it is at least ``MIN_KEEP_SCORE``.

        The score depends only on the text, so identical texts score the same. Null text is treated as empty.
        """

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            margin = self.slope * (
                self.ranker.strengths(text_features(texts)) - self.threshold
            )
            return {
                "score": _sigmoid(
                    margin + math.log(MIN_KEEP_SCORE / (1 - MIN_KEEP_SCORE))
                )
            }

        scored = with_batch_columns(
            docs, "score double", score_batch, text_bytes(text_column)
        )
        return scored.withColumn("keep", F.col("score") >= MIN_KEEP_SCORE)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
    pairs: int = 40_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id`` and a binary ``quality``), preferring every positive to every negative.

    At most ``max_labelled`` labels are sampled by a hash of their id, and ``pairs`` preference pairs are drawn
    from them. The threshold is the ``reject_share`` quantile of all ``docs``, defaulting to the quantile that
    best matches the labels. Null labels and labels with no matching document are ignored, and conflicting
    labels resolve to the minimum. Unless both classes are present, all documents score the same and are kept.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must be from 0 to 1")
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    texts = select_id_and_text(
        deduplicate_by_id(docs, id_column, text_column), id_column, text_column
    )

    def extract_features(column: pa.Array) -> dict[str, list]:
        return {"features": list(text_features(column))}

    features_df = with_batch_columns(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        "features array<double>",
        extract_features,
        F.col("text"),
    )
    sample = (
        features_df.select("doc_id", "quality", "features").toArrow().sort_by("doc_id")
    )
    is_positive = sample["quality"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return QualityModel(Ranker(np.zeros(0, int), *np.zeros((3, 0))), -1.0, 0.0, 1.0)

    features = np.stack(sample["features"].to_numpy())
    rng = np.random.default_rng(0)
    ranker = fit_ranker(
        features,
        *(
            rng.choice(np.flatnonzero(mask), pairs)
            for mask in (is_positive, ~is_positive)
        ),
    )
    strengths = ranker.strengths(features)
    thresholds, shares = _score_quantiles(docs, ranker, text_column)
    if reject_share is None:
        # A probability cutoff of MIN_KEEP_SCORE is optimal at this cost ratio of false negatives to false positives.
        false_negative_cost = (
            np.searchsorted(np.sort(strengths[is_positive]), thresholds)
            * (1 - MIN_KEEP_SCORE)
            / MIN_KEEP_SCORE
        )
        cost = false_negative_cost - np.searchsorted(
            np.sort(strengths[~is_positive]), thresholds
        )
        optimal = thresholds[cost == cost.min()]
        distances = np.abs(thresholds - (optimal[0] + optimal[-1]) / 2) + np.where(
            cost == cost.min(), 0, np.inf
        )
    else:
        distances = np.abs(shares - reject_share)
    threshold = float(thresholds[distances.argmin()])
    share = float(shares[distances.argmin()])
    return QualityModel(
        ranker, threshold, share, _fit_slope(strengths - threshold, is_positive)
    )


def fit_ranker(
    features: np.ndarray, positive_idx: np.ndarray, negative_idx: np.ndarray
) -> Ranker:
    """Minimise the pairwise logistic loss of ranking ``positive_idx`` above ``negative_idx``, by Newton's method."""
    knots = [
        np.unique(np.quantile(column, _KNOTS, method="nearest"))
        for column in features.T
    ]
    feature_idx = segment_ids(
        np.array([len(feature_knots) - 1 for feature_knots in knots])
    )
    low, high = (
        np.concatenate([feature_knots[part] for feature_knots in knots])
        for part in (slice(-1), slice(1, None))
    )
    ranker = Ranker(feature_idx, low, high, np.zeros(len(feature_idx)))
    basis = ranker.basis(features)
    differences = basis[positive_idx] - basis[negative_idx]
    weights = ranker.weights
    for _ in range(100):
        error_probs = _sigmoid(-differences @ weights)
        gradient = _RIDGE * weights - differences.T @ error_probs / len(error_probs)
        if np.abs(gradient).max(initial=0) < 1e-8:
            return ranker._replace(weights=weights)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        weights = weights - np.linalg.solve(
            hessian + _RIDGE * np.eye(len(weights)), gradient
        )
    raise RuntimeError("The ranking weights did not settle")


def text_features(column: pa.Array) -> np.ndarray:
    """Return a feature row per text: character class ratios, word and line statistics, and n-gram repetition."""
    texts = TextBuffer.of(column)
    num_docs, words = len(column), texts.words()
    class_lookup = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, members in enumerate(_CHARACTER_CLASSES):
        class_lookup[list(members)] = class_id
    char_classes = class_lookup[texts.data[: texts.offsets[-1]]]
    class_counts = [
        segment_sums(char_classes == class_id, texts.offsets)
        for class_id in range(len(_CHARACTER_CLASSES) + 1)
    ]
    class_counts[3] -= 1

    word_doc_idx = segment_ids(words.counts)
    hashes = words.hashes()
    num_words = np.maximum(words.counts, 1)
    last_char_class = char_classes[words.starts + words.lengths - 1]
    word_features = (
        words.lengths,
        words.lengths <= 3,
        words.lengths > 15,
        char_classes[words.starts] == 1,
        last_char_class == 1,
        last_char_class == 5,
        last_char_class > 5,
        ~changes(hashes, word_doc_idx),
    )
    columns = [
        np.log1p(texts.lengths),
        np.log1p(words.counts / (class_counts[4] + 1)),
        *(
            np.sqrt(class_count / np.maximum(texts.lengths, 1))
            for class_count in class_counts
        ),
        *(
            segment_sums(feature, words.offsets) / num_words
            for feature in word_features
        ),
    ]
    for ngram_size in (1, 2, 5):
        ngram_counts = np.maximum(words.counts - ngram_size + 1, 0)
        ngram_hashes = mix64(
            window_hashes(hashes, ngram_size)[ranges(words.offsets[:-1], ngram_counts)]
        )
        # Pack the document index into the high bits so that one sort groups equal n-grams within each document.
        keys = np.sort(
            segment_ids(ngram_counts).astype(np.uint64) << np.uint64(40)
            | ngram_hashes >> np.uint64(24)
        )
        run_starts, run_lengths = find_runs(changes(keys))
        run_doc_idx = (keys[run_starts] >> np.uint64(40)).astype(np.int64)
        max_repeats = np.zeros(num_docs, np.int64)
        np.maximum.at(max_repeats, run_doc_idx, run_lengths - 1)
        columns += [
            (ngram_counts - np.bincount(run_doc_idx, minlength=num_docs)) / num_words,
            max_repeats / num_words,
        ]
    return np.column_stack(columns)


def _score_quantiles(
    docs: DataFrame, ranker: Ranker, text_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate thresholds from the corpus strength histogram, and the fraction of documents below each."""

    def bin_strengths(texts: pa.Array) -> dict[str, np.ndarray]:
        return {
            "step": np.floor(ranker.strengths(text_features(texts)) / _STEP).astype(
                np.int64
            )
        }

    texts = docs.select(text_bytes(text_column).alias("text"))
    histogram = (
        with_batch_columns(texts, "step long", bin_strengths, F.col("text"))
        .groupBy("step")
        .count()
    )
    bins, counts = np.array(sorted(histogram.collect())).T
    midpoints = (bins[:-1] + 1 + bins[1:]) / 2
    return (
        np.concatenate([bins[:1] - 1, midpoints, bins[-1:] + 2]) * _STEP,
        lengths_to_offsets(counts) / counts.sum(),
    )


def _fit_slope(margins: np.ndarray, is_positive: np.ndarray) -> float:
    """Grid search for the calibration slope that minimises the log loss of the scores against the labels."""
    slopes = np.geomspace(0.1, 4, 33)
    logits = slopes[:, None] * margins + math.log(MIN_KEEP_SCORE / (1 - MIN_KEEP_SCORE))
    return float(
        slopes[
            np.logaddexp(0, np.where(is_positive, -logits, logits)).sum(axis=1).argmin()
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
