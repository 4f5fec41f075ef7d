"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are its lowercased unigrams, bigrams, and skip-grams with a gap of one or two words.
Word prefixes are also included so that inflected forms share weights. Features are binary, so an insult
contributes the same amount regardless of document length.

Follow-the-regularised-leader (FTRL) uses per-coordinate learning rates, so rare words learn quickly while
common ones converge. L1 regularisation keeps a weight at exactly zero until its accumulated gradient passes
a threshold. Only a few hundred of the millions of coordinates end up non-zero, and only those are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.llm import saved
from seismark.llm.arrays import GOLDEN_GAMMA, changes, uint64_view, mix64, segment_ids
from seismark.llm.frames import deduplicate_by_id, with_batch_columns, materialize
from seismark.llm.texts import TextBuffer, rebatch_by_bytes

HASH_BITS = 22

# Index of the intercept feature, which is present in every text.
INTERCEPT = 2**HASH_BITS

_PREFIX_LENGTHS = range(4, 9)
_MAX_SKIP = 2


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 6

    def __post_init__(self) -> None:
        if min(self.alpha, self.beta, self.epochs) <= 0 or min(self.l1, self.l2) < 0:
            raise ValueError(
                "The rates and epochs must be positive, and the penalties cannot be negative"
            )

    def fit(
        self, examples: Sequence[np.ndarray], labels: Sequence[int], offset: float = 0.0
    ) -> np.ndarray:
        """Train on ``examples`` in order, adding ``offset`` to each one's log-odds, and return the dense weights."""
        z = np.zeros(INTERCEPT + 1)
        sqrt_n = np.zeros(INTERCEPT + 1)
        for _ in range(self.epochs):
            for example, label in zip(examples, labels):
                features = example.astype(np.intp)
                old_z, old_sqrt_n = z[features], sqrt_n[features]
                weights = self._weights(old_z, old_sqrt_n)
                gradient = _sigmoid(weights.sum() + offset) - label
                new_sqrt_n = np.sqrt(old_sqrt_n * old_sqrt_n + gradient * gradient)
                z[features] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
                sqrt_n[features] = new_sqrt_n
        return self._weights(z, sqrt_n)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: the non-zero ``weights`` and their ``coordinates``, in ascending coordinate order."""

    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``toxicity``: the probability that the text is toxic, assuming balanced classes.

        The score depends only on the full text, so identical texts get the same score, and duplicate rows
        are each scored. Null, empty and wordless texts get the intercept-only score.
        """
        # The broadcast is bounded at one (coordinate, weight) pair per 2 ** HASH_BITS coordinate, whatever the corpus size.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            coordinates, weights = broadcast_model.value
            feature_mask = np.zeros(INTERCEPT + 1, bool)
            feature_mask[coordinates] = True
            text_indices, features = extract_text_features(texts, feature_mask)
            margins = np.bincount(
                text_indices,
                weights[np.searchsorted(coordinates, features)],
                len(texts),
            )
            return {"toxicity": _sigmoid(margins)}

        return with_batch_columns(
            docs, "toxicity double", score_batch, _to_valid_utf8(text_column)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a new directory."""
        weights_df = spark.createDataFrame(
            pa.table({"coordinate": self.coordinates, "weight": self.weights})
        )
        saved.write(path, "toxicity-model", weights_df, {"hash_bits": HASH_BITS})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a saved model, which produces the same scores as the original."""
        weights_df, metadata = saved.read(spark, path, "toxicity-model")
        if metadata["hash_bits"] != HASH_BITS:
            raise ValueError(
                f"The model in {path} was fitted to features of {metadata['hash_bits']} bits"
            )
        weights = weights_df.toArrow().sort_by("coordinate")
        return cls(weights["coordinate"].to_numpy(), weights["weight"].to_numpy())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ftrl: FtrlParams = FtrlParams(),
    *,
    max_labelled: int = 50_000,
    learner_bytes: int = 48 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) and the full text of their documents.

    At most ``max_labelled`` labels are sampled by id hash, with up to half reserved for the minority class.
    The sample is partitioned into shards of about ``learner_bytes`` of text, one model is trained per shard,
    and Spark averages their weights. Null labels and labels with no matching document are ignored, and
    conflicting labels resolve to the maximum. Rows that share an id are treated as one document.
    If either class is missing, every text scores 0.5.
    """
    deduplicated_df = deduplicate_by_id(docs, id_column, text_column)
    texts = deduplicated_df.select(
        F.col(id_column).cast("long").alias("doc_id"),
        _to_valid_utf8(text_column).alias("text"),
    )
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = sample_balanced_labels(
        valid_labels.join(texts, "doc_id", "left_semi"), max_labelled
    )
    train_df = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id"), "labelled"
    )
    num_toxic, num_clean, total_bytes = train_df.selectExpr(
        "sum(toxic)", "sum(1 - toxic)", "sum(octet_length(text))"
    ).first()
    if not num_toxic or not num_clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in rebatch_by_bytes(batches):
            text_indices, features = extract_text_features(batch["text"])
            examples = np.split(
                features.astype(np.uint32), np.flatnonzero(changes(text_indices))[1:]
            )
            rows += zip(
                *(batch[name].to_pylist() for name in ("turn", "doc_id", "toxic")),
                examples,
            )
        _, _, targets, examples = zip(*sorted(rows))
        # Use the prior log-odds as an offset so that the weights do not have to learn the class imbalance.
        weights = ftrl.fit(examples, targets, math.log(num_toxic / num_clean)) * (
            len(rows) / (num_toxic + num_clean)
        )
        yield pa.record_batch(
            {"coordinate": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded_df = train_df.withColumn(
        "learner", F.pmod("turn", F.lit(total_bytes // learner_bytes + 1))
    )
    shard_weights_df = sharded_df.groupBy("learner").applyInArrow(
        train_shard, "coordinate long, weight double"
    )
    # Sum as decimals so that the result does not depend on the order in which shards finish.
    mean_weight = (
        F.sum(F.col("weight").cast("decimal(24, 15)")).cast("double").alias("weight")
    )
    merged_weights = (
        shard_weights_df.groupBy("coordinate")
        .agg(mean_weight)
        .toArrow()
        .sort_by("coordinate")
    )
    return ToxicityModel(
        merged_weights["coordinate"].to_numpy(), merged_weights["weight"].to_numpy()
    )


def sample_balanced_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample at most ``max_labels`` labels, adding ``turn`` as a deterministic pseudo-random sort key.

    Each class gets half of the quota, plus whatever the other class does not use. A uniform sample of a
    large corpus would keep too few of the rare toxic texts, which are the only source of toxic terms.
    """
    class_counts = dict(labels.groupBy("toxic").count().collect())
    num_toxic = min(
        class_counts.get(1, 0),
        max(max_labels // 2, max_labels - class_counts.get(0, 0)),
    )

    def sample_class(label: int, limit: int) -> DataFrame:
        class_df = labels.filter(F.col("toxic") == label).withColumn(
            "turn", F.xxhash64("doc_id")
        )
        return class_df.orderBy("turn", "doc_id").limit(limit)

    return sample_class(1, num_toxic).union(sample_class(0, max_labels - num_toxic))


def extract_text_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs, optionally filtered by ``feature_mask``."""
    words = TextBuffer.of(pc.utf8_lower(texts)).terms()
    text_keys = segment_ids(words.counts) << 32
    hashes = words.hashes()
    prefixes = uint64_view(words.data)[words.starts]
    pairs = []

    def add_features(keys: np.ndarray, coordinates: np.ndarray) -> None:
        selected = slice(None) if feature_mask is None else feature_mask[coordinates]
        pairs.append(keys[selected] | coordinates[selected])

    def hash_features(values: np.ndarray) -> np.ndarray:
        return (mix64(values) >> np.uint64(64 - HASH_BITS)).view(np.int64)

    add_features(np.arange(len(texts)) << 32, np.full(len(texts), INTERCEPT))
    add_features(text_keys, hash_features(hashes))
    for prefix_length in _PREFIX_LENGTHS:
        has_prefix = words.lengths >= prefix_length
        add_features(
            text_keys[has_prefix],
            hash_features(prefixes[has_prefix] & np.uint64(256**prefix_length - 1)),
        )
    for step in range(1, _MAX_SKIP + 2):
        same_text = text_keys[step:] == text_keys[:-step]
        add_features(
            text_keys[step:][same_text],
            hash_features(
                (hashes[:-step] * GOLDEN_GAMMA + hashes[step:] + np.uint64(step > 1))[
                    same_text
                ]
            ),
        )
    sorted_pairs = np.sort(np.concatenate(pairs))
    sorted_pairs = sorted_pairs[changes(sorted_pairs)]
    return sorted_pairs >> 32, sorted_pairs & 0xFFFFFFFF


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -margin))
