"""Tests of the toxicity model against a reference FTRL update and on held-out texts. The insults are synthetic."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismark.llm.toxicity import (
    INTERCEPT,
    FtrlParams,
    ToxicityModel,
    sample_balanced_labels,
    fit_toxicity_model,
    extract_text_features,
)
from tests.llm.corpus import documents, prose
from tests.support import make_df, collect_tuples


def features_of(text):
    return set(extract_text_features(pa.array([text]))[1].tolist())


def labels(spark, rows):
    return make_df(
        spark,
        "doc_id long, toxic int",
        ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows),
    )


def make_comment(rng, is_toxic):
    """Generate a comment. Toxic ones contain an inflected insult or an ordered word pair with a gap of 0-2 words."""
    gap = prose(rng, rng.randrange(3))
    toxic_phrases = [
        f"Grobnak{rng.choice(['', 'ish', 'ed', 'ery', 's'])}",
        f"you {gap} walrus",
    ]
    benign_phrases = ["", f"walrus {gap} you"]
    return f"{prose(rng, rng.randrange(60))} {rng.choice(toxic_phrases if is_toxic else benign_phrases)}, {prose(rng, 20)}"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return {doc_id: make_comment(rng, doc_id % 5 == 0) for doc_id in range(3000)}


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = labels(
        spark, ((doc_id, int(doc_id % 5 == 0)) for doc_id in range(2400))
    )
    return fit_toxicity_model(
        documents(spark, corpus), labels_df, learner_bytes=500_000
    )


def test_extracts_unigrams_stems_bigrams_and_skip_grams():
    assert features_of("") == features_of(" ?! ") == {INTERCEPT}
    assert len(features_of("a b c d e")) == 1 + 5 + 4 + (3 + 2)
    assert features_of("ÉTÉ, Да") == features_of("été да") != features_of("да été")
    assert len(features_of("a x b") & features_of("a y z b")) == 1 + 2 + 1
    assert len(features_of("walking") & features_of("walked")) == 1 + 1
    text_indices, feature_ids = extract_text_features(pa.array(["a b", "c d"]))
    assert set(feature_ids[text_indices == 1].tolist()) == features_of("c d")


def test_fit_matches_reference_ftrl_update():
    rng = random.Random(0)
    ftrl = FtrlParams(alpha=0.4, beta=0.7, l1=1.5, l2=0.3, epochs=2)
    examples = [rng.sample(range(40), 6) for _ in range(200)]
    targets = [int(min(example) < 2) for example in examples]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for example, target in [*zip(examples, targets)] * 2:
        weights = {i: compute_weight(i) for i in example}
        gradient = 1 / (1 + math.exp(1 - sum(weights.values()))) - target
        for i in example:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / ftrl.alpha
                * weights[i]
            )
            n[i] += gradient**2
    fitted = ftrl.fit(list(map(np.array, examples)), targets, offset=-1)
    assert (
        fitted[:40] == pytest.approx([compute_weight(i) for i in range(40)])
        and 2 <= np.count_nonzero(fitted) < 40
    )


def test_model_is_sparse_and_classifies_held_out_texts(spark, corpus, model):
    scores = collect_tuples(
        model.score(documents(spark, corpus).filter("doc_id >= 2400")),
        "doc_id",
        "toxicity",
    )
    assert (
        np.mean([score >= 0.7 for doc_id, score in scores if doc_id % 5 == 0]) >= 0.97
    )
    assert np.mean([score >= 0.7 for doc_id, score in scores if doc_id % 5]) <= 0.01
    assert (
        len(model.weights) < len(set().union(*map(features_of, corpus.values()))) / 200
    )


def test_score_is_sigmoid_of_weights_summed_over_full_text(spark, model):
    filler = "plain " * 500_000
    texts = [
        (1, None),
        (2, ""),
        (3, "grobnakly"),
        (3, "grobnakly"),
        (4, filler),
        (None, f"{filler}grobnak"),
    ]
    weights = dict(zip(model.coordinates.tolist(), model.weights))
    margins = [
        sum(weights.get(feature, 0) for feature in features_of(text or ""))
        for _, text in texts
    ]
    scored_df = model.score(
        documents(spark, texts).withColumns(
            {"toxicity": F.lit("x"), "_findings": F.lit("mine")}
        )
    )
    rows = collect_tuples(scored_df, "doc_id", "toxicity", "_findings")
    assert [score for _, score, _ in rows] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )
    assert [score >= 0.7 for _, score, _ in rows] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ] and rows[0][2] == "mine"
    assert (
        model.score(spark.sql("SELECT CAST(X'FF61' AS string) AS text"))
        .first()
        .toxicity
        < 0.7
    )
    assert collect_tuples(model.score(documents(spark, []))) == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs = documents(spark, {1: "grobnak", 2: "plain", 3: None})
    for name, original in (
        ("full", model),
        ("empty", ToxicityModel(np.zeros(0, np.int64), np.zeros(0))),
    ):
        original.save(spark, str(tmp_path / name))
        assert collect_tuples(
            ToxicityModel.load(spark, str(tmp_path / name)).score(docs)
        ) == collect_tuples(original.score(docs))


def test_fit_is_unaffected_by_partitioning_duplicates_and_invalid_labels(spark, corpus):
    texts = list(corpus.items())[:300]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    expected = fit_toxicity_model(documents(spark, texts, 1), labels(spark, label_rows))
    docs = documents(
        spark, [*texts[::-1], *texts[:9], (None, "x"), (400, None)], 5
    ).withColumn("toxic", F.lit(1))
    actual = fit_toxicity_model(
        docs,
        labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (999, 1), (400, 7)]),
    )
    assert np.array_equal(expected.coordinates, actual.coordinates) and np.array_equal(
        expected.weights, actual.weights
    )


@pytest.mark.parametrize(
    "toxic, clean, drawn",
    [(3, 900, (3, 17)), (900, 3, (17, 3)), (50, 900, (10, 10)), (4, 5, (4, 5))],
)
def test_minority_class_fills_up_to_half_of_sample(spark, toxic, clean, drawn):
    labels_df = labels(spark, enumerate([1] * toxic + [0] * clean))
    assert collect_tuples(
        sample_balanced_labels(labels_df, 20).selectExpr("sum(toxic)", "sum(1 - toxic)")
    ) == [drawn]


def test_unmatched_labels_do_not_count_toward_sample_limit(spark, corpus):
    docs = documents(spark, list(corpus.items())[:300])
    labels_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "CAST(id % 5 = 0 AS int) AS toxic"
    )
    expected, actual = (
        fit_toxicity_model(docs, df, max_labelled=300)
        for df in (labels_df.limit(300), labels_df)
    )
    assert len(expected.weights) and np.array_equal(expected.weights, actual.weights)


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_scores_are_constant_with_fewer_than_two_classes(spark, known):
    docs = documents(spark, {1: "one", 2: None})
    assert collect_tuples(
        fit_toxicity_model(docs, labels(spark, known)).score(docs), "toxicity"
    ) == [(0.5,), (0.5,)]
