"""Test the quality ranker and the language identification model on held-out documents."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismark.llm.arrays import mix64
from seismark.llm.language import fit_language_model
from seismark.llm.quality import fit_quality_model, fit_ranker
from tests.llm.corpus import documents, junk, prose
from tests.support import make_df, records, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic languages, each defined by its syllables.
LANGUAGES = {
    "aa": "ka lo mi ne ru".split(),
    "bb": "sch ung ein ü ka".split(),
    "cc": "да но ми ру же".split(),
}


def test_ranker_recovers_strengths_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 3))
    true_strengths = 2 * features[:, 0] - 2 * np.abs(features[:, 1])
    a, b = rng.integers(500, size=(2, 20_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp(true_strengths[b] - true_strengths[a])
    )
    ranker = fit_ranker(features, np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert np.corrcoef(ranker.strengths(features), true_strengths)[0, 1] > 0.98


def test_ranker_converges_to_gradient_descent_solution():
    rng = np.random.default_rng(0)
    features, (better, worse) = rng.integers(3, size=(60, 2)).astype(
        float
    ), rng.integers(60, size=(2, 400))
    ranker = fit_ranker(features, better, worse)
    indicators = np.column_stack(
        [features[:, column] > level for column in (0, 1) for level in (0, 1)]
    ).astype(float)
    differences = indicators[better] - indicators[worse]
    weights = np.zeros(4)
    for _ in range(3000):
        weights += 2 * (
            differences.T @ (1 / (1 + np.exp(differences @ weights))) / 400
            - 1e-4 * weights
        )
    assert ranker.strengths(features) == pytest.approx(indicators @ weights, abs=1e-6)


class TestQuality:
    @pytest.fixture
    def corpus(self):
        rng = random.Random(0)
        return {
            doc_id: (prose if doc_id % 5 else junk)(rng, rng.randint(15, 300))
            for doc_id in range(600)
        }

    @pytest.fixture
    def labels(self, spark):
        rows = [
            {"doc_id": doc_id, "quality": int(doc_id % 5 != 0)} for doc_id in range(300)
        ]
        return make_df(
            spark,
            LABEL_SCHEMA,
            [
                *rows,
                *rows[:9],
                {"doc_id": 301},
                {"quality": 1},
                {"doc_id": -5, "quality": 0},
            ],
        )

    def test_scores_held_out_documents_and_edge_cases(self, spark, corpus, labels):
        model = fit_quality_model(documents(spark, corpus), labels, max_labelled=250)
        held_out = collect_tuples(
            model.score(documents(spark, corpus).filter("doc_id >= 300")),
            "doc_id",
            "keep",
        )
        assert np.mean([keep == (doc_id % 5 != 0) for doc_id, keep in held_out]) >= 0.98

        rng = random.Random(1)
        text_with_spam_suffix = f"{prose(rng, 300)} {'spam!! ' * 100_000}"
        rows = [
            (1, None),
            (2, ""),
            (3, corpus[1]),
            (3, corpus[1]),
            (None, corpus[1]),
            (4, text_with_spam_suffix),
        ]
        scored_df = model.score(documents(spark, rows).withColumn("score", F.lit("x")))
        scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
        assert (
            0 <= scores[0] == scores[1] <= 1
            and scores[2] == scores[3] == scores[5] > 0.3 > scores[4]
        )

    def test_rejects_requested_fraction_of_corpus(self, spark, corpus, labels):
        docs_df = documents(spark, corpus)
        model = fit_quality_model(docs_df, labels, reject_share=0.5)
        assert (
            model.score(docs_df).filter("NOT keep").count() / 600
            == model.reject_share
            == pytest.approx(0.5, abs=0.03)
        )

    def test_keeps_all_documents_without_training_data(self, spark, corpus, labels):
        model = fit_quality_model(documents(spark, {}), labels)
        assert collect_tuples(
            model.score(documents(spark, corpus)).select("keep").distinct()
        ) == [(True,)]
        assert collect_tuples(model.score(documents(spark, {}))) == []


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    langs = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 4
    rows = [{"lang": lang, "text": prose(rng, 200, LANGUAGES[lang])} for lang in langs]
    rows += [
        {"lang": None, "text": "unlabelled"},
        {"lang": "aa"},
        {"lang": "bb", "text": "123"},
        rows[0],
    ]
    return fit_language_model(
        make_df(spark, "lang string, text string", rows), max_excerpts=600, steps=6000
    )


class TestLanguage:
    def test_identifies_language_of_held_out_texts(self, spark, model):
        rng = random.Random(1)
        true_langs = list(LANGUAGES) * 60
        texts = {
            i: prose(rng, rng.randint(2, 60), LANGUAGES[lang]).upper()
            for i, lang in enumerate(true_langs)
        }
        rows = records(model.predict(documents(spark, texts)))
        assert (
            np.mean([row["language"] == true_langs[row["doc_id"]] for row in rows])
            >= 0.98
        )
        assert np.mean([row["rejected"] for row in rows]) < 0.05

    def test_predictions_match_reference_scorer_and_bigram_baseline(self, spark, model):
        rng = random.Random(3)
        bigram_counts = {
            lang: Counter(re.findall("(?=(..))", prose(rng, 3000, syllables)))
            for lang, syllables in LANGUAGES.items()
        }
        texts = {
            i: prose(rng, rng.randint(8, 70), syllables)
            for i, syllables in enumerate([*LANGUAGES.values()] * 10)
        }
        for row in records(model.predict(documents(spark, texts))):
            words = [f" {word} ".encode() for word in row["text"].split()]
            ngrams = [
                word[i : i + n]
                for word in words
                for n in (2, 3, 4, 6)
                for i in range(len(word) - n + 1)
            ]
            buckets = mix64(
                np.array([int.from_bytes(ngram, "little") for ngram in ngrams])
            ) % len(model.embeddings)
            logits = model.embeddings[buckets].mean(axis=0) @ model.weights.astype(
                float
            )
            odds = np.exp(
                (logits - logits.max())
                * model.scale
                * min(len(words), 48) ** model.power
            )
            assert row["confidence"] == pytest.approx(1 / odds.sum(), abs=1e-4)
            bigrams = re.findall("(?=(..))", row["text"])
            baseline_lang = max(
                bigram_counts,
                key=lambda lang: np.log(
                    [bigram_counts[lang][bigram] + 0.1 for bigram in bigrams]
                ).sum(),
            )
            assert row["language"] == model.languages[logits.argmax()] == baseline_lang

    def test_breaks_ties_by_language_name(self, spark, model):
        tied_df = replace(model, weights=0 * model.weights).predict(
            documents(spark, {1: "да но"})
        )
        assert collect_tuples(tied_df, "language", "confidence") == [
            ("aa", pytest.approx(1 / 3))
        ]

    def test_handles_edge_case_rows(self, spark, model):
        rng = random.Random(2)
        mostly_bb_text = (
            f"{prose(rng, 500, LANGUAGES['aa'])} {prose(rng, 100_000, LANGUAGES['bb'])}"
        )
        rows = [
            (1, None),
            (2, ""),
            (2, "12 – 34 😀"),
            (3, mostly_bb_text),
            (None, "語"),
        ]
        actual = collect_tuples(
            model.predict(documents(spark, rows).withColumn("language", F.lit(7))).drop(
                "text"
            )
        )
        assert [row[1:] for row in actual[:3]] == [("und", 0.0, True)] * 3
        assert actual[3][1] == "bb" and actual[4][1] in LANGUAGES and actual[4][3]
        assert collect_tuples(model.predict(documents(spark, {}))) == []

    def test_predicts_undetermined_without_labels(self, spark):
        model = fit_language_model(
            make_df(spark, "lang string, text string", [{"text": "words"}])
        )
        assert collect_tuples(
            model.predict(documents(spark, {1: "words"})), "language"
        ) == [("und",)]
