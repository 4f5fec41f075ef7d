"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismark.llm import jaccard
from seismark.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_documents,
    find_similar_pairs,
)
from tests.llm.corpus import documents, replace_random_words, prose, split_words
from tests.support import collect_tuples


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def links(sets, threshold_percent):
    pairs = itertools.combinations(sorted(sets), 2)
    return {
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def components(ids, edges):
    labels = {doc_id: doc_id for doc_id in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def corpus():
    """Build near-duplicates around the threshold, a dense cluster, an edit chain, exact duplicates and edge cases."""
    rng = random.Random(0)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "ONE\t",
        "É",
        "é",
        "a b c",
        "a b c d",
        "a  B\nc d",
        "x " * 50,
        "x " * 9,
    ]
    for size in (12, 30, 80, 200, 900):
        original = prose(rng, size)
        texts += [
            original,
            original.upper(),
            *(
                replace_random_words(rng, original, rng.randint(1, 1 + size // 30))
                for _ in range(6)
            ),
        ]
    base_text, passage, long_text = prose(rng, 120), prose(rng, 90), prose(rng, 30_000)
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(70)
    ]
    texts += [f"{passage} {prose(rng, rng.randint(2, 14))}" for _ in range(40)] + [
        long_text,
        replace_random_words(rng, long_text, 300),
    ]
    for _ in range(15):
        texts.append(base_text := replace_random_words(rng, base_text, 2))
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    ("similarity", "cell_bits"),
    [(SimilarityConfig(4, 85), 16), (SimilarityConfig(1, 60), 3)],
)
def test_components_match_brute_force(
    spark, many_partitions, corpus, similarity, cell_bits
):
    sets = {doc_id: shingles(text, similarity.words) for doc_id, text in corpus.items()}
    labels = components(sets, links(sets, similarity.percent))
    result_df = cluster_documents(
        documents(spark, corpus), similarity, cell_bits=cell_bits
    )
    assert collect_tuples(result_df) == sorted(
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in corpus
    )


def test_finds_each_similar_pair_of_distinct_sets_once(spark, corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 9)
    sets = {doc_id: shingles(text, 5) for doc_id, text in corpus.items()}
    class_ids = {
        a: min(b for b in sets if b == a or sets[b] and sets[b] == sets[a])
        for a in sets
    }
    expected = links({doc_id: sets[doc_id] for doc_id in class_ids.values()}, 80)
    pairs_df, members_df = find_similar_pairs(documents(spark, corpus), cell_bits=16)
    assert collect_tuples(pairs_df) == sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in expected
    )
    assert dict(collect_tuples(members_df, "doc_id", "class_id")) == class_ids


def test_clusters_templated_documents_with_few_candidate_pairs(spark, monkeypatch):
    rng, num_docs = random.Random(0), 5000
    template = prose(rng, 150)
    texts = [
        replace_random_words(rng, template, rng.choice([2, 3, 3, 3, 4]))
        for _ in range(num_docs)
    ]
    sets = [shingles(text, 4) for text in texts]
    shared_shingles = [
        shingle
        for shingle, doc_freq in Counter(itertools.chain(*sets)).items()
        if doc_freq > 1
    ]
    incidence = np.array(
        [
            [shingle in doc_shingles for shingle in shared_shingles]
            for doc_shingles in sets
        ],
        np.float32,
    )
    sizes = [*map(len, sets)]
    labels = components(
        range(num_docs),
        np.argwhere(
            185 * (incidence @ incidence.T) >= 85 * np.add.outer(sizes, sizes)
        ).tolist(),
    )

    candidate_counts = []
    verify = jaccard._SimilarityJoin.verify_untried
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "verify_untried",
        lambda *args: candidate_counts.append(args[1].count()) or verify(*args),
    )
    result_df = cluster_documents(
        documents(spark, enumerate(texts)), SimilarityConfig(4, 85), cell_bits=18
    )
    assert (
        dict(collect_tuples(result_df, "doc_id", "component_id")) == labels
        and 10 < len(set(labels.values())) < num_docs - 10
    )
    assert sum(candidate_counts) < num_docs**2 / 2 / 100


def test_threshold_is_inclusive_and_edge_case_rows_are_preserved(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(words[4:])),
        (3, "a"),
        (None, " ".join(words)),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("_original", "component_id", "size")}
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, SimilarityConfig(words=1, percent=85)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "component_id") == [
        (1, "mine"),
        (3, "mine"),
        (None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            cluster_documents(documents(spark, {}), cell_bits=4),
            "doc_id",
            "n_shingles",
            "component_id",
        )
        == []
    )
