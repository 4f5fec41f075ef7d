"""Tests of BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismark.llm import search
from seismark.llm.arrays import changes
from seismark.llm.search import Bm25, SearchIndex, build_index
from seismark.llm.treap import COLUMNS, HEIGHT, K2Treap, build_treap_nodes
from tests.llm.corpus import documents, items, prose, make_repetitive_corpus
from tests.support import collect_tuples


def tokenize_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(texts, asked, k=10, k1=8, b=90):
    term_freqs = {
        doc_id: Counter(tokenize_terms(text))
        for doc_id, text in texts.items()
        if tokenize_terms(text)
    }
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    length_norms = {
        doc_id: k1 * (100 - b + b * tf.total() * num_docs // total_terms)
        for doc_id, tf in term_freqs.items()
    }
    rows = []
    for item_id, text in sorted(asked.items()):
        query_terms = set(tokenize_terms(text))
        scores = {
            doc_id: sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norms[doc_id]))
                for t in query_terms
                if t in tf
            )
            for doc_id, tf in term_freqs.items()
        }
        top_k = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score > 0
        )[:k]
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    return rows


def random_grid(seed, height):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, 50, (height, COLUMNS)) * (
        rng.random((height, COLUMNS)) < rng.random((height, 1)) ** 6
    )
    grid[np.arange(height), rng.integers(0, COLUMNS, height)] = 7
    return grid


def test_treap_upper_bounds_every_span_and_reconstructs_grid():
    grid, rows = random_grid(0, 150), np.arange(150)
    nodes = build_treap_nodes(*grid.nonzero(), grid[grid > 0])
    assert len(nodes["drops"]) == np.count_nonzero(grid)

    treap = K2Treap(**nodes)
    span_starts = np.zeros(1, np.int64)
    paths = treap.roots(np.zeros(150, np.int64), rows)
    for width_bits in range(HEIGHT, 0, -1):
        paths = treap.halves(paths, rows, np.full(len(span_starts), width_bits))
        width = 2 ** (width_bits - 1)
        span_starts = np.concatenate([span_starts, span_starts + width])
        group_starts = changes(paths.span, paths.slot)
        bounds = np.zeros((150, len(span_starts)), int)
        bounds[
            paths.slot[group_starts], span_starts[paths.span[group_starts]] // width
        ] = paths.weight[group_starts]
        maxima = grid.reshape(150, -1, width).max(axis=2)
        assert np.all(bounds >= maxima) and (
            width > 64 or np.array_equal(bounds, maxima)
        )


@pytest.mark.parametrize("copies", [False, True])
def test_best_first_search_prunes_most_spans(monkeypatch, copies):
    grid = np.full((12, COLUMNS), 5) if copies else random_grid(1, 12)
    expanded_counts = []
    original_halves = K2Treap.halves
    monkeypatch.setattr(
        K2Treap,
        "halves",
        lambda *args: expanded_counts.append(len(args[3])) or original_halves(*args),
    )
    top_k = search._TopK(np.ones(1, np.int64), 3)
    weights = COLUMNS // np.count_nonzero(grid, axis=1)
    treap = K2Treap(**build_treap_nodes(*grid.nonzero(), grid[grid > 0]))
    search._best_first_search(
        treap, np.arange(COLUMNS), np.zeros(12, np.int64), np.arange(12), weights, top_k
    )
    doc_ids = top_k.hits(pa.array([0]))["doc_id"].to_pylist()
    assert (
        doc_ids == np.argsort(-(weights @ grid), kind="stable")[:3].tolist()
        and sum(expanded_counts) < COLUMNS / 5
    )


@pytest.mark.parametrize(
    "shard_bytes, block_bytes, scoring",
    [(2**22, 2**20, (8, 90)), (900, 2500, (12, 75))],
)
def test_rankings_match_brute_force(spark, shard_bytes, block_bytes, scoring):
    rng = random.Random(0)
    texts = make_repetitive_corpus()
    texts |= {
        1000 + i: f"Ka, LO-mi_{i % 7} É é {prose(rng, rng.randrange(30))}!"
        for i in range(400)
    }
    queries = {i: prose(rng, rng.randrange(1, 25)) for i in range(12)}
    longest_text = max(filter(None, texts.values()), key=len)
    queries |= {
        20: None,
        21: "",
        22: "?!",
        23: "unknown",
        24: "ECHO echo É",
        25: longest_text,
    }
    index = build_index(
        documents(spark, texts), Bm25(*scoring), shard_bytes=shard_bytes
    )
    hits_df = index.search(items(spark, queries), block_bytes=block_bytes)
    assert collect_tuples(hits_df) == brute_force_bm25(texts, queries, 10, *scoring)


def test_ties_break_by_lowest_doc_id_across_shards(spark):
    texts = {
        doc_id: "same words" if doc_id % 3 else "other words"
        for doc_id in range(10_000, -2, -1)
    }
    hits_df = build_index(documents(spark, texts, 1)).search(
        items(spark, {1: "same", 2: "words"}), 3
    )
    # In a corpus this large, the IDF of a term that appears in every document rounds down to zero.
    assert collect_tuples(hits_df, "item_id", "rank", "doc_id") == [
        (1, 1, -1),
        (1, 2, 1),
        (1, 3, 2),
    ]


@pytest.mark.parametrize("texts", [{}, {1: "a b", 2: "b c c", 3: None, 4: "d"}])
def test_saved_index_preserves_rankings_and_rejects_overwrite(spark, tmp_path, texts):
    path = str(tmp_path / "index")
    queries = {1: "b c", 2: "d"}
    build_index(documents(spark, texts)).save(path)
    index = SearchIndex.load(spark, path)
    with pytest.raises(FileExistsError):
        index.save(path)
    assert collect_tuples(index.search(items(spark, queries))) == brute_force_bm25(
        texts, queries
    )
    with pytest.raises(FileNotFoundError, match="no saved search-index"):
        SearchIndex.load(spark, str(tmp_path))


def test_handles_nulls_duplicates_column_name_collisions_and_empty_tables(spark):
    colliding_cols = {
        name: F.lit("mine") for name in ("score", "rank", "terms", "block")
    }
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "a"), (2, "c"), (None, "a"), (3, None)]
    ).withColumns(colliding_cols)
    queries_df = items(
        spark, [(7, "a"), (7, "a"), (8, "a"), (8, "c"), (None, "b")]
    ).withColumns(colliding_cols)
    index = build_index(docs)
    assert (index.documents, index.terms) == (2, 3)
    assert collect_tuples(index.search(queries_df), "item_id", "rank", "doc_id") == [
        (7, 1, 1),
        (8, 1, 2),
        (None, 1, 1),
    ]
    for empty_df in (
        index.search(queries_df.limit(0)),
        build_index(docs.limit(0)).search(queries_df),
    ):
        assert collect_tuples(empty_df) == [] and empty_df.columns == [
            "item_id",
            "rank",
            "doc_id",
            "score",
        ]
    assert collect_tuples(index.search(items(spark, {1: None}))) == []
