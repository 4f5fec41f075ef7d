"""Tests of word-level and byte-level exact deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismark.llm import suffixes
from seismark.llm.arrays import merge_spans, multikey_quicksort, pad_bytes
from seismark.llm.substrings import remove_repeated_windows
from seismark.llm.suffixes import remove_repeated_bytes
from tests.llm.corpus import documents, prose, make_repetitive_corpus, split_words
from tests.support import records, collect_tuples


def find_maximal_runs(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def without_repeated_windows(corpus, window):
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        words, removed = split_words(corpus[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[doc_id] = (
            len(words),
            len(removed),
            find_maximal_runs(removed),
            kept_text,
        )
    return result


def without_repeated_bytes(corpus, window):
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        ngrams = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        kept_bytes = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        result[doc_id] = (
            len(data),
            len(removed),
            find_maximal_runs(removed),
            kept_bytes,
        )
    return result


def collect_results_by_doc_id(df):
    return {row.pop("doc_id"): tuple(row.values()) for row in records(df.drop("text"))}


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 2**23), (20, 20_000), (3, 50_000), (1, 50_000)]
)
def test_word_dedup_matches_brute_force(spark, window, bucket_bytes):
    corpus = make_repetitive_corpus()
    deduped_df = remove_repeated_windows(
        documents(spark, corpus), window, bucket_bytes=bucket_bytes
    )
    assert collect_results_by_doc_id(deduped_df) == without_repeated_windows(
        corpus, window
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(50, 2**23), (50, 12_000), (12, 50_000), (100, 50_000)]
)
def test_byte_dedup_matches_brute_force(spark, window, bucket_bytes):
    corpus = make_repetitive_corpus(1)
    deduped_df = remove_repeated_bytes(
        documents(spark, corpus), window, bucket_bytes=bucket_bytes
    )
    assert collect_results_by_doc_id(deduped_df) == without_repeated_bytes(
        corpus, window
    )


def test_multi_chunk_buckets_match_brute_force(spark, monkeypatch):
    corpus = make_repetitive_corpus(2)
    monkeypatch.setattr("seismark.llm.repeats.MOST_BUCKETS", 2)
    docs = documents(spark, corpus, partitions=6)
    assert collect_results_by_doc_id(
        remove_repeated_windows(docs, 20, bucket_bytes=500)
    ) == without_repeated_windows(corpus, 20)
    assert collect_results_by_doc_id(
        remove_repeated_bytes(docs, 50, bucket_bytes=500)
    ) == without_repeated_bytes(corpus, 50)


def test_bucket_range_partitioning_matches_brute_force(spark, monkeypatch):
    corpus = make_repetitive_corpus(4)
    monkeypatch.setattr("seismark.llm.repeats.MOST_DIRECT_BUCKETS", 2)
    docs = documents(spark, corpus, partitions=5)
    assert collect_results_by_doc_id(
        remove_repeated_windows(docs, 20, bucket_bytes=18_000)
    ) == without_repeated_windows(corpus, 20)
    assert collect_results_by_doc_id(
        remove_repeated_bytes(docs, 50, bucket_bytes=18_000)
    ) == without_repeated_bytes(corpus, 50)


def test_prefix_group_exceeding_sort_batch_size_loses_no_windows(spark, monkeypatch):
    corpus = make_repetitive_corpus(3)
    monkeypatch.setattr(suffixes, "_WINDOWS_AT_ONCE", 100)
    assert collect_results_by_doc_id(
        remove_repeated_bytes(documents(spark, corpus), 50)
    ) == without_repeated_bytes(corpus, 50)


def test_only_word_dedup_removes_duplicates_within_a_document(spark):
    passage = prose(random.Random(0), 30)
    docs = documents(spark, {1: f"{passage} {passage}"})
    assert collect_tuples(remove_repeated_windows(docs), "n_removed", "kept_text") == [
        (30, passage)
    ]
    assert collect_tuples(remove_repeated_bytes(docs), "n_removed") == [(0,)]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark, remove):
    passage = prose(random.Random(0), 30)
    rows = [
        (1, passage),
        (1, passage),
        (1, None),
        (2, passage),
        (None, passage),
        (None, passage),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("_spans", "spans", "n_removed", "a.b")}
    )
    deduped_df = remove(docs)
    assert collect_tuples(deduped_df, "doc_id", F.col("n_removed") > 0) == [
        (1, False),
        (2, True),
        (None, False),
        (None, False),
    ]
    assert collect_tuples(deduped_df.select("_spans", "spans", "`a.b`").distinct()) == [
        ("mine",) * 3
    ]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_tables_and_null_or_empty_text(spark, remove):
    assert collect_tuples(remove(documents(spark, {}))) == []
    assert collect_tuples(
        remove(documents(spark, {1: None, 2: ""})), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0)]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200),
    st.integers(1, 20),
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(
    values, length
):
    data = bytes(values)
    starts = np.arange(len(data) - length + 1)
    order, lcp = multikey_quicksort(
        pad_bytes(np.frombuffer(data, np.uint8)), starts, length
    )
    actual = [data[start : start + length] for start in order]
    assert actual == sorted(data[start : start + length] for start in starts)
    expected_lcp = [
        max(n for n in range(length + 1) if a[:n] == b[:n])
        for a, b in zip(actual, actual[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(0, 30), st.integers(1, 6)), min_size=1
    )
)
def test_merge_spans_returns_maximal_runs(spans):
    groups, starts, lengths = map(np.array, zip(*spans))
    expected = [
        (group, run["start"], run["end"])
        for group in sorted(set(groups))
        for run in find_maximal_runs(
            {
                start + offset
                for span_group, start, length in spans
                if span_group == group
                for offset in range(length)
            }
        )
    ]
    assert list(zip(*merge_spans(groups, starts, starts + lengths))) == expected
