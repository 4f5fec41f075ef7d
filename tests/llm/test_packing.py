"""Test tokenization and sequence packing with round trips and against optimal packings."""

import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seismark.llm import tokens
from seismark.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    fix_dominant_sets,
    pack_pieces,
    plan_sequences,
)
from seismark.llm.tokens import CachingEncoder, default_tokenizer_path, tokenize_pieces
from tests.llm.corpus import documents, prose
from tests.support import records, collect_tuples


@cache
def fewest_sequences(lengths, capacity):
    """Return the minimum sequence count by trying every way to fill the sequence containing the first piece."""

    def fill(free_space, remaining, skipped):
        if not remaining:
            return 1 + fewest_sequences(skipped, capacity)
        first, rest = remaining[0], remaining[1:]
        return min(
            [
                fill(free_space, rest, (*skipped, first)),
                *(
                    [fill(free_space - first, rest, skipped)]
                    if first <= free_space
                    else []
                ),
            ]
        )

    return fill(capacity - lengths[0], lengths[1:], ()) if lengths else 0


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_dominance_reduction_preserves_optimality(lengths):
    counts = np.bincount(lengths, minlength=21)
    num_fixed = sum(pattern.sequences for pattern in fix_dominant_sets(counts))
    remaining = tuple(np.repeat(np.arange(21), counts).tolist())
    assert num_fixed + fewest_sequences(remaining, 20) == fewest_sequences(
        tuple(sorted(lengths)), 20
    )


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_packs_all_pieces_within_capacity(histogram):
    packed_counts = Counter()
    for contents, num_sequences in plan_sequences(histogram, 64):
        assert 0 < sum(length * copies for length, copies in contents) <= 64
        for length, copies in contents:
            packed_counts[length] += copies * num_sequences
    assert packed_counts == histogram


@given(st.lists(st.integers(1, 30), max_size=80))
def test_best_fit_decreasing_matches_naive_implementation(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [i for i, load in enumerate(loads) if load + length <= 30]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    planned_loads = Counter()
    for contents, num_sequences in best_fit_decreasing(
        np.bincount(lengths, minlength=31)
    ):
        planned_loads[
            sum(length * copies for length, copies in contents)
        ] += num_sequences
    assert planned_loads == Counter(loads)


def test_fixes_dominant_sets_until_their_pieces_are_exhausted():
    counts = np.bincount([20, 20, 13, 13, 13, 7, 7, 5, 3, 2, 2], minlength=21)
    assert fix_dominant_sets(counts) == [(((20, 1),), 2), (((13, 1), (7, 1)), 2)]
    assert np.repeat(np.arange(21), counts).tolist() == [2, 2, 3, 5, 13]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    path = Path(default_tokenizer_path()).with_name(vocabulary)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = CachingEncoder(path.read_text())
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "it",
        "'s",
        "'",
        "12",
        "é",
        "語",
        "😀",
        "!",
        ".",
        "\r\n",
        "<|endoftext|>",
    ]
    for batch_size in (3000, 1, 3000, 300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    corpus = {doc_id: prose(rng, rng.randrange(40)) for doc_id in range(200)}
    corpus |= {
        -1: None,
        -2: "",
        -3: " a" * 63,
        -4: " a" * 64,
        -5: " a" * 127,
        -6: prose(rng, 3000),
    }
    packed_df = pack_pieces(tokenize_pieces(documents(spark, corpus), 64), 64)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }

    tokens_by_doc = {doc_id: [] for doc_id in corpus}
    for doc_id, piece, start, length, sequence_id, offset in collect_tuples(
        packed_df.drop("ids")
    ):
        assert start == len(tokens_by_doc[doc_id]) and (piece == 0 or length == 64)
        tokens_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert tokens_by_doc == {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for key, text in corpus.items()
    }
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= total_tokens / 64 * 1.01 + 1


def test_packs_edge_case_rows_at_distinct_offsets(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, "a")]).withColumn(
        "length", F.lit("mine")
    )
    pieces_df = tokenize_pieces(docs_df, 6).withColumns(
        {"offset": F.lit(9), "_position": F.lit("mine")}
    )
    assert collect_tuples(
        pack_pieces(pieces_df, 6), "sequence_id", "offset", "_position"
    ) == [(0, offset, "mine") for offset in (0, 2, 4)]
    assert collect_tuples(pack_pieces(pieces_df.limit(0), 6)) == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 1)
