"""Test the corpus pipeline and named queries on a small corpus seeded with known cases."""

import hashlib
import random

import numpy as np
import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

import corpus_pipeline
from seismark.llm import queries
from seismark.llm.tokens import default_tokenizer_path
from tests.llm.corpus import SYLLABLES, documents, replace_random_words, junk, prose
from tests.support import make_arrow_table, records, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string, leaks string, row string"

# Dummy credential for testing.
CREDENTIAL = "0123456789abcdef" * 2


def write_tables(folder, texts, item):
    docs = (
        {"doc_id": key, "text": text, "n_chars": len(text or ""), "keep": "mine"}
        for key, text in texts.items()
    )
    labels = ({"doc_id": key, "quality": int(key >= 30)} for key in texts if key < 150)
    parquet.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs), folder / "documents.parquet"
    )
    parquet.write_table(
        make_arrow_table("doc_id long, quality int", labels), folder / "labels.parquet"
    )
    parquet.write_table(
        make_arrow_table("item_id long, text string", [{"item_id": 1, "text": item}]),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(0)
    item = prose(rng, 30)
    texts = {
        key: (junk if key < 30 else prose)(rng, rng.randint(100, 300))
        for key in range(150)
    }
    texts |= {
        200: texts[50],
        201: replace_random_words(rng, texts[51], 1),
        202: f"{prose(rng, 99)} {item}",
    }
    texts |= {203: f'{prose(rng, 200)} token = "{CREDENTIAL}"'}
    return texts, write_tables(tmp_path_factory.mktemp("corpus"), texts, item)


def test_each_stage_processes_previous_stage_output(spark, planted):
    texts, data_dir = planted
    docs_df = queries.read_table(spark, data_dir, "documents")
    ids, removed_by_stage, schema = set(texts), {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, data_dir).toArrow())
        output_ids = {doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")}
        removed_by_stage[name], ids = ids - output_ids, output_ids
        assert docs_df.dtypes == schema
    assert removed_by_stage == {
        "quality": set(range(30)),
        "near_duplicates": {200, 201},
        "decontamination": {202},
        "secrets": set(),
    }
    expected = {key: texts[key].replace(CREDENTIAL, "[SECRET]") for key in ids}
    assert collect_tuples(docs_df, "doc_id", "text", "n_chars", "keep") == sorted(
        (key, text, len(text), "mine") for key, text in expected.items()
    )
    assert {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.pack_sequences(spark, docs_df, data_dir), "doc_id"
        )
    } == ids


@pytest.mark.parametrize("texts", [{}, {40: None, 41: "", 42: None}])
def test_pipeline_handles_corpus_without_text(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(spark, write_tables(tmp_path, texts, None))
    assert collect_tuples(pieces_df, "doc_id", "length", "offset") == [
        (key, 1, offset) for offset, key in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [300, 300, 301, 302, 303, 304]),
        ("near_duplicates", [300, 302, 305, 306]),
        ("decontamination", [300, 300, 301, 302, 304, 305, 305, 306]),
        ("secrets", [300, 300, 301, 302, 303, 304, 305, 305, 306]),
        ("packing", [300, 300, 301, 302, 303, 304, 305, 305, 306]),
    ],
)
def test_stage_handles_duplicates_ties_and_long_texts_without_truncation(
    spark, planted, name, expected
):
    (texts, data_dir), rng = planted, random.Random(5)
    [(item,)] = collect_tuples(queries.read_table(spark, data_dir, "benchmark"), "text")
    short_text = prose(rng, 200)
    long_text = prose(rng, 60_000, [*SYLLABLES, *"abcdefghijklmnopqrstuvw"])
    rows = [
        (300, short_text),
        (300, short_text),
        (301, short_text),
        (302, long_text),
        (303, f"{long_text} {item}"),
    ]
    rows += [(304, f"{long_text} token={CREDENTIAL}"), *[(305, "buy | " * 99)] * 2]
    rows += [(306, f"{prose(rng, 200)} {'BUY!! ' * 200_000}")]
    labelled_rows = [
        (key, text) for key, text in texts.items() if key < 150 and name == "quality"
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows + labelled_rows), data_dir
    )
    actual = [row for row in records(result_df) if row["doc_id"] >= 300]
    assert sorted(row["doc_id"] for row in actual if not row.get("piece")) == expected
    if name == "secrets":
        assert {row["text"] for row in actual} == {
            text.replace(CREDENTIAL, "[SECRET]") for _, text in rows
        }
    if name == "packing":
        encode = Tokenizer.from_file(default_tokenizer_path()).encode
        assert sum(row["length"] for row in actual) == sum(
            len(encode(text, None, False, False)) + 1 for _, text in rows
        )
        assert len({(row["sequence_id"], row["offset"]) for row in actual}) == len(
            actual
        )


def test_pipeline_can_output_token_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    [row] = records(
        corpus_pipeline.run(
            spark, write_tables(tmp_path, {1: f"token={CREDENTIAL}"}, None), True
        )
    )
    ids = np.frombuffer(row["ids"], "<u4").tolist()
    assert (
        Tokenizer.from_file(default_tokenizer_path()).decode(ids[:-1]),
        ids[-1],
    ) == ("token=[SECRET]", 0)


def test_secret_scan_reports_spans_and_digest(spark, planted):
    texts, data_dir = planted
    assignment_start = texts[203].index('token = "')
    secret_start = texts[203].index(CREDENTIAL)
    spans = f"assign:{assignment_start}:{secret_start + 32},hex:{secret_start}:{secret_start + 32}"
    rows = {
        row.pop("doc_id"): tuple(row.values())
        for row in records(queries.secret_scan(spark, data_dir))
    }
    assert rows[203] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert rows[50] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
