"""Test benchmark decontamination against unbanded alignment of every probe with every document."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from seismark.llm import decontamination
from seismark.llm.decontamination import LeakCriteria, find_leaks
from tests.llm.corpus import documents, prose
from tests.support import make_df, records, collect_tuples

SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioué"]


def benchmark(spark, items):
    return make_df(
        spark,
        "item_id long, text string",
        ({"item_id": item_id, "text": text} for item_id, text in items),
    )


def normalize_to_code_points(text):
    return np.array([ord(char) for char in (text or "").lower() if char.isalnum()])


def min_edit_distance(probe, text):
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in probe:
        row = np.minimum(row + 1, np.append(len(probe), row[:-1] + (text != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def leak_edit_distance(item, text, criteria):
    if len(normalize_to_code_points(item)) < criteria.min_chars:
        return (
            0
            if re.search(
                r"\b%s\b" % r"\W*".join(map(chr, normalize_to_code_points(item))),
                text or "",
            )
            else None
        )
    item, text = normalize_to_code_points(item), normalize_to_code_points(text)
    probe_length = min(len(item), criteria.probe_chars)
    starts = {
        *range(0, len(item) - probe_length, criteria.probe_chars // 4),
        len(item) - probe_length,
    }
    edits = min(
        min_edit_distance(item[start : start + probe_length], text) for start in starts
    )
    return edits if 100 * edits <= criteria.edit_percent * probe_length else None


def mutate_text(rng, text, num_edits):
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
    return "".join(chars)


def test_leaks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 300)
    rng, criteria = random.Random(0), LeakCriteria()
    items = {
        i: prose(rng, count, SYLLABLES) for i, count in enumerate((3, 7, 12, 18, 40))
    } | {5: "ha " * 60}
    texts = [None, "", "ha" * 500, items[3][:50], items[3][50:]]
    for _ in range(150):
        item = rng.choice(list(items.values()))
        passage = mutate_text(
            rng,
            item[rng.choice([0, 0, len(item) // 3]) :],
            rng.randrange(len(item) // 4),
        )
        texts.append(
            f"{prose(rng, rng.randrange(9), SYLLABLES)} {passage} {prose(rng, rng.randrange(9), SYLLABLES)}"
        )

    docs_df = documents(spark, enumerate(texts), 1).sort("doc_id")
    result_df = find_leaks(
        docs_df, benchmark(spark, items.items()), criteria, block_bytes=200
    )
    actual = {
        (row["doc_id"], leak["item_id"]): leak["edits"]
        for row in records(result_df)
        for leak in row["leaks"]
    }
    expected = {
        (doc_id, item_id): edits
        for doc_id, text in enumerate(texts)
        for item_id, item in items.items()
        if (edits := leak_edit_distance(item, text, criteria)) is not None
    }
    assert (
        actual == expected and 30 < len(expected) < 120 and max(expected.values()) == 8
    )


def test_short_items_match_whole_words_and_longer_items_allow_max_edits(spark):
    thirty_chars = "abcdefghijklmnopqrstuvwxyz0123"
    items = {
        1: "Who wrote Moby-Dick?",
        2: "π",
        3: "白鯨の作者",
        4: thirty_chars,
        5: "?!",
    }
    texts = [
        "Q: who wrote MOBY DICK",
        "Who wrote Moby-Dickens? 2π",
        "who wrote",
        "Moby-Dick? π.",
        "あの白鯨の作者は",
        thirty_chars.translate(str.maketrans("hpx", "999")),
        thirty_chars.translate(str.maketrans("chpx", "9999")),
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts), 1).sort("doc_id"),
        benchmark(spark, items.items()),
    )
    assert collect_tuples(result_df, "doc_id", F.inline("leaks")) == [
        (0, 1, 3, 22, 0),
        (3, 2, 11, 12, 0),
        (4, 3, 2, 7, 0),
        (5, 4, 0, 30, 3),
    ]


def test_reports_leak_spans_and_handles_edge_case_rows(spark):
    rng = random.Random(1)
    item = prose(rng, 40, SYLLABLES)
    prefix = f"😀 {prose(rng, 200_000, SYLLABLES)} "
    reformatted_item = item.upper().replace(" ", "!!\n")
    docs_df = documents(
        spark,
        [(1, f"{prefix}{item} ..."), (2, reformatted_item), (2, "clean"), (None, None)],
    )
    items_df = benchmark(
        spark, [(7, item), (7, item), (8, None), (9, ""), (None, item)]
    )
    result_df = find_leaks(
        docs_df.withColumns({"leaks": F.lit(0), "_earlier_leaks": F.lit("mine")}),
        items_df,
    )

    def make_expected_leaks(start, end):
        return [
            {"item_id": item_id, "start": start, "end": end, "edits": 0}
            for item_id in (None, 7)
        ]

    assert sorted(
        ((row["doc_id"], row["leaks"]) for row in records(result_df.drop("text"))),
        key=repr,
    ) == [
        (1, make_expected_leaks(len(prefix), len(prefix) + len(item))),
        (2, []),
        (2, make_expected_leaks(0, len(reformatted_item))),
        (None, []),
    ]
    assert (
        collect_tuples(find_leaks(docs_df, items_df.limit(0)), F.size("leaks"))
        == [(0,)] * 4
    )
    assert collect_tuples(find_leaks(docs_df.limit(0), items_df)) == []
