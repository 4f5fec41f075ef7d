"""Helpers that build small corpora for the corpus operator tests. All test text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é", "ßu", "ng", "dor"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return the text with ``count`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Mapping | Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame from a mapping, or from pairs to allow null or duplicate IDs."""
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def items(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Build a DataFrame like ``documents``, with ``item_id`` as the ID column."""
    return documents(spark, rows, 2).withColumnRenamed("doc_id", "item_id")


def make_repetitive_corpus(seed: int = 0) -> dict[int, str | None]:
    """Generate texts with duplicates, shared and overlapping passages, repeats and edge cases, keyed by random ID."""
    rng = random.Random(seed)
    passages = [prose(rng, count) for count in (9, 19, 20, 21, 45, 120)]
    texts: list[str | None] = [
        None,
        "",
        " \t\n",
        "one",
        "echo " * 300,
        "echo " * 40,
        "ab" * 400,
        "x" * 5000,
        "\0" * 80,
    ]
    for _ in range(60):
        passage = rng.choice(passages)
        suffix = passage[rng.randrange(12) :]
        texts.append(
            rng.choice([" ", "\n", "\t \r\n"]).join(
                [prose(rng, rng.randrange(40)), suffix, prose(rng, 5)]
            )
        )
    texts += [
        replace_random_words(rng, passages[-1], 2) for _ in range(10)
    ] + rng.choices(texts, k=15)
    texts += [" ".join(rng.choices(["a", "b"], k=400)) for _ in range(4)] + [
        f"{passages[4]} {passages[4]}",
        prose(rng, 20_000),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(rng, count).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * count),
    )
    return rng.choice(variants)
