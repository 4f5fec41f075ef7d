"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. Null text is treated as an empty string, and every stage
accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.llm.decontamination import find_leaks
from seismark.llm.frames import isolate_text_column, materialize
from seismark.llm.jaccard import SimilarityConfig, drop_near_duplicates
from seismark.llm.queries import (
    build_packed_pieces,
    build_packed_sequences,
    train_quality_model,
    read_table,
)
from seismark.llm.secrets import redact_secrets


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality model trained on ``labels``; keep all rows if there is no training data.

    Scores are computed over the full text, so duplicate rows and identical texts are kept or dropped together.
    A text that scores exactly at the threshold is kept.
    """
    scored_df = train_quality_model(spark, docs, data_dir).score(
        isolate_text_column(docs)
    )
    return scored_df.filter("keep").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows are also deduplicated by id. Rows with a null id or no words never match and are kept.
    Similarity is computed over all shingles, regardless of text length.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` passage anywhere in their text, regardless of its length.

    The edit distance limit is inclusive. Rows are evaluated independently, so duplicate rows are kept
    or dropped together.
    """
    leaks_df = find_leaks(
        isolate_text_column(docs), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.filter(F.size("leaks") == 0).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials in each text and update its ``n_chars``. Rows without credentials are unchanged.

    No rows are dropped, including duplicates. Identical, overlapping or adjacent matches are merged into
    one mask, and long texts are scanned in full.
    """
    redacted_text = F.col("redacted_text")
    row = F.col("row")
    updated_row = row.withField("text", redacted_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    redacted_df = redact_secrets(isolate_text_column(docs))
    return redacted_df.select(
        F.when(redacted_text.isNull(), row).otherwise(updated_row).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    Longer texts are split into as many chunks as needed. Chunks of equal length are placed in id order,
    and duplicate rows are packed separately.
    """
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, with_tokens: bool = False) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output to the shared folder.

    If ``with_tokens`` is set, the last stage returns training-ready sequences with their token ids.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1] if with_tokens else STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return (
        materialize(build_packed_sequences(docs), "sequences") if with_tokens else docs
    )
