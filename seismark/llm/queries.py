"""Named queries that each apply one corpus operator to a whole table with production settings.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains a Parquet file or directory named
``<table>.parquet`` for each table. Long texts are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.llm import (
    codes,
    decontamination,
    extraction,
    jaccard,
    language,
    neighbours,
    packing,
    quality,
    search,
    secrets,
    substrings,
    suffixes,
    tokens,
    toxicity,
)
from seismark.llm.frames import materialize
from seismark.operators.keys import join_lookup
from seismark.sources.captures import capture_path

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(capture_path(data_dir, name))


def fold_index(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id cast to a string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality model for ``docs``, holding out the labels in the first of five folds."""
    return quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(fold_index(5) != 0)
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece with its sequence, offset and a checksum of its token ids."""
    pieces = tokens.tokenize_pieces(docs, SEQUENCE_TOKENS)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Return the same packing as ``build_packed_pieces``, as one row per sequence with its token ids."""
    return packing.assemble_sequences(
        packing.pack_pieces(
            tokens.tokenize_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS
        )
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, with counts and a digest of the base pattern matches.

    A span covers the full pattern match, so the span of an assignment starts at the variable name.
    """

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(secrets.SECRET_KINDS)), secret["kind"])
        span = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return F.struct(
            secret["match_start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(matches: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(matches, to_sortable_span))["span"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secrets.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word window that duplicates an earlier one, and hash the remaining text."""
    cleaned = substrings.remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and pack the pieces into as few 2,048-token sequences as possible."""
    return build_packed_pieces(read_table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extraction.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard.cluster_documents(
        docs, jaccard.SimilarityConfig(words=4, percent=85)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels in one of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_model(spark, docs, data_dir).score(docs)
    return scored.select(
        "doc_id",
        (fold_index(5) == 0).alias("held_out"),
        "score",
        F.col("keep").cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out the labels in one of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_index(4) == 2
    predictions = language.fit_language_model(docs.filter(~held_out)).predict(docs)
    prediction_columns = F.col("language").alias("lang_pred"), F.col(
        "confidence"
    ).alias("score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *prediction_columns, "rejected"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, and hash the remaining bytes."""
    cleaned = suffixes.remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matched items and their positions."""
    leaks_df = decontamination.find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    num_leaks = F.size("leaks").cast("long")
    return leaks_df.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_items"),
        "leaks",
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all documents and return the top ten by BM25 score for each benchmark item."""
    index = search.build_index(
        read_table(spark, data_dir, "documents"), search.Bm25(k1_tenths=8, b_percent=90)
    )
    return index.search(read_table(spark, data_dir, "benchmark"), 10)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 bytes, and report the quantization error per row and in total per label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = codes.fit_codebooks(vectors, parts=16, size=64, rounds=2, scale=256)
    # Serialize the label as JSON to get a null-safe join key.
    label = F.to_json(F.struct("label")).alias("label")
    code = F.lower(F.hex("code")).alias("code")
    encoded = materialize(
        codebooks.encode(vectors).select("vec_id", code, "error", label), "codes"
    )
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = F.lit(codebooks.digest()).alias("codebooks_sha256")
    return join_lookup(encoded, label_errors, ["label"]).select(
        "vec_id", "code", "error", "label_error", digest
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels in one of three folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold_index(3) == 1
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = F.col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )
