"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismark.llm.texts import BATCH_BYTES, bounded_slices, byte_lengths
from seismark.operators.ordering import OrderedGroups
from seismark.session import default_settings, new_run_dir

BatchFunction = Callable[..., Mapping[str, object]]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, dropping rows with a null id."""
    selected = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    )
    return selected.where("doc_id IS NOT NULL")


def isolate_text_column(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Select ``text`` and nest the input columns in a ``row`` struct, so derived columns cannot overwrite them."""
    return docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deduplicate documents by id, keeping the row whose text sorts last.

    Rows with a null id are all kept: they cannot be referenced, so they are never compared.
    The id column is checked for duplicates first, which avoids shuffling the full rows when
    the ids are already unique.
    """
    docs_with_id = docs.where(F.col(id_column).isNotNull())
    if (
        docs_with_id.groupBy(F.col(id_column).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return docs
    rows = docs_with_id.select(
        F.col(id_column).alias("id"),
        text_bytes(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    deduplicated = (
        rows.groupBy("id").agg(F.max_by("row", "text").alias("row")).select("row.*")
    )
    return deduplicated.union(docs.where(F.col(id_column).isNull()))


def join_doc_column(
    docs: DataFrame, id_column: str, lookup: DataFrame, column: str, alias: str
) -> DataFrame:
    """Left join ``column`` of ``lookup`` onto ``docs`` as ``alias``. ``lookup`` must be unique on ``doc_id``."""
    join_key = unique_column_name(docs, f"{alias}_id")
    values = lookup.select(F.col("doc_id").alias(join_key), F.col(column).alias(alias))
    return docs.join(values, F.col(id_column) == F.col(join_key), "left").drop(join_key)


def with_batch_columns(
    df: DataFrame,
    schema: str,
    batch_fn: BatchFunction,
    text: Column,
    *extra_cols: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to size-bounded batches.

    ``batch_fn`` receives ``text`` and ``extra_cols`` as Arrow arrays and maps each output column to its values.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(byte_lengths(batch.field(0)), batch_bytes):
                outputs = batch_fn(*batch[row_slice].flatten())
                columns = [
                    _to_arrow_array(outputs[field.name], field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic, or a filter on an output column makes the optimizer evaluate it twice.
    batch_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    temp_column = unique_column_name(df, "_findings")
    inputs = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate((text, *extra_cols)))
    )
    result = df.withColumn(temp_column, batch_udf(inputs))
    return result.withColumns(
        {field: F.col(temp_column)[field] for field in output_schema.names}
    ).drop(temp_column)


def _to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def materialize(df: DataFrame, label: str, **options: object) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so it is computed only once.

    Like a checkpoint, the result survives executor loss, but it is also compressed and supports column
    pruning. Upstream shuffle files are cleaned up immediately instead of at a later garbage collection.
    """
    path = new_run_dir(df.sparkSession, label)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def iter_item_blocks(
    items: DataFrame, block_bytes: int, row_bytes: int = 16
) -> Iterator[pa.Table]:
    """Collect distinct ``item_id`` and ``text`` rows to the driver, one block at a time.

    A row's size is its text length plus ``row_bytes``. A block holds at most ``block_bytes``, excluding its last row.
    """
    running_sums = {"before": F.octet_length("text") + row_bytes}
    ordered = (
        OrderedGroups.of(items, [], ["item_id", "text"])
        .accumulate(sums=running_sums)
        .result()
    )
    blocks = materialize(
        ordered.selectExpr("item_id", "text", f"before DIV {block_bytes} AS block"),
        "blocks",
    )
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.where(F.col("block") == block_id).toArrow()


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a size-bounded value and destroy it on exit. Call ``materialize`` on dependent results before then."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
