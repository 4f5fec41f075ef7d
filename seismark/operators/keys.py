"""Deduplication and join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seismark.session import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT_BUCKET = 2_000

_BYTES_PER_FIELD = 16
_SAMPLE_FRACTION = 0.01
_MAX_SALT_BUCKETS = 10_000

# Keys ranked beyond this limit hold too small a share of the rows to cause straggler tasks.
_MAX_HOT_KEYS = 10_000


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Map-side aggregation reduces a hot key to one row per task."""
    return _deduplicate_by_key(F.min_by, df, keys, order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _deduplicate_by_key(F.max_by, df, keys, order)


class SizedTable(NamedTuple):
    """A materialized ``table``, its number of ``rows``, and whether it is ``small`` enough to broadcast."""

    table: DataFrame
    rows: int
    small: bool


def _total_bytes(df: DataFrame) -> Column:
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join(
        [f"{_BYTES_PER_FIELD * (len(df.columns) + 1)}L", *length_exprs]
    )
    return F.expr(f"coalesce(sum({row_bytes}), 0) AS bytes")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a DataFrame of scalar columns is small enough to broadcast."""
    return df.select(_total_bytes(df)).first()[0] <= BROADCAST_BYTES


def materialize_with_size(
    df: DataFrame, broadcast_cols: Sequence[str] = ("*",)
) -> SizedTable:
    """Materialize ``df``, counting its rows and sizing the scalar ``broadcast_cols`` in the same pass."""
    observation = Observation()
    table = materialize(
        df.observe(
            observation,
            F.count("*").alias("rows"),
            _total_bytes(df.select(*broadcast_cols)),
        )
    )
    metrics = observation.get
    return SizedTable(table, metrics["rows"], metrics["bytes"] <= BROADCAST_BYTES)


def join_salted(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a table with few rows per key.

    Hot keys are detected by sampling. Their rows are spread across salt buckets, and the matching
    rows of ``other`` are replicated to each bucket. Sampling only affects load balance, never the result.
    """
    keys = list(keys)
    bucket_count_sql = f"least(count DIV {round(ROWS_PER_SALT_BUCKET * _SAMPLE_FRACTION)}, {_MAX_SALT_BUCKETS}) AS _pieces"
    bucket_counts = (
        rows.select(keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(keys)
        .count()
        .selectExpr(*keys, bucket_count_sql)
    )
    hot_keys = materialize(
        bucket_counts.filter("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(_MAX_HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(other, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_count = df.join(F.broadcast(hot_keys), keys, "left").fillna(
            {"_pieces": 1}
        )
        return with_bucket_count.withColumn("_piece", salt).drop("_pieces")

    salted = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), "_pieces"))
    replicated = add_salt(other, F.expr("explode(sequence(0L, _pieces - 1))"))
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``rows``. A larger one
    falls back to a salted join.
    """
    lookup, _, can_broadcast = materialize_with_size(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def exclude_existing_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    can_broadcast: bool | None = None,
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``table``. Both sides must have unique keys.

    A plain anti join would shuffle all of the table's keys for every small batch. If the batch's keys
    fit in a broadcast, the table is semi-joined to them first and only the matches are broadcast
    for the anti join. Pass ``can_broadcast`` if the keys have already been measured.
    """
    keys = list(keys)
    existing_keys = table.select(keys)
    batch_keys = rows.select(keys)
    if can_broadcast is None:
        can_broadcast = fits_broadcast(batch_keys)
    if can_broadcast:
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(batch_keys), keys, "left_semi")
        )
    return rows.join(existing_keys, keys, "left_anti")


def filter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter a large ``table`` to rows whose key is in ``batch``, or is not in it with 'left_anti'.

    The batch's keys are broadcast when small enough, which avoids shuffling the table.
    """
    batch_keys = batch.select(*keys)
    return table.join(
        F.broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys,
        list(keys),
        how,
    )
