"""Exact percentiles of groups that do not fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.operators.keys import join_lookup


def exact_percentiles(
    df: DataFrame, key: str, value: str, percents: Sequence[int], bucket_bits: int = 20
) -> DataFrame:
    """Compute nearest-rank percentiles of the bigint column ``value`` per ``key``, as ``p<percent>``.

    The first pass builds a histogram with bucket width ``2 ** bucket_bits`` and finds the bucket of each
    percentile. The second pass counts only the values in those buckets. Neither sorts the input rows, and
    the window sizes depend on the range of the values rather than on the row count.
    """
    bucketed = df.selectExpr(
        key, value, f"shiftright({value}, {bucket_bits}) AS bucket"
    )
    key_window = Window.partitionBy(key)
    histogram = (
        bucketed.groupBy(key, "bucket")
        .agg(F.expr("count(*) AS size"))
        .withColumns(
            {
                "below": F.sum("size").over(key_window.orderBy("bucket"))
                - F.col("size"),
                "total": F.sum("size").over(key_window),
            }
        )
    )
    rank_columns = [f"rank_{percent}" for percent in percents]
    target_buckets = (
        histogram.selectExpr(
            key,
            "bucket",
            "size",
            *(
                f"(total * {percent} + 99) DIV 100 - below AS rank_{percent}"
                for percent in percents
            ),
        )
        .filter(" OR ".join(f"{rank} BETWEEN 1 AND size" for rank in rank_columns))
        .drop("size")
    )
    return (
        join_lookup(bucketed, target_buckets, [key, "bucket"])
        .groupBy(key, "bucket", *rank_columns, value)
        .count()
        .withColumn(
            "covered",
            F.sum("count").over(Window.partitionBy(key, "bucket").orderBy(value)),
        )
        .groupBy(key)
        .agg(
            *(
                F.expr(
                    f"min({value}) FILTER (WHERE covered >= rank_{percent}) AS p{percent}"
                )
                for percent in percents
            )
        )
    )
