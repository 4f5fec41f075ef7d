"""Row numbers and running aggregates over ordered data that is too large for one task.

A plain window moves a whole group, or the whole table if unpartitioned, into one task. These operators
split the rows into range partitions ("slices"), compute within each partition, and carry one summary
row between partitions. Range bounds come from sampling, so the partitions are checkpointed to keep
them stable when a task is retried after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seismark.functions import ColumnOrName
from seismark.session import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must have no ties."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright(_place, {_ROW_BITS}) AS int)"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    position = F.expr(f"{offset_sql} + (_place & {2**_ROW_BITS - 1})")
    return sorted_df.withColumn(name, position).drop("_place")


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows, grouped by ``keys`` and ordered by ``order`` within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df``, as one group if ``keys`` is empty. ``order`` must have no ties within a group."""
        partitioned = df.repartitionByRange(*keys, *order)
        sliced = materialize(
            partitioned.withColumns(
                {"_group": F.lit(0), "_slice": F.spark_partition_id()}
            )
        )
        return cls(sliced, list(keys) or ["_group"], order)

    def accumulate(
        self,
        sums: Mapping[str, ColumnOrName] | None = None,
        maxima: Mapping[str, ColumnOrName] | None = None,
    ) -> OrderedGroups:
        """Add running sums and maxima over the preceding rows of each group, excluding the current row.

        With no preceding rows, a sum is 0 and a maximum is null. To get the previous row, take the
        maximum of a struct that begins with the order columns.
        """
        aggregations = [
            *((name, F.sum, _add, value) for name, value in (sums or {}).items()),
            *(
                (name, F.max, F.greatest, value)
                for name, value in (maxima or {}).items()
            ),
        ]
        slice_keys = [*self.keys, "_slice"]
        preceding_slices = _preceding_rows_window(self.keys, ["_slice"])
        preceding_rows = _preceding_rows_window(slice_keys, self.order)

        # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
        carry_over = (
            self.sliced.groupBy(slice_keys)
            .agg(
                *(agg_fn(value).alias(name) for name, agg_fn, _, value in aggregations)
            )
            .select(
                *slice_keys,
                F.struct(
                    *(
                        agg_fn(name).over(preceding_slices).alias(name)
                        for name, agg_fn, _, _ in aggregations
                    )
                ).alias("_carry"),
                F.count("*").over(preceding_slices).alias("_earlier_slices"),
            )
            .filter("_earlier_slices > 0")
            .drop("_earlier_slices")
        )
        running_columns = {
            name: combine_fn(
                agg_fn(value).over(preceding_rows), F.col(f"_carry.{name}")
            )
            for name, agg_fn, combine_fn, value in aggregations
        }
        joined = self.sliced.join(F.broadcast(carry_over), slice_keys, "left")
        return replace(self, sliced=joined.withColumns(running_columns).drop("_carry"))

    def result(self) -> DataFrame:
        return self.sliced.drop("_group", "_slice")


def _add(one: Column, other: Column) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
