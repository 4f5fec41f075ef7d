"""Approximate aggregates and membership tests using mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.grid import with_cells
from seismark.functions.times import utc_date
from seismark.operators.messages import decode

# Sketches are merged in two stages, first within these partition groups, to limit the fan-in of any one task.
_PARTITION_GROUP_EXPR = "spark_partition_id() DIV 256 AS part"

# 2^15 registers: at most 16 KB per day, with a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15

# A KLL sketch of this size is exact up to 4,000 values and has a rank error below 0.1% beyond that.
_KLL_SIZE = 4000

# The frequent-items sketch undercounts by less than 0.05% of all rows with this many counters.
_MAX_TRACKED_CELLS = 10_000

# Bloom filter sizing: 16 bits per id, in blocks of four words, with each id setting two bits per word.
# The false positive rate is about 0.2%, and storage is 2.5 bytes per id including the block number.
_IDS_PER_BLOCK = 16
_WORD_INDICES = range(4)
_BLOCKS_PER_FILE = 2_000_000


def build_daily_id_sketches(messages: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the event ids sent on each UTC date."""
    # Hash the ids first, because the sketch ignores empty strings.
    return (
        decode(messages, ["event_id"])
        .filter("event_id IS NOT NULL")
        .select(
            utc_date("sent_at").alias("sent_date"),
            F.expr(_PARTITION_GROUP_EXPR),
            F.xxhash64("event_id").alias("id"),
        )
        .groupBy("sent_date", "part")
        .agg(F.hll_sketch_agg("id", _HLL_LOG_REGISTERS).alias("ids"))
        .groupBy("sent_date")
        .agg(F.hll_union_agg("ids").alias("ids"))
    )


def distinct_ids(sketches: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate the distinct id count for each day and for the ``trailing_days`` window ending on that day."""
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {trailing_days - 1})) AS age")
        .groupBy(F.expr("date_add(sent_date, age) AS sent_date"))
        .agg(
            F.expr("max(if(age = 0, hll_sketch_estimate(ids), NULL)) AS day_ids"),
            F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS week_ids"),
        )
        .filter("day_ids IS NOT NULL")
    )


def estimate_daily_quantiles(
    events: DataFrame,
    measures: Sequence[str] = ("magnitude", "depth_km"),
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each measure per UTC date, plus an 'all' rollup over the whole table."""
    partial_sketches = (
        events.select(
            utc_date("event_time").alias("day"),
            F.expr(_PARTITION_GROUP_EXPR),
            *measures,
        )
        .unpivot(["day", "part"], list(measures), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("day", "measure", "part")
        .agg(F.expr(f"kll_sketch_agg_double(value, {_KLL_SIZE}) AS sketch"))
    )
    merge_expr = F.expr(f"kll_merge_agg_double(sketch, {_KLL_SIZE}) AS sketch")
    return (
        partial_sketches.groupBy("day", "measure")
        .agg(merge_expr)
        .groupingSets([["day", "measure"], ["measure"]], "day", "measure")
        .agg(merge_expr)
        .selectExpr(
            "coalesce(CAST(day AS string), 'all') AS event_day",
            "measure",
            "kll_sketch_get_n_double(sketch) AS value_count",
            *(
                f"kll_sketch_get_quantile_double(sketch, {percent / 100}D) AS p{percent}"
                for percent in percents
            ),
        )
    )


def estimate_busy_cells(events: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find the cells whose estimated count is at least ``min_share`` of all events, using fixed memory."""
    partial_sketches = (
        with_cells(events)
        .selectExpr("concat(lat_cell, ' ', lon_cell) AS cell", _PARTITION_GROUP_EXPR)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(cell, {_MAX_TRACKED_CELLS}) AS sketch"),
            F.expr("count(*) AS events"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches raises an error.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_CELLS}) AS sketch"),
        F.expr("sum(events) AS total_events"),
    )
    return (
        merged_sketch.selectExpr(
            "total_events",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / min_share) + 1}))",
        )
        .filter(F.col("count") >= F.col("total_events") * min_share)
        .selectExpr(
            "CAST(split_part(item, ' ', 1) AS bigint) AS lat_cell",
            "CAST(split_part(item, ' ', 2) AS bigint) AS lon_cell",
            "count AS estimated_events",
            "total_events",
        )
    )


def _with_bloom_bits(ids: DataFrame, num_blocks: int) -> DataFrame:
    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, CAST(shiftright(bits, {6 * index}) & 63 AS int))"

    return ids.selectExpr(
        "*",
        f"pmod(xxhash64(event_id), {num_blocks}L) AS block",
        "xxhash64(1, event_id) AS bits",
    ).selectExpr(
        "*",
        *(
            f"{bit_mask_sql(2 * word)} | {bit_mask_sql(2 * word + 1)} AS mask_{word}"
            for word in _WORD_INDICES
        ),
    )


def id_filter(stored: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the stored ids as a distributed table, without collecting it."""
    num_blocks = max(1, math.ceil(stored.count() / _IDS_PER_BLOCK))
    return (
        _with_bloom_bits(stored.select("event_id"), num_blocks)
        .groupBy("block")
        .agg(*(F.expr(f"bit_or(mask_{word}) AS word_{word}") for word in _WORD_INDICES))
        .selectExpr("*", f"{num_blocks}L AS blocks")
        .repartition(math.ceil(num_blocks / _BLOCKS_PER_FILE), "block")
    )


def probe_bloom_filter(incoming: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored`` by probing a Bloom filter from ``id_filter``. There are no false negatives."""
    first_row = bloom_filter.select("blocks").first()
    all_bits_set = " AND ".join(
        f"(word_{word} & mask_{word}) = mask_{word}" for word in _WORD_INDICES
    )
    return (
        _with_bloom_bits(incoming, first_row.blocks if first_row else 1)
        .join(bloom_filter, "block", "left")
        .selectExpr(
            *incoming.columns, f"coalesce({all_bits_set}, false) AS maybe_stored"
        )
    )
