"""Omori-Utsu law: the aftershock rate decays as (t + c) ** -p, where t is the time since the main shock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.times import HOUR_MICROS
from seismark.operators.keys import join_lookup

# Candidate values of c, in hours. p is searched from 0 (a constant rate) to MAX_DECAY in steps of 0.01.
OFFSETS_HOURS = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0)
MAX_DECAY = 3


def fit_decay_by_family(
    events: DataFrame, chains: DataFrame, min_aftershocks: int = 30
) -> DataFrame:
    """Fit ``decay`` (p) and ``offset_hours`` (c) by maximum likelihood for each large family in ``chains``.

    For a given c, the likelihood depends on the delays only through a single sum, so a family of any
    size aggregates to a few sufficient statistics that determine the best p. ``final_hourly_rate`` is
    the fitted rate at the family's last aftershock.
    """
    family_events = (
        chains.filter(F.col("family_size") > min_aftershocks)
        .select("event_id", "root_id")
        .join(events.select("event_id", "event_time", "magnitude"), "event_id")
    )
    main_shock_cols = ("root_id", "main_time", "main_magnitude")
    is_main = F.col("event_id") == F.col("root_id")
    main_shocks = (
        family_events.filter(is_main)
        .select("root_id", "event_time", "magnitude")
        .toDF(*main_shock_cols)
    )
    delay = (F.unix_micros("event_time") - F.unix_micros("main_time")) / HOUR_MICROS
    log_sums = (
        F.struct(F.lit(c).alias("c"), F.sum(F.ln(delay + c)).alias("log_sum"))
        for c in OFFSETS_HOURS
    )
    family_stats = (
        join_lookup(family_events.filter(~is_main), main_shocks, ["root_id"])
        .groupBy(*main_shock_cols)
        .agg(
            F.count("*").alias("aftershocks"),
            F.max(delay).alias("span_hours"),
            F.array(*log_sums).alias("offsets"),
        )
    )
    p, c = F.col("best.p"), F.col("best.c")
    final_rate = (
        F.col("aftershocks")
        * F.pow(F.col("span_hours") + c, -p)
        / _omori_integral(p, c)
    )
    return family_stats.withColumn(
        "best", F.array_max(F.transform("offsets", _estimate_decay))
    ).select(
        *main_shock_cols,
        "aftershocks",
        "span_hours",
        p.alias("decay"),
        c.alias("offset_hours"),
        final_rate.alias("final_hourly_rate"),
    )


def _estimate_decay(offset: Column) -> Column:
    """Find the maximum-likelihood p for one candidate c by binary search. The likelihood is unimodal in p."""

    def log_likelihood(p_hundredths: Column) -> Column:
        p = p_hundredths / 100
        return -p * offset["log_sum"] - F.col("aftershocks") * F.ln(
            _omori_integral(p, offset["c"])
        )

    def advance_search(acc: Column, step: Column) -> Column:
        candidate = acc + step
        is_increasing = (candidate <= 100 * MAX_DECAY) & (
            log_likelihood(candidate) > log_likelihood(candidate - 1)
        )
        return F.when(is_increasing, candidate).otherwise(acc)

    def build_result(best: Column) -> Column:
        return F.struct(
            log_likelihood(best).alias("log_likelihood"),
            (best / 100).alias("p"),
            offset["c"].alias("c"),
        )

    step_sizes = [2**power for power in reversed(range((100 * MAX_DECAY).bit_length()))]
    return F.aggregate(F.lit(step_sizes), F.lit(0), advance_search, build_result)


def _omori_integral(p: Column, c: Column) -> Column:
    """Integrate (t + c) ** -p from 0 to the family's ``span_hours``."""
    log_ratio = F.log1p(F.col("span_hours") / c)
    return F.when(p == 1, log_ratio).otherwise(
        F.pow(c, 1 - p) * F.expm1((1 - p) * log_ratio) / (1 - p)
    )
