"""Audit feed collection for new ids, duplicates, lag and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.operators.feed import POLL_ORDER, parse_polls, explode_poll_features
from seismark.operators.keys import first_per_key
from seismark.operators.ordering import OrderedGroups
from seismark.operators.reports import daily_lag
from seismark.session import materialize


def count_new_ids_per_poll(polls: DataFrame) -> DataFrame:
    """Count well-formed features (``listed``), ``new_ids`` and cumulative ``seen_ids`` per poll."""
    listings = explode_poll_features(polls, keep_bare_polls=True).selectExpr(
        "poll_id",
        "polled_at",
        "if(fault IS NULL, event_id, NULL) AS event_id",
        "poll_id AS listed_in",
    )
    # Grouping sets aggregate by poll and by event in one pass, so each body is parsed only once.
    grouped = listings.groupingSets(
        [["poll_id", "polled_at"], ["event_id"]], "poll_id", "polled_at", "event_id"
    ).agg(F.expr("min(listed_in) AS first_poll"), F.expr("count(event_id) AS features"))
    per_poll = grouped.groupBy(F.expr("first_poll AS poll_id")).agg(
        F.expr("max(polled_at) AS polled_at"),
        F.expr("sum(if(polled_at IS NULL, 0, features)) AS listed"),
        F.expr("count(event_id) AS new_ids"),
    )
    return (
        OrderedGroups.of(per_poll, [], ["poll_id"])
        .accumulate(sums={"seen_before": "new_ids"})
        .result()
        .selectExpr(
            "poll_id",
            "polled_at",
            "listed",
            "new_ids",
            "seen_before + new_ids AS seen_ids",
        )
    )


def count_restart_duplicates(polls: DataFrame) -> DataFrame:
    """Count the ids each collector run ``published``, and how many of them another run saw first."""
    listings = explode_poll_features(polls).filter("fault IS NULL")
    per_run_and_id = listings.groupBy("run_id", "event_id").agg(
        F.min("poll_id").alias("poll_id")
    )
    # The grouping sets yield one row per run with its id count, and one per id with the run that saw it first.
    id_counts = (
        per_run_and_id.selectExpr("*", "run_id AS seen_by")
        .groupingSets([["run_id"], ["event_id"]], "run_id", "event_id")
        .agg(
            F.expr("min_by(seen_by, poll_id) AS credited_run"),
            F.expr("count(*) AS ids"),
        )
        .groupBy(F.expr("credited_run AS run_id"))
        .agg(
            F.expr("sum(if(event_id IS NULL, ids, 0)) AS published"),
            F.expr("count(event_id) AS seen_first"),
        )
    )
    runs = polls.groupBy("run_id").agg(
        F.expr("count(*) AS polls"),
        F.expr("min(polled_at) AS started_at"),
        F.expr("max(polled_at) AS ended_at"),
    )
    return runs.join(id_counts, "run_id", "left").selectExpr(
        *runs.columns,
        "coalesce(published, 0) AS published",
        "coalesce(published - seen_first, 0) AS repeated",
    )


def compute_listing_lag(polls: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the lag in seconds from an event to the first poll that listed it."""
    listings = (
        explode_poll_features(polls)
        .filter("fault IS NULL")
        .select("event_id", *POLL_ORDER, "event_time", "polled_at")
    )
    return daily_lag(
        materialize(first_per_key(listings, ["event_id"], POLL_ORDER)),
        until="polled_at",
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Find each sequence of consecutive failed polls within a run, along with its recovery time."""
    # Checkpoint first, otherwise sampling the range partition bounds would parse every body again.
    poll_statuses = materialize(
        parse_polls(polls).selectExpr(
            "run_id", "poll_id", "polled_at", "poll_fault IS NOT NULL AS failed"
        )
    )
    # Gaps and islands: grouping by the previous successful poll yields an outage plus the poll that ends it.
    return (
        OrderedGroups.of(poll_statuses, ["run_id"], ["poll_id"])
        .accumulate(maxima={"last_sound": F.expr("if(failed, NULL, poll_id)")})
        .result()
        .groupBy("run_id", "last_sound")
        .agg(
            F.expr("min(poll_id) AS first_poll_id"),
            F.expr("max(poll_id) FILTER (WHERE failed) AS last_poll_id"),
            F.expr("count_if(failed) AS failed_polls"),
            F.expr("min_by(polled_at, poll_id) AS started_at"),
            F.expr("max(polled_at) FILTER (WHERE NOT failed) AS recovered_at"),
        )
        .filter("failed_polls > 0")
        .select(
            "first_poll_id",
            "last_poll_id",
            "run_id",
            "failed_polls",
            "started_at",
            "recovered_at",
        )
    )
