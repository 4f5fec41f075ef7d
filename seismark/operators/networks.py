"""Merge the reports of several networks into a single catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.operators.duplicates import NETWORK_CODE_LENGTH
from seismark.operators.keys import first_per_key, join_lookup, filter_by_keys
from seismark.schemas import EVENT_FIELDS
from seismark.session import materialize


def compute_magnitude_bias(duplicates: DataFrame) -> DataFrame:
    """Compute the mean magnitude difference, ``network`` minus ``other_network``, from duplicate reports.

    Each pair of networks appears once, in alphabetical order, regardless of which reported first.
    """

    def network_code(id_column: str) -> Column:
        return F.substring(id_column, 1, NETWORK_CODE_LENGTH)

    later_network = network_code("event_id")
    earlier_network = network_code("same_as")
    difference = F.col("magnitude_change") * F.when(
        later_network < earlier_network, 1
    ).otherwise(-1)
    return duplicates.groupBy(
        F.least(later_network, earlier_network).alias("network"),
        F.greatest(later_network, earlier_network).alias("other_network"),
    ).agg(
        F.count("*").alias("shared_shocks"),
        F.avg(difference).alias("mean_difference"),
        (F.stddev(difference) / F.sqrt(F.count("*"))).alias("standard_error"),
    )


def merged_catalogue(events: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row per earthquake: its first report's fields, with the mean magnitude of all its reports.

    A report is merged into its match in ``duplicates`` if that match is the first report of an earthquake
    and no earlier report from the same network was merged into it. Otherwise it counts as a separate
    earthquake. Each earthquake therefore has at most one report per network, each matching the first
    directly, and a dense sequence cannot be merged transitively into a single earthquake.
    """
    candidate_links = duplicates.select(
        "same_as",
        F.left("event_id", F.lit(NETWORK_CODE_LENGTH)).alias("network"),
        "gap_micros",
        "event_id",
    )
    links = first_per_key(
        candidate_links, ["same_as", "network"], ["gap_micros", "event_id"]
    ).select("event_id", "same_as")
    merge_links = _filter_odd_depth_links(materialize(links))
    reports = events.select(*EVENT_FIELDS)
    duplicate_stats = (
        join_lookup(reports, merge_links, ["event_id"])
        .groupBy(F.col("same_as").alias("event_id"))
        .agg(
            F.count("*").alias("more"),
            *(
                agg_fn("magnitude").alias(agg_fn.__name__)
                for agg_fn in (F.sum, F.min, F.max)
            ),
        )
    )
    first_reports = join_lookup(
        filter_by_keys(reports, merge_links, ["event_id"], "left_anti"),
        duplicate_stats,
        ["event_id"],
        "left",
    )
    return first_reports.withColumns(
        {
            "magnitude": F.expr(
                "(magnitude + zeroifnull(sum)) / (1 + zeroifnull(more))"
            ),
            "magnitude_spread": F.expr(
                "greatest(magnitude, max) - least(magnitude, min)"
            ),
            "reports": F.expr("1 + zeroifnull(more)"),
        }
    ).drop("more", "sum", "min", "max")


def _filter_odd_depth_links(links: DataFrame) -> DataFrame:
    """Keep the links at odd depth in their chain, whose ``same_as`` is the first report of an earthquake.

    Uses pointer jumping: each iteration doubles the number of links followed towards the root.
    """
    resolved = []
    pending = links.selectExpr(
        "*", "same_as AS ancestor", "true AS is_odd", "false AS at_root"
    )
    while True:
        all_links = reduce(DataFrame.union, resolved, pending)
        ancestor_links = all_links.selectExpr(
            "event_id AS ancestor",
            "ancestor AS further",
            "is_odd AS flips",
            "at_root AS ends",
        )
        updated_links = materialize(
            pending.join(ancestor_links, "ancestor", "left").selectExpr(
                "event_id",
                "same_as",
                "coalesce(further, ancestor) AS ancestor",
                "is_odd != coalesce(flips, false) AS is_odd",
                "coalesce(ends, true) AS at_root",
            )
        )
        resolved.append(updated_links.filter("at_root"))
        pending = updated_links.filter("NOT at_root")
        if pending.isEmpty():
            return materialize(
                reduce(DataFrame.union, resolved)
                .filter("is_odd")
                .select("event_id", "same_as")
            )
