"""Classify swarm episodes by sequence type and measure their migration.

Swarm detection flags any cell with enough events, regardless of the cause. Aftershocks of one large
event decay over time, whereas a true swarm has no main shock and often migrates with the fluid or
magma that drives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.functions.grid import CELL_COLUMNS, KM_PER_DEGREE, cell_centre
from seismark.functions.numbers import to_ten_thousandths
from seismark.functions.times import HOUR_MICROS, hour_start
from seismark.operators.keys import join_lookup
from seismark.operators.swarm_history import find_episode_hours, with_cell_and_hour
from seismark.settings import SwarmRule

# An episode has a main shock if its largest magnitude exceeds the second largest by at least this much.
MAIN_SHOCK_MARGIN = 0.5

_EPISODE_KEYS = (*CELL_COLUMNS, "first_hour")


def sequence_types(
    events: DataFrame,
    rule: SwarmRule = SwarmRule(),
    min_lead: float = MAIN_SHOCK_MARGIN,
) -> DataFrame:
    """Return each episode's ``kind``, its strongest event and that event's magnitude ``lead`` over the second.

    ``kind`` is 'swarm' if there is no main shock, 'aftershocks' if the main shock is in the first hour, and
    'foreshocks' otherwise. Each task shuffles only its two strongest events per cell and hour.
    """
    binned_events = with_cell_and_hour(events, rule.radius_km).select(
        *CELL_COLUMNS, "hour", "event_id", "event_time", "magnitude"
    )
    magnitude_order = (F.desc("magnitude"), "event_time", "event_id")
    top_two_per_hour = binned_events.withColumn(
        "rank_in_hour",
        F.row_number().over(
            Window.partitionBy(*CELL_COLUMNS, "hour").orderBy(*magnitude_order)
        ),
    ).filter("rank_in_hour <= 2")
    episode_window = Window.partitionBy(*_EPISODE_KEYS)
    rank_window = episode_window.orderBy(*magnitude_order)
    scaled_magnitude = to_ten_thousandths("magnitude")
    strongest = (
        top_two_per_hour.join(
            find_episode_hours(binned_events, rule.min_events), [*CELL_COLUMNS, "hour"]
        )
        .withColumns(
            {
                "event_count": F.sum(
                    F.when(F.col("rank_in_hour") == 1, F.col("events"))
                ).over(episode_window),
                "lead": (scaled_magnitude - F.lead(scaled_magnitude).over(rank_window))
                / 10_000,
                "rank": F.row_number().over(rank_window),
            }
        )
        .filter("rank = 1")
    )
    kind = (
        F.when(F.col("lead") < min_lead, "swarm")
        .when(F.col("hour") == F.col("first_hour"), "aftershocks")
        .otherwise("foreshocks")
    )
    return strongest.select(
        *CELL_COLUMNS,
        hour_start("first_hour").alias("start_hour"),
        "event_count",
        F.col("event_id").alias("strongest_id"),
        F.col("magnitude").alias("max_magnitude"),
        "lead",
        kind.alias("kind"),
    )


def migration(events: DataFrame, rule: SwarmRule = SwarmRule()) -> DataFrame:
    """Estimate each episode's migration speed by linear regression of event position on time.

    ``explained_share`` is the fraction of position variance explained by the fit (R-squared); the speed
    is unreliable when it is low. Speeds are null if all events have the same timestamp.
    """
    binned_events = with_cell_and_hour(events, rule.radius_km)
    episode_hours = find_episode_hours(binned_events, rule.min_events).select(
        *_EPISODE_KEYS, "hour"
    )
    positions = binned_events.select(
        *CELL_COLUMNS, "hour", "event_id", "event_time", "latitude", "longitude"
    )
    centre_latitude, centre_longitude = (
        cell_centre(cell_column, rule.radius_km) for cell_column in CELL_COLUMNS
    )
    offsets = join_lookup(
        positions, episode_hours, [*CELL_COLUMNS, "hour"]
    ).withColumns(
        {
            "elapsed": (F.unix_micros("event_time") - F.col("first_hour") * HOUR_MICROS)
            / HOUR_MICROS,
            "north": (F.col("latitude") - centre_latitude) * KM_PER_DEGREE,
            "east": (F.col("longitude") - centre_longitude)
            * KM_PER_DEGREE
            * F.cos(F.radians(centre_latitude)),
        }
    )
    speed = F.col("km_per_hour")
    return (
        offsets.groupBy(*CELL_COLUMNS, hour_start("first_hour").alias("start_hour"))
        .agg(
            F.count("*").alias("event_count"),
            F.regr_slope("north", "elapsed").alias("north_km_per_hour"),
            F.regr_slope("east", "elapsed").alias("east_km_per_hour"),
            F.try_divide(
                F.var_pop("elapsed"), F.var_pop("north") + F.var_pop("east")
            ).alias("variance_ratio"),
        )
        .withColumn("km_per_hour", F.hypot("north_km_per_hour", "east_km_per_hour"))
        .withColumn("explained_share", speed * speed * F.col("variance_ratio"))
        .drop("variance_ratio")
    )
