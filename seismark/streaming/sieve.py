"""Single-pass streaming deduplication that stores only keys in state.

Spark's built-in deduplication keeps an arbitrary row within a batch, and a running minimum would store a
full row per id, so the work is split in two. ``deduplicate_stream`` uses state only to find new keys, and
adds a marker row for each to the batch. ``sifted`` then selects the first row of each marked key with a
batch aggregation. Both steps partially aggregate hot keys before the shuffle, run in the JVM and can spill.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seismark.session import cached


class DeduplicatedBatch(NamedTuple):
    """A batch's first row per new id, its new rejects, the number of each, and ``counts`` over all input rows."""

    events: DataFrame
    rejects: DataFrame
    new_events: int
    new_rejects: int
    counts: dict[str, int]


def deduplicate_stream(
    stream: DataFrame, reject_keys: Sequence[str], known_ids: DataFrame | None = None
) -> DataFrame:
    """Add a marker row per new key to a stream with ``event_id`` and ``reason``, for use with ``sifted``.

    Rows with a null reason are keyed by event id, and rejected rows by the ``reject_keys`` columns.
    ``known_ids`` is a stream of ids to treat as duplicates, starting from the batch in which they arrive.
    """
    reject_hash = f"sha2(to_json(struct({', '.join(reject_keys)})), 256)"
    keyed = stream.selectExpr(
        "*",
        f"if(reason IS NULL, 'event:' || event_id, 'reject:' || {reject_hash}) AS _key",
    )
    # Both branches reuse one shuffle, so the input is parsed once. Without the array wrapper, column
    # pruning would differ between the branches and each would get its own shuffle and scan.
    rows = (
        keyed.selectExpr("array(struct(*)) AS wrapped")
        .hint("repartition")
        .selectExpr("inline(wrapped)")
    )

    # The timestamp is checkpointed with the batch's offsets, so a replay gets the same value.
    occurrences = rows.selectExpr("_key", "current_timestamp() AS seen_at")
    if known_ids is not None:
        sentinel_timestamps = (
            "explode(array(timestamp_seconds(0), timestamp_seconds(1)))"
        )
        occurrences = occurrences.union(
            known_ids.selectExpr("'event:' || event_id", sentinel_timestamps)
        )
    new_keys = (
        occurrences.groupBy("_key")
        .agg(F.expr("min(seen_at) = max(seen_at) AS _marker"))
        .filter("_marker")
    )
    return rows.selectExpr("*", "false AS _marker").unionByName(
        new_keys, allowMissingColumns=True
    )


@contextmanager
def sifted(
    batch: DataFrame, arrival: Sequence[str], counters: Mapping[str, str]
) -> Iterator[DeduplicatedBatch]:
    """Deduplicate a batch from ``deduplicate_stream``, caching the result until the context exits.

    Within a batch, the row with the lowest ``arrival`` is kept per id. An earlier batch takes precedence
    regardless of ``arrival``, so no id is emitted twice. ``counters`` maps names to predicates on ``reason``.
    Matching rows, including duplicates, are counted after the last shuffle, so task retries cannot double-count.
    """
    columns_sql = ", ".join(
        name for name in batch.columns if name not in ("_key", "_marker")
    )
    aggregated = batch.groupBy("_key").agg(
        F.expr(
            f"min_by(struct({columns_sql}), struct({', '.join(arrival)})) FILTER (WHERE NOT _marker) AS _first"
        ),
        F.expr("count_if(NOT _marker) AS _copies"),
        F.expr("bool_or(_marker) AS _unseen"),
    )
    is_new_event = "_unseen AND reason IS NULL"
    is_new_reject = "_unseen AND reason IS NOT NULL"
    with cached(aggregated.select("_first.*", "_copies", "_unseen")) as first_rows:
        observation = Observation()
        first_rows.observe(
            observation,
            F.expr(f"count_if({is_new_event}) AS _events"),
            F.expr(f"count_if({is_new_reject}) AS _rejects"),
            *(
                F.expr(f"coalesce(sum(if({predicate}, _copies, 0)), 0)").alias(name)
                for name, predicate in counters.items()
            ),
        ).write.format("noop").mode("append").save()
        counts = observation.get
        events, rejects = (
            first_rows.filter(predicate).drop("_copies", "_unseen")
            for predicate in (is_new_event, is_new_reject)
        )
        yield DeduplicatedBatch(
            events, rejects, counts.pop("_events"), counts.pop("_rejects"), counts
        )
