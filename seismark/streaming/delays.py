"""Track the latency between an event's first appearance in the feed and its publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark.functions.times import MINUTE_MICROS, epoch_day
from seismark.operators.feed import explode_poll_features
from seismark.operators.keys import first_per_key, join_lookup, filter_by_keys
from seismark.operators.messages import decode
from seismark.session import materialize
from seismark.settings import INGEST_INTERVAL_SECONDS
from seismark.sources.batches import PartitionedLog
from seismark.streaming.runner import TableJob, deduplicate_by_arrival, start

_LISTING_COLUMNS = ("event_id", "poll_id", "polled_at")
_SENT_SCHEMA = "event_id string, msg_offset bigint, sent_at timestamp"
_MATCH_SCHEMA = "event_id string, poll_id bigint, polled_at timestamp, msg_offset bigint, delay_micros bigint"


class PublishDelays(TableJob):
    """Matches each event's first feed listing with its first message sent within ``tolerance_minutes``.

    Spark's stream-stream joins are unsuitable because either stream may lag indefinitely and unmatched
    events must be emitted immediately. Instead, both sides are stored as logs partitioned by day. Each
    micro-batch reads only the affected partitions and appends its new listings and matches.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance_minutes: int = 10):
        super().__init__(spark, path)
        self._sent = PartitionedLog(
            spark, f"{path}/sent", _SENT_SCHEMA, lambda df: df.distinct()
        )
        self._matches = PartitionedLog(
            spark, f"{path}/matches", _MATCH_SCHEMA, _get_current_matches
        )
        self._tolerance = tolerance_minutes * MINUTE_MICROS

    def start(
        self,
        polls: DataFrame,
        messages: DataFrame,
        interval: float | None = INGEST_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        listings = (
            explode_poll_features(polls)
            .filter("event_id IS NOT NULL")
            .select(*_LISTING_COLUMNS)
        )
        sent = (
            decode(messages, ["event_id"])
            .filter("event_id IS NOT NULL")
            .select("event_id", "msg_offset", "sent_at")
        )
        combined = deduplicate_by_arrival(
            listings, "event_id", ["poll_id"]
        ).unionByName(sent, allowMissingColumns=True)
        return start(
            combined, self._match, self.checkpoint, interval, self._matches.has
        )

    def read(self) -> DataFrame:
        """Return one row per listed event id; ``msg_offset`` and ``delay_micros`` are null if unmatched."""
        return _get_current_matches(self._matches.read())

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch_df)
        time = F.coalesce("polled_at", "sent_at")
        tolerance = F.make_dt_interval(secs=F.lit(self._tolerance / 1e6))
        window_days = F.explode(
            F.sequence(epoch_day(time - tolerance), epoch_day(time + tolerance))
        )
        affected_days = [
            day for (day,) in incoming.select(window_days).distinct().collect()
        ]
        if not affected_days:
            return

        new_listings = incoming.filter("poll_id IS NOT NULL").select(*_LISTING_COLUMNS)
        new_messages = (
            incoming.filter("poll_id IS NULL")
            .select("event_id", "msg_offset", "sent_at")
            .distinct()
        )
        self._sent.append(batch_id, new_messages, epoch_day("sent_at"))

        # A listing from an earlier batch can only get a new match from a message in this batch.
        prior_matches = filter_by_keys(
            self._matches.read(affected_days, batch_id), new_messages, ["event_id"]
        )
        prior_listings = prior_matches.select(*_LISTING_COLUMNS).distinct()
        # Existing matches stay in the log, so prior listings need no messages outside the affected days.
        messages = self._sent.read(affected_days, batch_id + 1)
        candidates = (
            join_lookup(messages, new_listings.union(prior_listings), ["event_id"])
            .selectExpr(
                *_LISTING_COLUMNS,
                "msg_offset",
                "unix_micros(sent_at) - unix_micros(polled_at) AS delay_micros",
            )
            .filter(F.abs("delay_micros") <= self._tolerance)
        )
        updates = first_per_key(candidates, ["event_id"], ["msg_offset"])
        self._matches.append(
            batch_id,
            _get_current_matches(updates.unionByName(new_listings, True)),
            epoch_day("polled_at"),
        )


def _get_current_matches(matches: DataFrame) -> DataFrame:
    flagged = matches.withColumn("unmatched", F.isnull("msg_offset"))
    return first_per_key(flagged, ["event_id"], ["unmatched", "msg_offset"]).drop(
        "unmatched"
    )
