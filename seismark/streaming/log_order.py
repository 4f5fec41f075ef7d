"""Jobs that track a clock (a running maximum timestamp) over the message log in offset order.

Keyed state cannot carry a value from one message to the next across all keys. These jobs compute a
distributed running maximum within each batch, and persist only its final value and the last offset
between batches. They require a totally ordered log: a message may be redelivered at any time, but a
new message with an offset below one from an earlier batch fails the job with ``OutOfOrderError``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark import schemas
from seismark.functions.times import HOUR_MICROS, MINUTE_MICROS
from seismark.operators.keys import filter_by_keys
from seismark.operators.messages import decode_valid_messages
from seismark.operators.ordering import OrderedGroups
from seismark.session import cached, materialize
from seismark.settings import INGEST_INTERVAL_SECONDS
from seismark.sources.batches import BatchLog, PartitionedLog, VersionedTables
from seismark.streaming.runner import TableJob, start

ALLOWED_LATENESS_MINUTES = (1, 10, 60, 360, 1440, 10080)

_POSITION_SCHEMA = "last_offset bigint, clock bigint"

# Size of the offset range covered by each partition of the processed-offset log.
_OFFSETS_PER_PARTITION = 2**24


class OutOfOrderError(RuntimeError):
    """Raised when messages do not arrive as a single, totally ordered log."""


class _OffsetTrackingJob(TableJob):
    """A job that tracks processed offsets to distinguish redeliveries from out-of-order messages."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._offsets = PartitionedLog(spark, f"{path}/offsets", "msg_offset bigint")

    @staticmethod
    def _valid(messages: DataFrame) -> DataFrame:
        """Decode the valid messages. Those outside topic partition 0 cannot be ordered and get a null offset."""
        if "partition" in messages.columns:
            messages = messages.withColumn(
                "msg_offset", F.when(F.col("partition") == 0, F.col("msg_offset"))
            )
        return decode_valid_messages(messages)

    def _with_clock_before(
        self,
        batch: DataFrame,
        batch_id: int,
        last_offset: int | None,
        clock: int | None,
    ) -> DataFrame:
        """Return the distinct new messages, with the maximum ``micros`` of all earlier ones as ``clock_before``."""
        is_old_offset = F.coalesce(
            F.col("msg_offset") <= F.lit(last_offset), F.lit(False)
        )
        partition = F.floor(F.col("msg_offset") / _OFFSETS_PER_PARTITION)
        null_offset_count, old_partitions = batch.agg(
            F.count_if(F.isnull("msg_offset")),
            F.collect_set(F.when(is_old_offset, partition)),
        ).first()
        if null_offset_count:
            raise OutOfOrderError("This job needs a topic with a single partition")
        if old_partitions:
            out_of_order = batch.filter(is_old_offset).join(
                self._offsets.read(old_partitions, batch_id), "msg_offset", "left_anti"
            )
            if late_row := out_of_order.select("msg_offset").first():
                raise OutOfOrderError(
                    f"Message {late_row[0]} arrived after message {last_offset}"
                )
        with_clock = (
            OrderedGroups.of(
                batch.filter(~is_old_offset).distinct(), [], ["msg_offset"]
            )
            .accumulate(maxima={"clock_before": "micros"})
            .result()
        )
        self._offsets.append(batch_id, with_clock.select("msg_offset"), partition)
        return with_clock.withColumn(
            "clock_before", F.greatest("clock_before", F.lit(clock).cast("bigint"))
        )


class Lateness(_OffsetTrackingJob):
    """Counts the valid messages that each allowed-lateness threshold would drop."""

    _schema = f"{_POSITION_SCHEMA}, messages bigint, too_late array<bigint>"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowances_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES,
    ):
        super().__init__(spark, path)
        self._versions = VersionedTables(spark, f"{path}/versions")
        self._allowances = tuple(allowances_minutes)

    def start(
        self, messages: DataFrame, interval: float | None = INGEST_INTERVAL_SECONDS
    ) -> StreamingQuery:
        event_times = self._valid(messages).selectExpr(
            "msg_offset", "unix_micros(event_time) AS micros"
        )
        return start(
            event_times, self._count, self.checkpoint, interval, self._versions.has
        )

    def read(self) -> DataFrame:
        """Return one row per threshold. The global aggregation yields these rows even before the first batch."""
        threshold_structs = (
            F.struct(
                F.lit(minutes).alias("allowance_minutes"),
                F.zeroifnull(F.max("messages")).alias("messages"),
                F.zeroifnull(F.max(F.get("too_late", index))).alias("too_late"),
            )
            for index, minutes in enumerate(self._allowances)
        )
        return (
            self._tally()
            .agg(F.array(*threshold_structs).alias("allowances"))
            .select(F.inline("allowances"))
            .withColumn("late_share", F.try_divide("too_late", "messages"))
        )

    def _tally(self) -> DataFrame:
        return self._versions.read("tally", self._schema)

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        last_offset, clock, message_count, late_counts = self._tally().first() or (
            None,
            None,
            0,
            [0] * len(self._allowances),
        )
        late_count_exprs = (
            F.count_if(F.expr("clock_before - micros") > minutes * MINUTE_MICROS)
            + previous_count
            for minutes, previous_count in zip(
                self._allowances, late_counts, strict=True
            )
        )
        with cached(batch):
            with_clock = self._with_clock_before(batch, batch_id, last_offset, clock)
        totals = with_clock.agg(
            F.greatest(F.max("msg_offset"), F.lit(last_offset)).alias("last_offset"),
            F.greatest(F.max("micros"), F.lit(clock)).alias("clock"),
            (F.count("*") + message_count).alias("messages"),
            F.array(*late_count_exprs).alias("too_late"),
        )
        self._versions.publish({"tally": totals}, batch_id)


class ExpiringDedup(_OffsetTrackingJob):
    """Forwards a valid message unless its id was seen within the last ``ttl_hours``.

    The clock is the maximum ``sent_at`` so far. Unlike a watermark, it never drops an unseen id for
    being late. State is stored in a log partitioned by clock hour. Each batch appends only its own ids,
    and expired partitions are evicted.
    """

    def __init__(self, spark: SparkSession, path: str, ttl_hours: int = 24):
        super().__init__(spark, path)
        self._versions = VersionedTables(spark, f"{path}/position")
        self._memory = PartitionedLog(
            spark, f"{path}/memory", "event_id string, seen_at bigint", _get_last_seen
        )
        self._forwarded = BatchLog(
            spark, f"{path}/forwarded", f"{schemas.MESSAGE_SCHEMA}, event_id string"
        )
        self._memory_micros = ttl_hours * HOUR_MICROS

    def start(
        self, messages: DataFrame, interval: float | None = INGEST_INTERVAL_SECONDS
    ) -> StreamingQuery:
        valid_messages = self._valid(messages).selectExpr(
            "msg_offset",
            "sent_at",
            "payload",
            "event_id",
            "unix_micros(sent_at) AS micros",
        )
        return start(
            valid_messages, self._forward, self.checkpoint, interval, self._versions.has
        )

    def read(self) -> DataFrame:
        """Return the forwarded messages. Their directory can also be read as a topic."""
        return self._forwarded.read()

    def remembered(self) -> DataFrame:
        """Return the unexpired ids, each with the clock value at its latest message."""
        _, clock = self._position()
        return _get_last_seen(self._alive(clock))

    def _position(self) -> tuple[int | None, int | None]:
        return self._versions.read("position", _POSITION_SCHEMA).first() or (None, None)

    def _hours_alive(self, clock: int | None) -> range:
        return (
            range(0)
            if clock is None
            else range(
                (clock - self._memory_micros) // HOUR_MICROS, clock // HOUR_MICROS + 1
            )
        )

    def _alive(
        self, clock: int | None, before_batch_id: int | None = None
    ) -> DataFrame:
        occurrences = self._memory.read(self._hours_alive(clock), before_batch_id)
        return occurrences.filter(
            F.col("seen_at") >= F.lit(clock).cast("bigint") - self._memory_micros
        )

    def _forward(self, batch: DataFrame, batch_id: int) -> None:
        last_offset, previous_clock = self._position()
        with cached(batch):
            messages = batch.select("msg_offset", "event_id", "micros")
            spans = materialize(
                self._spans(
                    self._with_clock_before(
                        messages, batch_id, last_offset, previous_clock
                    )
                )
            )
            clock = spans.agg(F.max("seen_at")).first()[0]
            if clock is None:
                return
            last_seen = _get_last_seen(
                filter_by_keys(
                    self._alive(previous_clock, batch_id), spans, ["event_id"]
                )
            )
            occurrences = spans.unionByName(last_seen, allowMissingColumns=True)
            deduplicated = batch.drop("micros").dropDuplicates(["msg_offset"])
            self._forwarded.append(
                batch_id,
                deduplicated.join(self._passed(occurrences), "msg_offset", "left_semi"),
            )

        unexpired = _get_last_seen(
            spans.filter(F.col("seen_at") >= clock - self._memory_micros)
        )
        self._memory.append(
            batch_id,
            unexpired,
            F.expr(f"(seen_at - pmod(seen_at, {HOUR_MICROS})) DIV {HOUR_MICROS}"),
        )
        position = spans.agg(
            F.max("last_offset").alias("last_offset"), F.max("seen_at").alias("clock")
        )
        self._versions.publish({"position": position}, batch_id)
        self._memory.release(below=self._hours_alive(clock).start)

    def _passed(self, sightings: DataFrame) -> DataFrame:
        """Return the offsets at which an id is new or has expired. Rows loaded from state have a null offset."""
        offset_window = Window.partitionBy("event_id").orderBy(
            F.asc_nulls_first("msg_offset")
        )
        gap_micros = F.col("unseen_for")
        return (
            sightings.withColumn(
                "unseen_for",
                F.col("first_clock") - F.lag("seen_at").over(offset_window),
            )
            .filter(
                F.isnotnull("msg_offset")
                & (gap_micros.isNull() | (gap_micros > self._memory_micros))
            )
            .select("msg_offset")
        )

    def _spans(self, with_clock: DataFrame) -> DataFrame:
        """Aggregate to one row per id and span, where a span is a TTL-sized tumbling window of the clock.

        An id cannot expire within a span, so only its first message in the span can be forwarded.
        """
        return (
            with_clock.selectExpr("*", "greatest(clock_before, micros) AS clock")
            .groupBy(
                "event_id", F.expr(f"floor(clock / {self._memory_micros}) AS span")
            )
            .agg(
                F.expr("min(msg_offset) AS msg_offset"),
                F.expr("max(msg_offset) AS last_offset"),
                F.expr("min(clock) AS first_clock"),
                F.expr("max(clock) AS seen_at"),
            )
            .drop("span")
        )


def _get_last_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("event_id").agg(F.max("seen_at").alias("seen_at"))
