"""Message topics backed by Kafka, or by a folder that emulates a single-partition topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark import schemas
from seismark.operators.ordering import number_rows
from seismark.settings import BATCH_MESSAGES, BATCH_MESSAGES_SETTING
from seismark.sources.batches import BatchLog

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    def stream(self) -> DataFrame:
        """Stream ``msg_offset``, ``sent_at`` and ``payload``, starting from the earliest retained message."""

    def publish(
        self,
        batch_id: int,
        messages: DataFrame,
        order_by: Sequence[str],
        num_sent: int | None = None,
    ) -> None:
        """Send the ``payload`` of each row, keyed by its ``event_id``, in the given order.

        Pass ``num_sent``, the number of messages already published, to skip looking up the latest offset.
        """

    def has_published(self, batch_id: int) -> bool:
        """Return whether the batch is known to have been published."""

    def knows_batches(self) -> bool:
        """Return whether ``has_published`` is true for any batch."""


class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent, so a replayed batch is written only once."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, schemas.MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self) -> DataFrame:
        # Treat files deleted by retention as expired offsets.
        return self._log.stream(ignoreMissingFiles=True)

    def has_published(self, batch_id: int) -> bool:
        return self._log.has(batch_id)

    def knows_batches(self) -> bool:
        return bool(self._log.folder.numbered_children())

    def publish(
        self,
        batch_id: int,
        messages: DataFrame,
        order_by: Sequence[str],
        num_sent: int | None = None,
    ) -> None:
        if num_sent is None:
            num_sent = self._log.read_latest().agg(F.max("msg_offset")).first()[0] or 0
        envelope = number_rows(messages, order_by).select(
            (F.col("position") + num_sent).alias("msg_offset"),
            F.current_timestamp().alias("sent_at"),
            F.col("payload").cast("binary"),
        )
        self._log.append(batch_id, envelope, in_order=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Delivery is at-least-once: replayed batches are resent.

    Messages are keyed by event id, so per-event ordering holds for any number of partitions.
    The stream also includes each message's ``partition``; jobs that require a total order
    reject topics with more than one partition.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": self.spark.conf.get(
                BATCH_MESSAGES_SETTING, str(BATCH_MESSAGES)
            ),
            # Parallelize decoding across all cores even if the topic has few partitions.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "offset AS msg_offset",
            "timestamp AS sent_at",
            "value AS payload",
            "partition",
        )

    @staticmethod
    def to_records(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
        sorted_messages = messages.repartition("event_id").sortWithinPartitions(
            *order_by
        )
        return sorted_messages.selectExpr(
            "event_id AS key", "CAST(payload AS binary) AS value"
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.source_options())
        return self.from_records(reader.load())

    def has_published(self, batch_id: int) -> bool:
        return False

    def knows_batches(self) -> bool:
        return False

    def publish(
        self,
        batch_id: int,
        messages: DataFrame,
        order_by: Sequence[str],
        num_sent: int | None = None,
    ) -> None:
        self.to_records(messages, order_by).write.format("kafka").options(
            **self.sink_options()
        ).save()


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at ``address``: either ``kafka://host:port[,host:port]/topic`` or a folder path."""
    if address.startswith(_KAFKA_SCHEME):
        servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"Expected {_KAFKA_SCHEME}servers/topic, not {address}")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, address)
