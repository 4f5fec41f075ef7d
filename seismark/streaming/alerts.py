"""Streaming alerts for strong events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seismark.functions.magnitudes import BANDS, STRONG_MAGNITUDE, band_name
from seismark.operators.messages import decode_valid_messages
from seismark.settings import INGEST_INTERVAL_SECONDS
from seismark.sources.batches import BatchLog
from seismark.streaming.runner import TableJob, add_batch_time, start_appending

_BAND_NAMES = [band.name for band in BANDS]
_ALERT_BAND_NAMES = [band.name for band in BANDS[1:] if band.lowest >= STRONG_MAGNITUDE]

_ALERT_SCHEMA = "event_id string, band string, msg_offset bigint, sent_at timestamp, magnitude double, previous_band string"


class StrongAlerts(TableJob):
    """Emits an alert when an event is first reported as strong, and for each higher magnitude band it reaches.

    The state per event id is only its first message in each of the five bands. These are ``min`` aggregates,
    so partial aggregation reduces hot keys before the shuffle. Messages are ordered by batch first and
    offset second, which prevents duplicate alerts.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._alerts = BatchLog(spark, f"{path}/alerts", _ALERT_SCHEMA)

    def start(
        self, messages: DataFrame, interval: float | None = INGEST_INTERVAL_SECONDS
    ) -> StreamingQuery:
        return start_appending(
            _alerts(messages), self._alerts, self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


def _alerts(messages: DataFrame) -> DataFrame:
    report = F.struct(
        "batch_time",
        "msg_offset",
        "sent_at",
        F.col("magnitude").cast("double").alias("magnitude"),
    )
    first_reports = (
        add_batch_time(decode_valid_messages(messages))
        .withColumn("band", band_name("magnitude"))
        .groupBy("event_id")
        .agg(
            *(
                F.min(F.when(F.col("band") == name, report)).alias(name)
                for name in _BAND_NAMES
            )
        )
    )
    return (
        first_reports.select(
            "event_id",
            F.inline(F.array(*map(_first_report_in_band, _ALERT_BAND_NAMES))),
        )
        .filter(
            (F.col("report.batch_time") == F.current_timestamp()) & F.col("is_rise")
        )
        .select(
            "event_id",
            "band",
            "report.msg_offset",
            "report.sent_at",
            "report.magnitude",
            "previous_band",
        )
    )


def _first_report_in_band(name: str) -> Column:
    """Build a struct comparing an event's first ``report`` in a band with the highest band it reached earlier."""

    def is_reported_earlier(other_band: str) -> Column:
        return F.col(other_band) < F.col(name)

    previous_band = F.coalesce(
        *(F.when(is_reported_earlier(band), band) for band in reversed(_BAND_NAMES))
    )
    is_rise = previous_band.isNull() | previous_band.isin(
        _BAND_NAMES[: _BAND_NAMES.index(name)]
    )
    return F.struct(
        F.lit(name).alias("band"),
        F.col(name).alias("report"),
        previous_band.alias("previous_band"),
        is_rise.alias("is_rise"),
    )
