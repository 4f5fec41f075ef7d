"""Ingestion of raw files from a folder: saved feed responses and topic dumps.

An intake processes a ``FileManifest`` batch by batch. It appends the records to an ordered Parquet log,
which streaming jobs consume, and tracks every file in a ledger. Downstream input is therefore independent
of batch size and file timestamps, and a replay does not need the source files.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark import schemas
from seismark.functions.documents import decode_utf8, with_parsed_json
from seismark.operators.feed import parse_polls
from seismark.session import new_run_dir
from seismark.sources.batches import BatchLog, Feeder, get_max_batch_bytes
from seismark.sources.folders import Folder
from seismark.sources.manifests import FileManifest

_LEDGER_SCHEMA = "file_name string, status string, records bigint, bytes bigint, run int, batch_id bigint"


class FileIntake(Feeder):
    """Ingests each file in ``folder`` once, regardless of name, size or date, and checkpoints under ``path``.

    ``batch_bytes`` is a soft limit that a batch's last file split may exceed. It defaults to the session's
    streaming batch limit. Files are ordered by the listing that discovered them, then by name.
    """

    _schema: str
    _by_lines: bool
    _ledger_totals: Mapping[str, str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path: str,
        batch_bytes: int | None = None,
    ):
        super().__init__(spark, f"{path}/rows", f"{self._schema}, bytes bigint")
        max_batch_bytes = batch_bytes or get_max_batch_bytes(spark)
        self._manifest = FileManifest(
            spark, folder, f"{path}/manifest", max_batch_bytes, self._by_lines
        )
        self._path = path
        self._entries = BatchLog(spark, f"{path}/ledger", _LEDGER_SCHEMA)
        self._next_batch: int | None = None

    @abstractmethod
    def _rows(self, splits_df: DataFrame) -> DataFrame:
        """Convert file splits to log rows: at least one per split, with only one carrying the split's ``bytes``."""

    @abstractmethod
    def _judged(self, batch_df: DataFrame) -> DataFrame:
        """Return ``file_name``, ``status``, ``records`` and ``bytes`` for each file in a log batch."""

    def catch_up(self) -> None:
        if self._next_batch is None:
            self._work_off()
        if self._manifest.extend(self._next_batch):
            self._work_off()

    def ledger(self) -> DataFrame:
        return self.ledger_at(self.spark, self._path)

    @classmethod
    def ledger_at(cls, spark: SparkSession, path: str) -> DataFrame:
        """Return one row per file processed by the intake checkpointed at ``path``.

        ``run`` is the 1-based intake run that first read the file. ``status`` is 'read', 'missing' or
        'quarantined' (an invalid feed response or a corrupt message archive). ``records`` counts the file's
        features, or all messages read from it, including malformed ones.
        """
        aggs = (
            F.expr(expr).alias(name)
            for name, expr in {"run": "min(run)", **cls._ledger_totals}.items()
        )
        return (
            BatchLog(spark, f"{path}/ledger", _LEDGER_SCHEMA)
            .read()
            .groupBy("file_name")
            .agg(*aggs)
        )

    @cached_property
    def _run(self) -> int:
        runs_dir = Folder(self.spark, f"{self._path}/runs")
        run_id = max(runs_dir.numbered_children(), default=0) + 1
        runs_dir.child(run_id).create()
        return run_id

    def _work_off(self) -> None:
        """Process the latest listing's pending batches. A batch is complete once it is recorded in the ledger."""
        self._next_batch, run_id, batches = (
            None,
            self._run,
            self._manifest.latest_batches(),
        )
        for batch in (
            batch for batch in batches if not self._entries.has(batch.batch_id)
        ):
            self._log.append(
                batch.batch_id, self._rows(self._manifest.read(batch)), in_order=True
            )
            file_status_df = self._judged(self._log.read_batch(batch.batch_id))
            ledger_df = file_status_df.selectExpr(
                "*", f"{run_id} AS run", f"{batch.batch_id}L AS batch_id"
            )
            self._entries.append(batch.batch_id, ledger_df.hint("rebalance"))
        completed_batch_ids = [
            batch.batch_id for batch in batches
        ] or self._entries.folder.numbered_children()
        self._next_batch = max(completed_batch_ids, default=-1) + 1


class FeedFileIntake(FileIntake):
    """Ingests feed responses, one per GeoJSON file, as polls with the full file name as ``poll_id``.

    A file that is empty, is not valid UTF-8 or was deleted after listing becomes a failed poll. Partially
    written or overwritten files are re-ingested, and the ledger reflects the latest read.
    """

    _schema = "poll_id string, run_id bigint, polled_at timestamp, http_status int, body string"
    _by_lines = False
    _ledger_totals = {
        name: f"max_by({name}, batch_id)" for name in ("status", "records", "bytes")
    }

    def _rows(self, splits_df: DataFrame) -> DataFrame:
        return splits_df.withColumn(
            "body", decode_utf8(F.get("records.content", 0))
        ).selectExpr(
            "file_name AS poll_id",
            "0L AS run_id",
            "modified AS polled_at",
            "if(records IS NULL, NULL, 200) AS http_status",
            "body",
            "length AS bytes",
        )

    def _shown(self, log_df: DataFrame) -> DataFrame:
        return log_df.drop("bytes")

    def _judged(self, batch_df: DataFrame) -> DataFrame:
        return parse_polls(batch_df).selectExpr(
            "poll_id AS file_name",
            "if(http_status IS NULL, 'missing', if(poll_fault IS NULL, 'read', 'quarantined')) AS status",
            "coalesce(array_size(features), 0L) AS records",
            "bytes",
        )


class MessageFiles(FileIntake):
    """Ingests newline-delimited messages, with ``file_name`` and ``position`` defining the ``ARRIVAL`` order.

    Each line is a JSON object with ``msg_offset``, ``sent_at`` and a Base64 ``payload``, as Spark's JSON
    writer produces for a message table. Any other line is treated as a raw payload, with its position as
    the offset. A partially written line is emitted twice: first truncated, then complete. A truncated
    archive ends with a message whose payload is null.
    """

    ARRIVAL = ("file_name", "position")

    _schema = f"file_name string, position bigint, {schemas.MESSAGE_SCHEMA}, found boolean, broken boolean"
    _by_lines = True
    _ledger_totals = {
        "status": "min(status)",
        "records": "sum(records)",
        "bytes": "sum(bytes)",
    }

    def _rows(self, splits_df: DataFrame) -> DataFrame:
        lines = splits_df.selectExpr(
            "file_name",
            "length",
            "records IS NOT NULL AS found",
            "posexplode_outer(records) AS (number, line)",
        )
        return with_parsed_json(
            lines, "saved", decode_utf8(F.col("line.content")), schemas.MESSAGE_SCHEMA
        ).selectExpr(
            "file_name",
            "line.position",
            "coalesce(saved.msg_offset, line.position) AS msg_offset",
            "saved.sent_at",
            "if(saved.msg_offset IS NULL, line.content, saved.payload) AS payload",
            "found",
            "line.position IS NOT NULL AND line.content IS NULL AS broken",
            "if(number > 0, 0, length) AS bytes",
        )

    def _shown(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter("position IS NOT NULL").drop("found", "broken", "bytes")

    def _judged(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("file_name").agg(
            F.expr(
                "if(bool_and(found), if(bool_or(broken), 'quarantined', 'read'), 'missing') AS status"
            ),
            F.expr("count(position) AS records"),
            F.expr("sum(bytes) AS bytes"),
        )


def read_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all saved responses in ``folder`` as polls, without tracking progress between calls."""
    intake = FeedFileIntake(spark, folder, new_run_dir(spark, "documents"))
    intake.catch_up()
    return intake.read()
