"""In-place compaction of an event table's small files, one date partition at a time."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.functions.times import utc_date
from seismark.session import WRITE_DEFAULTS, default_settings
from seismark.sources.events import DATE_PREFIX, EventTable, date_folders
from seismark.sources.folders import Folder
from seismark.sources.layout import ROWS_PER_FILE, CopyMismatchError, fingerprint
from seismark.sources.leases import WriterConflict


class Compaction(NamedTuple):
    """Compacts date partitions of ``table``, staging in ``work``. ``confirm`` raises if the writer lease is lost.

    Compacted files are written and verified under ``work/<run>/new``, and the files they replace are
    recorded. A partition that still contains exactly those files is then swapped using two renames.
    The swap is not atomic: readers miss the partition between the renames. The original files are moved
    to ``work/<run>/old`` and can be deleted once no reader is using them.
    """

    table: EventTable
    work: Folder
    confirm: Callable[[], None]

    def run(self, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Compact partitions with more files than their row count requires and return the number compacted.

        Raises ``WriterConflict``, without data loss, if a concurrent writer is detected.
        """
        spark = self.table.spark
        target_file_count = F.ceil(F.col("event_count") / rows_per_file)
        fragmented_df = count_files_by_date(self.table).filter(
            F.col("files") > target_file_count
        )
        # Collects only one row per date.
        file_counts = dict(
            fragmented_df.select(
                F.col("event_date").cast("string"), target_file_count
            ).collect()
        )
        if not file_counts:
            return 0

        partitions = [DATE_PREFIX + day for day in file_counts]
        events = self.table.read_with_commits(partitions)
        file_counts_df = F.broadcast(
            spark.createDataFrame(file_counts.items(), "day string, pieces bigint")
        )
        sorted_df = (
            events.withColumn("event_date", utc_date("event_time"))
            .join(file_counts_df, F.col("event_date") == F.col("day").cast("date"))
            .repartition(
                sum(file_counts.values()),
                "event_date",
                F.pmod(F.xxhash64("event_id"), "pieces"),
            )
            .drop("day", "pieces")
            .sortWithinPartitions("event_date", "event_time", "event_id")
        )
        replaced_files = _input_files_by_date(events)
        run_id = max(self.work.numbered_children(), default=-1) + 1
        with self.work.child(run_id).staged() as staging_dir:
            with default_settings(spark, WRITE_DEFAULTS):
                sorted_df.write.partitionBy("event_date").parquet(
                    f"{staging_dir.path}/new"
                )
            compacted_df = EventTable(
                spark, f"{staging_dir.path}/new", by_date=True
            ).read_with_commits(partitions)
            if fingerprint(compacted_df) != fingerprint(events):
                raise CopyMismatchError(
                    f"The merged files of {self.table} differ from the old ones"
                )
            staging_dir.child("replaced.json").write_text(json.dumps(replaced_files))
            self.confirm()
        if conflicts := self.finish():
            raise WriterConflict(
                f"Another job wrote to {self.table} meanwhile; left alone: {', '.join(conflicts)}"
            )
        return len(file_counts)

    def finish(self) -> list[str]:
        """Commit the latest run's verified output and return the partitions skipped because they have changed."""
        conflicts = []
        for run_id in self.work.numbered_children()[-1:]:
            new, old, manifest = (
                self.work.child(f"{run_id}/{name}")
                for name in ("new", "old", "replaced.json")
            )
            replaced_files = (
                json.loads(manifest.read_text())
                if (partitions := date_folders(new))
                else {}
            )
            for partition in partitions:
                self.confirm()
                if not old.child(partition).exists():
                    if (
                        self.table.folder.child(partition).data_files()
                        != replaced_files[partition]
                    ):
                        conflicts.append(partition)
                        continue
                    old.create()
                    self.table.folder.child(partition).move_to(old.child(partition))
                # Files written between the check and the rename are restored along with the compacted files.
                for late_file in set(old.child(partition).data_files()).difference(
                    replaced_files[partition]
                ):
                    old.child(f"{partition}/{late_file}").move_to(
                        new.child(f"{partition}/{late_file}")
                    )
                new.child(partition).merge_into(self.table.folder.child(partition))
        return conflicts


def count_files_by_date(table: EventTable) -> DataFrame:
    """Return the row count (``event_count``) and file count (``files``) for each ``event_date``."""
    df = table.read().select(
        utc_date("event_time").alias("event_date"), F.input_file_name().alias("file")
    )
    return df.groupBy("event_date").agg(
        F.count("*").alias("event_count"), F.count_distinct("file").alias("files")
    )


def _input_files_by_date(events: DataFrame) -> dict[str, list[str]]:
    """Return the sorted input file names of ``events``, grouped by date partition."""
    files_by_partition = defaultdict(list)
    for partition, file_name in sorted(
        unquote(uri).rsplit("/", 2)[1:] for uri in events.inputFiles()
    ):
        files_by_partition[partition].append(file_name)
    return files_by_partition
