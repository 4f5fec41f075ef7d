"""Commit log and change feed for appends to an event table.

Every row stores its commit ID in a column that is hidden from regular readers and preserved by
compaction. New rows are therefore identified by commit ID, regardless of which files contain them.
"""

from __future__ import annotations

import json
import logging
import time
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seismark import schemas
from seismark.session import WRITE_DEFAULTS, default_settings
from seismark.settings import BATCH_MESSAGES
from seismark.sources.batches import Feeder, IncompleteBatchError
from seismark.sources.events import EventTable, date_folders
from seismark.sources.folders import Folder

logger = logging.getLogger(__name__)

_MAX_COMMITS_PER_BATCH = 100

# A date partition is only briefly unavailable during compaction.
_RETRY_SECONDS = (0.2, 1, 5, 20)


class Commit(NamedTuple):
    """Commit metadata: ID, row count, date partitions, original file count and the file names' write ID (``mark``)."""

    number: int
    rows: int
    dates: list[str]
    files: int = 0
    mark: str = ""


class CommitLog(NamedTuple):
    """Log of appends to ``table``, numbered consecutively from 0. Only the table's writer may append.

    Each append is staged outside the table and committed by a single rename to ``folder/<number>``. Its
    files are then moved into the table. If the move is interrupted, the next writer completes it, so a
    load is all-or-nothing.
    """

    table: EventTable
    folder: Folder

    def append(
        self, events: DataFrame, pre_commit_check: Callable[[], None]
    ) -> Commit | None:
        """Commit ``events``, if any. They must include ``event_date``; ``pre_commit_check`` may raise to abort."""
        commit_id = self._begun()
        observation = Observation()
        # Range partitioning keeps a low-volume date in one file and spreads a high-volume date across tasks.
        sort_keys = ("event_date", "event_time", "event_id")
        partitioned = events.repartitionByRange(*sort_keys).observe(
            observation, F.count("*").alias("rows")
        )
        output = partitioned.withColumn(
            "commit_id", F.lit(commit_id).cast("long")
        ).sortWithinPartitions(*sort_keys)
        with self.folder.child(commit_id).staged() as staging_dir:
            with default_settings(events.sparkSession, WRITE_DEFAULTS):
                output.write.partitionBy("event_date").parquet(
                    f"{staging_dir.path}/rows"
                )
            files = {
                name: staging_dir.child(f"rows/{name}").data_files()
                for name in date_folders(staging_dir.child("rows"))
            }
            if not files:
                staging_dir.discard()
                return None
            file_names = [
                name for partition_files in files.values() for name in partition_files
            ]
            # Spark names output files part-<task>-<write ID>.<counter and format>.
            write_id = file_names[0].split("-", 2)[2].split(".")[0]
            commit = Commit(
                commit_id,
                observation.get["rows"],
                list(files),
                len(file_names),
                write_id,
            )
            staging_dir.child("begun.json").write_text(json.dumps(commit._asdict()))
            pre_commit_check()
        self._move_in(commit_id)
        staging_dir.child("rows").discard()
        return commit

    def finish(self) -> Commit | None:
        """Complete and return the last commit if it was interrupted; otherwise return None.

        Rows that predate the commit log are recorded as commit 0.
        """
        num_commits = self._begun()
        if num_commits and self.get(num_commits - 1) is None:
            self._move_in(num_commits - 1)
            return self.get(num_commits - 1)
        if self.misses_rows():
            commit = Commit(0, self.table.count(), date_folders(self.table.folder))
            with self.folder.child(0).staged() as staging_dir:
                staging_dir.child("commit.json").write_text(
                    json.dumps(commit._asdict())
                )
        return None

    def misses_rows(self) -> bool:
        """Return whether the table has data but no commit log yet."""
        first_commit_dir = self.folder.child(0)
        # Check twice, since a concurrent writer may start the first commit before the table is listed.
        return (
            not first_commit_dir.exists()
            and bool(date_folders(self.table.folder))
            and not first_commit_dir.exists()
        )

    def get(self, commit_id: int) -> Commit | None:
        """Return the commit, or None until all of its rows are in the table."""
        commit_file = self.folder.child(f"{commit_id}/commit.json")
        return (
            Commit(**json.loads(commit_file.read_text()))
            if commit_file.exists()
            else None
        )

    def rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        """Read consecutive commits from their original files, falling back to a scan of their date partitions."""
        dates = {name for commit in commits for name in commit.dates}
        write_ids = ",".join(commit.mark for commit in commits)
        df = self.table.read_with_commits(dates, f"*{{{write_ids}}}*")
        if len(df.inputFiles()) != sum(commit.files for commit in commits):
            df = self.table.read_with_commits(dates)
        in_range = F.col("commit_id").between(commits[0].number, commits[-1].number)
        return df.filter(
            in_range | F.isnull("commit_id") if commits[0].number == 0 else in_range
        ).fillna({"commit_id": 0})

    def last_rows(self) -> DataFrame:
        """Read the last commit's rows that remain in the table. Only for the writer of a non-empty table."""
        commit = self.get(self._begun() - 1)
        return self.rows_of(
            [
                commit._replace(
                    dates=sorted({*commit.dates} & {*date_folders(self.table.folder)})
                )
            ]
        )

    def _begun(self) -> int:
        """Count the started commits, using exponential search to avoid a directory listing."""

        def is_absent(commit_id: int) -> bool:
            return not self.folder.child(commit_id).exists()

        upper_bound = 0
        while not is_absent(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_absent)

    def _move_in(self, commit_id: int) -> None:
        commit_dir = self.folder.child(commit_id)
        self.table.folder.create()
        for name in date_folders(commit_dir.child("rows")):
            commit_dir.child(f"rows/{name}").merge_into(self.table.folder.child(name))
        commit_dir.child("begun.json").move_to(commit_dir.child("commit.json"))


class TableChangeFeed(Feeder):
    """Emits each row of an event table exactly once, with its ``commit_id``, batched in commit order.

    Compaction leaves commits unchanged, so it neither re-emits rows nor drops them for a lagging consumer.
    The batches stored under ``path`` also serve as the checkpoint. A batch contains whole commits, and
    only its last commit can push it over ``batch_rows``. The table's writer is never blocked.
    """

    def __init__(
        self, commit_log: CommitLog, path: str, batch_rows: int = BATCH_MESSAGES
    ):
        super().__init__(
            commit_log.table.spark,
            path,
            f"{schemas.STORED_EVENT_SCHEMA}, commit_id bigint",
        )
        self._commits = commit_log
        self._batch_rows = batch_rows
        self.last_commit = max(self._log.folder.numbered_children(), default=-1)

    def catch_up(self) -> None:
        if self._commits.misses_rows():
            raise ValueError(
                f"{self._commits.table} has no commit log yet; any load or compaction starts one"
            )
        while commits := self._next_batch():
            self._receive(commits)
            self.last_commit = commits[-1].number

    def _next_batch(self) -> list[Commit]:
        commits: list[Commit] = []
        while (
            len(commits) < _MAX_COMMITS_PER_BATCH
            and sum(commit.rows for commit in commits) < self._batch_rows
        ):
            if (
                commit := self._commits.get(self.last_commit + 1 + len(commits))
            ) is None:
                break
            commits.append(commit)
        return commits

    def _receive(self, commits: Sequence[Commit]) -> None:
        """Copy commits with retries, validating the row count to detect a concurrent partition swap."""
        expected_rows = sum(commit.rows for commit in commits)
        for retry_delay in (*_RETRY_SECONDS, None):
            try:
                self._log.append(
                    commits[-1].number,
                    self._commits.rows_of(commits),
                    expected=expected_rows,
                )
                return
            except (IncompleteBatchError, AnalysisException, Py4JJavaError) as error:
                if retry_delay is None:
                    raise
                logger.warning(
                    "Reading commit %d of %s again: %s",
                    commits[0].number,
                    self._commits.table,
                    error,
                )
                time.sleep(retry_delay)
