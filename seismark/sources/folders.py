"""Folder operations and atomic writes on any Hadoop file system."""

from __future__ import annotations

import copy
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from seismark.session import WRITE_DEFAULTS, default_settings


class Folder:
    """A location that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path: the catalog resolves relative paths against the warehouse, while readers
        # resolve them against the working directory.
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def child(self, name: object) -> Self:
        child_folder = copy.copy(self)
        child_folder.path = f"{self.path}/{name}"
        child_folder._path = self._new_path(child_folder.path)
        return child_folder

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def modification_times(self) -> dict[str, float]:
        """Return the modification time of each direct child, in epoch seconds."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")
        self.path, self._path = target.path, target._path

    def merge_into(self, target: Folder) -> None:
        """Move this folder's data files into ``target``, or rename the folder if ``target`` does not exist."""
        if target.exists():
            for name in self.data_files():
                self.child(name).move_to(target.child(name))
        else:
            self.move_to(target)

    def data_files(self) -> list[str]:
        """Return the sorted child names, excluding the hidden and metadata files that Spark ignores."""
        return sorted(name for name in self.child_names() if name[0] not in "._")

    def child_names(self) -> list[str]:
        """Return the names of the files and folders directly inside this folder."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def numbered_children(self) -> list[int]:
        """Return the numeric child names as integers, in ascending order."""
        return sorted(int(name) for name in self.child_names() if name.isdigit())

    @contextmanager
    def staged(self) -> Iterator[OwnedFolder]:
        """Yield a hidden staging folder, then rename it to this path, which must not already exist.

        Readers never see partial output. Like Spark's streaming checkpoints, this requires atomic
        renames. If the caller deletes the staging folder, nothing is committed.
        """
        if self.exists():
            raise FileExistsError(self.path)
        # Spark ignores names that start with an underscore. Staging in a subfolder keeps the files
        # readable by their explicit path.
        hidden_dir = OwnedFolder(
            self.spark, f"{posixpath.dirname(self.path)}/_pending-{uuid.uuid4().hex}"
        )
        staging_dir = hidden_dir.child("files")
        try:
            yield staging_dir
            if staging_dir.exists():
                staging_dir.move_to(self)
        finally:
            hidden_dir.discard()


class OwnedFolder(Folder):
    """A folder created by the current run. A run may only delete folders it owns."""

    def set_modified(self, epoch_seconds: float) -> None:
        self._files.setTimes(self._path, round(epoch_seconds * 1000), -1)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a file at this path. Intended for small files."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def discard(self) -> None:
        self._files.delete(self._path, True)


def write_parquet(df: DataFrame, path: str, **options: object) -> None:
    """Write ``df`` to a new folder, using a timestamp encoding that supports predicate pushdown."""
    with default_settings(df.sparkSession, WRITE_DEFAULTS):
        df.write.options(**options).parquet(path)


def save(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame backed by the written files."""
    write_parquet(df, path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
