"""Save and load indexes and fitted models so that later jobs can reuse them."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from seismark.sources.folders import Folder, write_parquet


def write(
    path: str,
    kind: str,
    table: DataFrame,
    metadata: Mapping[str, object],
    **options: object,
) -> None:
    """Write ``table`` and its ``metadata`` to a new folder, which becomes visible only once it is complete."""
    with Folder(table.sparkSession, path).staged() as staging_dir:
        write_parquet(
            table, staging_dir.child("table").path, compression="zstd", **options
        )
        staging_dir.child(f"{kind}.json").write_text(json.dumps(metadata))


def read(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, dict]:
    """Load the table and metadata of a saved artifact of the given ``kind``."""
    folder = Folder(spark, path)
    if not (metadata_file := folder.child(f"{kind}.json")).exists():
        raise FileNotFoundError(f"{folder.path} holds no saved {kind}")
    return spark.read.parquet(folder.child("table").path), json.loads(
        metadata_file.read_text()
    )
