"""Named queries over a directory of captured tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Any output is written
to a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have an
equivalent DuckDB ``.sql`` file of the same name alongside them; see ``seismark.plans.catalog``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from seismark.session import new_run_dir
from seismark.sources.captures import read_capture
from seismark.sources.store import EventStore

# The time at which the tables were captured, used as the default as-of time for every query.
CAPTURE_CLOCK = datetime(2024, 1, 31, tzinfo=UTC)


def new_store(spark: SparkSession, label: str) -> EventStore:
    """Return an uninitialized store in a new run directory."""
    return EventStore(spark, new_run_dir(spark, label))


def copy_event_store(spark: SparkSession, data_dir: str, label: str) -> EventStore:
    """Create a store seeded with the captured event table, for jobs that append to it."""
    store = new_store(spark, label).create()
    store.load(read_capture(spark, data_dir, "quakes"))
    return store
