"""Test data builders and assertion helpers."""

from __future__ import annotations

import io
import json
import math
import time
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismark import schemas
from seismark.plans.catalog import load_sql_statements
from seismark.sources.batches import BatchLog
from seismark.sources.captures import SCHEMAS, capture_path

NOW = datetime(2024, 1, 31, tzinfo=UTC)

# All events, messages and polls built here are synthetic test data.
_EVENT_DEFAULTS = {
    "magnitude": 3.0,
    "event_time": NOW,
    "latitude": 0.0,
    "longitude": 0.0,
}


def at(**delta: float) -> datetime:
    """Return ``NOW`` offset by the given ``timedelta`` arguments."""
    return NOW + timedelta(**delta)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def event(event_id: object, **fields: object) -> dict:
    return {
        "event_id": None if event_id is None else str(event_id),
        **_EVENT_DEFAULTS,
        **fields,
    }


def events(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.STORED_EVENT_SCHEMA, rows)


def message(offset: int, payload: dict | bytes | None, sent_at: datetime = NOW) -> dict:
    """Build a message log row. Dict payloads are serialized as JSON; bytes are passed through unchanged."""
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=datetime.isoformat).encode()
    return {"msg_offset": offset, "sent_at": sent_at, "payload": payload}


def feature(
    event_id: object, coordinates: object = (10.0, 20.0, 5.0), **properties: object
) -> dict:
    values = {"mag": 3.0, "time": int(NOW.timestamp() * 1000), **properties}
    return {
        "id": event_id,
        "properties": values,
        "geometry": {"coordinates": coordinates},
    }


def poll(poll_id: int, content: list | str | None, **fields: object) -> dict:
    """Build a poll log row from a list of features or a raw response body."""
    body = json.dumps({"features": content}) if isinstance(content, list) else content
    return {
        "poll_id": poll_id,
        "run_id": 1,
        "polled_at": NOW,
        "http_status": 200,
        "body": body,
        **fields,
    }


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted(
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(capture_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error in floating-point sums."""
    actual_table = actual.toArrow()
    assert _columns(actual_table) == _columns(expected)
    assert_same_rows(
        *(
            list(zip(*(column.to_pylist() for column in table.columns)))
            for table in (actual_table, expected)
        )
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sorted(actual)
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"\n{actual_row} differs from\n{expected_row}"
    assert len(actual) == len(expected)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def write_captures(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the capture tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            capture_path(str(folder), name),
        )
    return str(folder)


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that ``actual`` matches the result of running the reference SQL for ``query_name`` in DuckDB."""
    assert_same_table(
        actual,
        connect_duckdb(data_dir)
        .sql(load_sql_statements()[query_name])
        .to_arrow_table(),
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class InputFolder(BatchLog):
    """A streaming source directory that tests append to one batch at a time."""

    def deliver(self, *rows):
        self.append(
            len(self.folder.numbered_children()), make_df(self.spark, self.schema, rows)
        )
        return self.stream()


def delete_last_commit(checkpoint):
    """Delete the checkpoint's latest commit to simulate a crash just before that batch was committed."""
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def wait_until(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)
