"""JDBC-backed event table: PostgreSQL, or embedded Derby on a single machine."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass
from datetime import datetime

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark import schemas
from seismark.functions.times import as_utc
from seismark.operators.keys import first_per_key
from seismark.operators.validation import REQUIRED_FIELDS
from seismark.session import is_local, materialize
from seismark.sources.events import StoredEvents

SETTINGS_PREFIX = "spark.seismark.jdbc."

_COLUMN_DEFAULTS = {
    "tsunami": "DEFAULT FALSE",
    "ingested_at": "DEFAULT CURRENT_TIMESTAMP",
}
_SQL_TYPES = {"double": "DOUBLE PRECISION", "boolean": "BOOLEAN", "int": "INTEGER"}

_MAX_LOAD_ATTEMPTS = 3

# Standard SQLSTATE codes: unique key violation, and the class that covers a missing table or schema.
_SQLSTATE_DUPLICATE_KEY = "23505"
_SQLSTATE_CLASS_UNKNOWN_OBJECT = "42"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL. ``skip_known`` skips existing keys when inserting from the staging table ``s``."""

    jdbc_class: str
    id_type: str
    text_type: str
    time_type: str
    key: str
    skip_known: str
    create_schema: str | None
    indexes: Mapping[str, str]


DIALECTS = {
    # ON CONFLICT also deduplicates rows staged twice by a retried task.
    "postgresql": Dialect(
        jdbc_class="org.postgresql.Driver",
        id_type="TEXT",
        text_type="TEXT",
        time_type="TIMESTAMPTZ",
        key='PRIMARY KEY ("event_id")',
        skip_known='ON CONFLICT ("event_id") DO NOTHING',
        create_schema="CREATE SCHEMA IF NOT EXISTS {schema}",
        indexes={
            "time": '"event_time"',
            "magnitude": '"magnitude"',
            "location": '"latitude", "longitude"',
        },
    ),
    # Derby ignores trailing spaces in string comparisons, so the primary key includes the ID length.
    # It creates schemas implicitly on first use.
    "derby": Dialect(
        jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        id_type="VARCHAR(5000)",
        text_type="CLOB",
        time_type="TIMESTAMP",
        key='id_length INTEGER NOT NULL GENERATED ALWAYS AS (LENGTH("event_id")), '
        'PRIMARY KEY ("event_id", id_length)',
        skip_known="WHERE NOT EXISTS (SELECT 1 FROM {table} t "
        'WHERE t."event_id" = s."event_id" AND t.id_length = LENGTH(s."event_id"))',
        create_schema=None,
        indexes={"time": '"event_time"'},
    ),
}


class EventDatabase(StoredEvents):
    """An insert-only event table with a primary key. Executors transfer the rows; the driver only issues SQL."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "events",
        credentials: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        vendor = url.split(":")[1] if url.startswith("jdbc:") else url
        if vendor not in DIALECTS:
            raise ValueError(
                f"No dialect for {vendor}; known are {', '.join(DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self.table = table
        self.dialect = DIALECTS[vendor]
        self._connections = connections
        self._properties = {"driver": self.dialect.jdbc_class, **(credentials or {})}

    def __str__(self) -> str:
        return self.table

    def set_up_statements(self) -> list[str]:
        schema, _, table_name = self.table.rpartition(".")
        statements = (
            [self.dialect.create_schema.format(schema=schema)]
            if schema and self.dialect.create_schema
            else []
        )
        statements.append(self.table_definition())
        for suffix, columns in self.dialect.indexes.items():
            statements.append(
                f"CREATE INDEX {table_name}_by_{suffix} ON {self.table} ({columns})"
            )
        return statements

    def table_definition(self) -> str:
        columns = (
            f"{self._column(name)} {'NOT NULL' if name in REQUIRED_FIELDS else _COLUMN_DEFAULTS.get(name, '')}"
            for name in schemas.STORED_FIELDS
        )
        return f"CREATE TABLE {self.table} ({', '.join(columns)}, {self.dialect.key})"

    def insert_statement(self, staging_table: str, fields: Sequence[str]) -> str:
        columns = ", ".join(f'"{name}"' for name in fields)
        conflict_clause = self.dialect.skip_known.format(table=self.table)
        return f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table} s {conflict_clause}"

    def exists(self) -> bool:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            try:
                statement.executeQuery(f"SELECT 1 FROM {self.table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if self._sql_state(error).startswith(_SQLSTATE_CLASS_UNKNOWN_OBJECT):
                    return False
                raise
        return True

    def create(self) -> EventDatabase:
        """Create the table with its primary key, NOT NULL constraints, defaults and indexes if it does not exist."""
        if not self.exists():
            self._execute(*self.set_up_statements())
        return self

    def insert_if_absent(self, events: DataFrame, order_by: Sequence[str]) -> int:
        """Insert the first row, by ``order_by``, for each new event ID and return the number inserted."""
        return self.load(first_per_key(events, ["event_id"], order_by))

    def load(self, events: DataFrame) -> int:
        """Atomically insert the ``events`` that are not already stored. Input IDs must be unique.

        Executors write to a staging table in parallel, then a single statement inserts into the target.
        Columns missing from ``events`` get their default values.
        """
        for _ in range(_MAX_LOAD_ATTEMPTS - 1):
            try:
                return self._load_once(events)
            except Py4JJavaError as error:
                # After a stage retry, two attempts of the same task may have staged duplicate rows.
                if self._sql_state(error) != _SQLSTATE_DUPLICATE_KEY:
                    raise
        return self._load_once(events)

    def count(self) -> int:
        return int(self._value(f"SELECT COUNT(*) FROM {self.table}"))

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the thirteen stored columns, partitioned into time ranges with roughly equal row counts."""
        time_filter = (
            "1 = 1" if since is None else f'"event_time" >= {self._whole_second(since)}'
        )
        bounds = self._time_bounds(time_filter)
        lower_filters = [time_filter, *(f'"event_time" >= {bound}' for bound in bounds)]
        upper_filters = [*(f'"event_time" < {bound}' for bound in bounds), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_filters, upper_filters)
        ]
        # Without a fetch size, the PostgreSQL JDBC driver buffers an entire partition in memory.
        properties = {**self._properties, "fetchsize": "10000"}
        df = self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        )
        df = df.select(*schemas.STORED_FIELDS)
        return df if since is None else df.filter(F.col("event_time") >= as_utc(since))

    def snapshot(self, since: datetime) -> DataFrame:
        return materialize(self.read(since))

    def _load_once(self, events: DataFrame) -> int:
        fields = [name for name in schemas.STORED_FIELDS if name in events.columns]
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        self._execute(
            f"CREATE TABLE {staging_table} ({', '.join(map(self._column, fields))})"
        )
        try:
            writer = events.select(fields).write.option(
                "numPartitions", self._connections
            )
            writer.jdbc(self.url, staging_table, "append", self._properties)
            return self._execute(self.insert_statement(staging_table, fields))
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _time_bounds(self, time_filter: str) -> list[str]:
        """Return timestamp literals that split the rows matching ``time_filter`` evenly, in one time index pass."""
        partition_size = (
            int(self._value(f"SELECT COUNT(*) FROM {self.table} WHERE {time_filter}"))
            // self._connections
        )
        bounds: list[str] = []
        while partition_size and len(bounds) < self._connections - 1:
            predicate = f'"event_time" > {bounds[-1]}' if bounds else time_filter
            bound = self._value(
                f'SELECT "event_time" FROM {self.table} WHERE {predicate} ORDER BY "event_time" '
                f"OFFSET {partition_size} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if bound is None:
                break
            bounds.append(f"'{bound}'")
        return bounds

    def _whole_second(self, timestamp: datetime) -> str:
        """Return ``timestamp`` as a SQL literal, truncated to the second, in the JDBC connection's time zone."""
        millis = math.floor(as_utc(timestamp).timestamp()) * 1000
        return f"'{self.spark._jvm.java.sql.Timestamp(millis).toString()}'"

    def _sql_state(self, error: Py4JJavaError) -> str:
        """Return the error's SQLSTATE, or an empty string for a non-database error."""
        cause = error.java_exception
        is_sql_exception = is_instance_of(
            self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
        )
        return (is_sql_exception and cause.getSQLState()) or ""

    def _column(self, name: str) -> str:
        types = {
            **_SQL_TYPES,
            "string": self.dialect.text_type,
            "timestamp": self.dialect.time_type,
        }
        return f'"{name}" {self.dialect.id_type if name == "event_id" else types[schemas.STORED_TYPES[name]]}'

    def _connect(self, url_attributes: str = "") -> closing:
        # JARs passed to spark-submit are only visible to the context class loader.
        java = self.spark._jvm.java
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        jdbc_driver = loader.loadClass(self.dialect.jdbc_class).newInstance()
        return closing(jdbc_driver.connect(self.url + url_attributes, properties))

    def _execute(self, *statements: str) -> int:
        """Execute the statements in a single transaction and return the number of affected rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                affected_rows = sum(statement.executeUpdate(sql) for sql in statements)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return affected_rows

    def _value(self, query: str) -> str | None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            return result_set.getString(1) if result_set.next() else None


def get_configured_database(spark: SparkSession) -> EventDatabase | None:
    """Return the database configured by ``spark.seismark.jdbc.*``, or None if ``url`` is not set.

    The optional settings are ``user``, ``password``, ``table`` and ``connections``.
    """

    def get_conf(name: str) -> str | None:
        return spark.conf.get(SETTINGS_PREFIX + name, None)

    if not (url := get_conf("url")):
        return None
    credentials = {
        name: value for name in ("user", "password") if (value := get_conf(name))
    }
    return EventDatabase(
        spark,
        url,
        get_conf("table") or "events",
        credentials,
        int(get_conf("connections") or 8),
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[EventDatabase]:
    """Yield an empty in-memory database, visible only to this process, and drop it on exit."""
    if not is_local(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database = EventDatabase(spark, f"jdbc:derby:memory:seismark_{uuid.uuid4().hex}")
    with database._connect(";create=true"):
        pass
    try:
        yield database
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            database._connect(";drop=true")


def open_database(spark: SparkSession) -> AbstractContextManager[EventDatabase]:
    """Return a context manager for the configured database, falling back to an embedded one."""
    database = get_configured_database(spark)
    return embedded_database(spark) if database is None else nullcontext(database)
