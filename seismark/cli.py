"""The command line: ``python -m seismark COMMAND``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seismark import schemas, settings
from seismark.jobs import loads
from seismark.jobs.dashboard import refresh_dashboard
from seismark.plans.catalog import discover_queries
from seismark.session import build_session
from seismark.settings import DashboardSettings, SwarmRule
from seismark.sources import layout
from seismark.sources.batches import BatchLog, Feeder
from seismark.sources.commits import TableChangeFeed
from seismark.sources.database import (
    SETTINGS_PREFIX,
    EventDatabase,
    get_configured_database,
)
from seismark.sources.events import StoredEvents
from seismark.sources.folders import Folder, write_parquet
from seismark.sources.intake import MessageFiles
from seismark.sources.store import EventStore
from seismark.sources.topics import FolderTopic, open_topic
from seismark.streaming.alerts import StrongAlerts
from seismark.streaming.backlog import SortedBacklog
from seismark.streaming.delays import PublishDelays
from seismark.streaming.ingest import MESSAGE_REJECT_SCHEMA, start_ingestion
from seismark.streaming.log_order import ExpiringDedup, Lateness
from seismark.streaming.publish import start_publishing
from seismark.streaming.refresh import start_refreshing
from seismark.streaming.runner import finish, start_feeding
from seismark.streaming.summaries import CellTotals, HourlyFigures, HourlyRollup
from seismark.streaming.swarms import SlidingSwarms, SwarmSessions
from seismark.streaming.system import (
    catch_up,
    feed_files,
    read_intake_ledger,
    message_files,
)

Options = argparse.Namespace

# The jobs that `follow` can run, and the options that name their input streams.
_STREAMING_JOBS = {
    "hourly-figures": (HourlyFigures, ["topic"]),
    "strong-alerts": (StrongAlerts, ["topic"]),
    "expiring-dedup": (ExpiringDedup, ["topic"]),
    "lateness": (Lateness, ["topic"]),
    "publish-delays": (PublishDelays, ["polls", "topic"]),
    "cell-totals": (CellTotals, ["staged"]),
    "hourly-rollup": (HourlyRollup, ["events"]),
    "sliding-swarms": (SlidingSwarms, ["events"]),
    "swarm-sessions": (SwarmSessions, ["events"]),
}
_FOLDER_SCHEMAS = {
    "polls": schemas.POLL_SCHEMA,
    "staged": schemas.STAGED_EVENT_SCHEMA,
    "events": schemas.STORED_EVENT_SCHEMA,
}

# The inputs whose order matters, with their schemas and the columns that give it.
_BACKLOG_ORDERING = {
    "topic": (schemas.MESSAGE_SCHEMA, ["msg_offset"]),
    "polls": (schemas.POLL_SCHEMA, ["poll_id"]),
    "staged": (schemas.STAGED_EVENT_SCHEMA, ["batch_id", "row_id"]),
}


class _InputStreams:
    """Opens the input streams of the job with some ``progress``, and holds the timers of those that have to be fed."""

    def __init__(self, spark: SparkSession, options: Options, progress: str):
        self._spark = spark
        self._options = options
        self._progress = progress
        self.timers: list[StreamingQuery] = []

    def stream(self, kind: str) -> DataFrame:
        address = getattr(self._options, kind)
        if self._is_sorted(kind):
            return self._sorted(kind, address)
        if kind == "topic":
            return open_topic(self._spark, address).stream()
        # A live table is followed by its commits, as its files come and go with compaction.
        if kind == "events" and (store := EventStore.holding(self._spark, address)):
            return self._fed(
                TableChangeFeed(store.commits, f"{self._options.out}/received")
            )
        return BatchLog(self._spark, address, _FOLDER_SCHEMAS[kind]).stream()

    def polls(self) -> DataFrame:
        return self._files_or("polls", feed_files, self._options.documents)

    def messages(self) -> DataFrame:
        return self._files_or("topic", message_files, self._options.message_files)

    def _files_or(
        self, kind: str, intake: Callable[..., Feeder], folder: str | None
    ) -> DataFrame:
        if folder is None:
            return self.stream(kind)
        return self._fed(
            intake(
                folder,
                _open_store(self._spark, self._options),
                self._options.intake_bytes,
            )
        )

    def _is_sorted(self, kind: str) -> bool:
        """Whether the job reads a sorted copy. It keeps its first choice, or it would get every row again."""
        if kind not in _BACKLOG_ORDERING:
            return False
        if Folder(self._spark, f"{self._progress}-sorted/{kind}").exists():
            return True
        if self._options.sort_backlog and Folder(self._spark, self._progress).exists():
            raise SystemExit(
                "--sort-backlog can only be chosen at the first start of a job"
            )
        return self._options.sort_backlog

    def _sorted(self, kind: str, folder: str) -> DataFrame:
        if kind == "topic" and not isinstance(
            open_topic(self._spark, folder), FolderTopic
        ):
            raise SystemExit(
                "--sort-backlog is for folders; Kafka keeps the order of its messages"
            )
        schema, arrival = _BACKLOG_ORDERING[kind]
        backlog = SortedBacklog(
            BatchLog(self._spark, folder, schema),
            arrival,
            f"{self._progress}-sorted/{kind}",
        )
        self.timers += backlog.start(self._options.interval)
        return backlog.stream()

    def _fed(self, feeder: Feeder) -> DataFrame:
        self.timers += start_feeding(feeder, self._options.interval)
        return feeder.stream()


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a folder of captured tables."""
    _output_result(discover_queries()[options.name](spark, options.data), options)


def publish(spark: SparkSession, options: Options) -> None:
    """Turn feed polls into one message per new event."""
    store = _open_store(spark, options)
    topic = open_topic(spark, options.topic)
    quarantine = store.quarantine_path("feed")
    checkpoint = store.progress_path("publish")
    inputs = _InputStreams(spark, options, checkpoint)
    finish(
        start_publishing(
            inputs.polls(), topic, quarantine, checkpoint, options.interval
        ),
        *inputs.timers,
    )


def ingest(spark: SparkSession, options: Options) -> None:
    """Store the first valid version of each event in a topic, or in a folder of saved messages."""
    store = _open_store(spark, options)
    # Each kind of ingestion keeps its own progress, and so its own numbering of batches.
    suffix = ("-files" if options.message_files else "") + (
        "" if options.into == "table" else f"-{options.into}"
    )
    paths = store.quarantine_path(f"messages{suffix}"), store.progress_path(
        f"ingest{suffix}"
    )
    inputs = _InputStreams(spark, options, paths[1])
    target = _open_database(spark) if options.into == "database" else store
    arrival = MessageFiles.ARRIVAL if options.message_files else ["msg_offset"]
    ingestion = start_ingestion(
        inputs.messages(),
        target,
        *paths,
        options.interval,
        options.strict,
        arrival=arrival,
    )
    finish(ingestion, *inputs.timers)


def refresh(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard's tables."""
    store = _open_store(spark, options)
    shown = DashboardSettings(options.window_hours, _rule(options))
    events = _events(spark, options)
    if options.interval is None:
        refresh_dashboard(events, store, _resolve_as_of(options), shown).read(
            "figures"
        ).show(vertical=True)
    else:
        finish(
            start_refreshing(
                events, store, shown, options.interval, lambda: _resolve_as_of(options)
            )
        )


def run(spark: SparkSession, options: Options) -> None:
    """Publish, ingest and detect swarms in one go, each stage resuming where it stopped."""
    store = _open_store(spark, options)
    topic = open_topic(spark, options.topic)
    polls = _InputStreams(spark, options, store.progress_path("publish")).polls()
    catch_up(polls, topic, store, _resolve_as_of(options), _rule(options)).show()


def follow(spark: SparkSession, options: Options) -> None:
    """Keep one derived table up to date from its input streams."""
    job_type, kinds = _STREAMING_JOBS[options.job]
    if missing := [f"--{name}" for name in kinds if getattr(options, name) is None]:
        raise SystemExit(f"{options.job} needs {' and '.join(missing)}")
    job = job_type(spark, options.out)
    inputs = _InputStreams(spark, options, job.checkpoint)
    finish(
        job.start(*map(inputs.stream, kinds), interval=options.interval), *inputs.timers
    )
    job.read().show()


def changes(spark: SparkSession, options: Options) -> None:
    """Copy each row that is committed to the event table, once, to a folder that consumers can follow."""
    received = TableChangeFeed(_open_store(spark, options).commits, options.out)
    finish(*start_feeding(received, options.interval))
    print(f"Received up to commit {received.last_commit}")


def ledger(spark: SparkSession, options: Options) -> None:
    """List the response files and message files that have been taken in, those with a fault first."""
    entries = read_intake_ledger(_open_store(spark, options))
    _output_result(entries.orderBy("status", "source", "file_name"), options)


def load(spark: SparkSession, options: Options) -> None:
    """Add staged rows to the event table."""
    store = _open_store(spark, options)
    staged = spark.read.schema(schemas.STAGED_EVENT_SCHEMA).parquet(options.staged)
    if options.strict:
        loads.load_complete_batches(store, staged).groupBy("status").sum(
            "offered", "inserted"
        ).show()
    else:
        print(f"Added {loads.load_staged(store, staged)} events")


def backfill(spark: SparkSession, options: Options) -> None:
    """Add the events that the table lacks from archived feed snapshots."""
    added = loads.backfill(
        _open_store(spark, options),
        spark.read.schema(schemas.SNAPSHOT_SCHEMA).parquet(options.archive),
    )
    print(f"Added {added.count()} events")


def repair(spark: SparkSession, options: Options) -> None:
    """Add the events that the table lacks from those quarantined messages that can be repaired."""
    store = _open_store(spark, options)
    rejects = BatchLog(
        spark,
        options.rejects or store.quarantine_path("messages"),
        MESSAGE_REJECT_SCHEMA,
    ).read()
    print(f"Added {loads.load_repaired(store, rejects)} events")


def status(spark: SparkSession, options: Options) -> None:
    """Say whether the event table is missing, empty or ready in each window."""
    windows = [(_resolve_as_of(options), hours) for hours in settings.WINDOW_HOURS]
    states, stored_rows = _events(spark, options).readiness(windows)
    for hours, state in zip(settings.WINDOW_HOURS, states):
        print(f"Last {hours} h: {state}")
    if stored_rows is not None:
        print(f"{stored_rows} events stored")


def compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files of the event table in place."""
    print(f"Rewrote {_open_store(spark, options).compact()} dates")


def rearrange(spark: SparkSession, options: Options) -> None:
    """Copy the event table in an order that makes one kind of range cheap to read."""
    layout.rewrite_with_layout(
        _open_store(spark, options).events.read(), options.by, options.out
    )


def export(spark: SparkSession, options: Options) -> None:
    """Copy the database's event table to Parquet files, reading it in parallel."""
    write_parquet(_open_database(spark).read(), options.out)


def _output_result(result: DataFrame, options: Options) -> None:
    if options.out:
        write_parquet(result, options.out)
    else:
        result.show(options.rows, truncate=40)


def _open_store(spark: SparkSession, options: Options) -> EventStore:
    return EventStore(spark, options.store, options.namespace)


def _open_database(spark: SparkSession) -> EventDatabase:
    database = get_configured_database(spark)
    if database is None:
        raise SystemExit(f"Name the database with --conf {SETTINGS_PREFIX}url=jdbc:...")
    return database


def _events(spark: SparkSession, options: Options) -> StoredEvents:
    return (
        _open_database(spark)
        if options.source == "database"
        else _open_store(spark, options).events
    )


def _resolve_as_of(options: Options) -> datetime:
    return options.as_of or datetime.now(UTC)


def _rule(options: Options) -> SwarmRule:
    return SwarmRule(options.swarm_hours, options.min_events, options.radius_km)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"must be a positive whole number, not {text}")
    return int(text)


def _add_store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="root folder of the event store")
    parser.add_argument(
        "--namespace", help="prefix of the store's two catalog namespaces"
    )


def _add_source(parser: argparse.ArgumentParser) -> None:
    _add_store(parser)
    parser.add_argument(
        "--from", dest="source", choices=("table", "database"), default="table"
    )


def _add_topic(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="kafka://servers/name, or a folder"
    )


def _add_feed(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--polls", help="folder of Parquet files with one row per poll")
    source.add_argument(
        "--documents", help="folder of GeoJSON files, one per poll, in order of name"
    )
    _add_ingest_args(parser)


def _add_messages(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="kafka://servers/name, or a folder")
    source.add_argument(
        "--message-files",
        help="folder of files with one message per line, in order of name",
    )
    _add_ingest_args(parser)


def _add_ingest_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--intake-bytes",
        type=_positive,
        help="take in loose files this many bytes at a time",
    )
    _add_sorting(parser)


def _add_sorting(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sort-backlog",
        action="store_true",
        help="read Parquet folders in the order of their rows, not by file date",
    )


def _add_result(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_clock(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO-8601 clock value (default: now)",
    )


def _add_rule(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--swarm-hours", type=_positive, default=SwarmRule.hours)
    parser.add_argument("--min-events", type=_positive, default=SwarmRule.min_events)
    parser.add_argument("--radius-km", type=_positive, default=SwarmRule.radius_km)


def _add_out(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="folder to write to")


def _make_interval_arg_adder(default: int) -> Callable[[argparse.ArgumentParser], None]:
    def add(parser: argparse.ArgumentParser) -> None:
        pace = parser.add_mutually_exclusive_group()
        pace.add_argument(
            "--interval",
            type=float,
            default=default,
            help="seconds between batches (%(default)s)",
        )
        pace.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            const=None,
            help="catch up, then stop",
        )

    return add


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seismark", description="Seismic event analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        handler: Callable, *groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_group in groups:
            add_group(subparser)
        return subparser

    named = command(query, _add_result)
    named.add_argument("name", choices=discover_queries(), metavar="NAME")
    named.add_argument("--data", required=True, help="folder of captured tables")

    command(
        publish,
        _add_feed,
        _add_topic,
        _add_store,
        _make_interval_arg_adder(settings.POLL_INTERVAL_SECONDS),
    )
    ingesting = command(
        ingest,
        _add_messages,
        _add_store,
        _make_interval_arg_adder(settings.INGEST_INTERVAL_SECONDS),
    )
    ingesting.add_argument("--into", choices=("table", "database"), default="table")
    ingesting.add_argument(
        "--strict",
        action="store_true",
        help="fail on an event without time or position",
    )
    refreshing = command(
        refresh,
        _add_source,
        _add_clock,
        _add_rule,
        _make_interval_arg_adder(settings.REFRESH_INTERVAL_SECONDS),
    )
    refreshing.add_argument(
        "--window-hours", type=_positive, default=DashboardSettings.window_hours
    )
    command(run, _add_feed, _add_topic, _add_store, _add_clock, _add_rule).set_defaults(
        interval=None
    )
    command(
        changes,
        _add_store,
        _add_out,
        _make_interval_arg_adder(settings.INGEST_INTERVAL_SECONDS),
    )
    command(ledger, _add_store, _add_result)

    following = command(
        follow,
        _add_out,
        _add_sorting,
        _make_interval_arg_adder(settings.INGEST_INTERVAL_SECONDS),
    )
    following.add_argument("job", choices=_STREAMING_JOBS)
    following.add_argument("--topic", help="kafka://servers/name, or a folder")
    for name in _FOLDER_SCHEMAS:
        following.add_argument(f"--{name}", help=f"folder of Parquet files with {name}")

    loading = command(load, _add_store)
    loading.add_argument("--staged", required=True, help="Parquet table of staged rows")
    loading.add_argument(
        "--strict", action="store_true", help="load each batch all or nothing"
    )
    command(backfill, _add_store).add_argument(
        "--archive", required=True, help="Parquet table of snapshots"
    )
    command(repair, _add_store).add_argument(
        "--rejects", help="quarantine folder (default: that of ingest)"
    )
    command(status, _add_source, _add_clock)
    command(compact, _add_store)
    command(rearrange, _add_store, _add_out).add_argument(
        "--by", choices=layout.LAYOUT_KEYS, required=True
    )
    command(export, _add_out)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    overrides = dict(setting.split("=", 1) for setting in options.conf)
    options.handler(
        build_session(f"seismark {options.command}", options.master, overrides), options
    )
