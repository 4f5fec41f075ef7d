import json

import pytest

from seismark import cli, schemas
from seismark.session import default_settings
from seismark.sources.batches import BatchLog
from seismark.sources.database import SETTINGS_PREFIX, embedded_database
from seismark.sources.store import EventStore
from tests.support import event, events, feature, make_df, message


@pytest.fixture
def seismark(spark, capsys):
    def run(*args):
        options = cli.build_parser().parse_args([str(arg) for arg in args])
        options.handler(spark, options)
        return capsys.readouterr().out

    return run


def test_list_runs_without_spark_session(capsys):
    cli.main(["list"])
    assert "swarm_detection" in capsys.readouterr().out


def test_query_writes_its_result(spark, seismark, data_dir, tmp_path):
    seismark("query", "kpi_summary", "--data", data_dir, "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_saved_documents_to_dashboard_end_to_end(spark, seismark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.json").write_text(
        json.dumps({"features": [feature("a", mag=5.5), feature("b")]})
    )
    store_args = ("--store", tmp_path / "store")
    topic_args = ("--topic", tmp_path / "topic")
    as_of_args = ("--as-of", "2024-01-31T02:00")

    assert "Last 24 h: missing" in seismark("status", *store_args, *as_of_args)
    seismark(
        "publish", "--documents", tmp_path / "feed", *topic_args, *store_args, "--once"
    )
    seismark("ingest", *topic_args, *store_args, "--once")
    assert seismark("status", *store_args, *as_of_args).splitlines() == [
        "Last 1 h: empty",
        "Last 6 h: ready",
        "Last 24 h: ready",
        "Last 168 h: ready",
        "2 events stored",
    ]
    assert "M 5.5" in seismark("refresh", *store_args, *as_of_args, "--once")
    assert "orange" in seismark(
        "follow", "strong-alerts", *topic_args, "--out", tmp_path / "alerts", "--once"
    )
    events_args = ("--events", tmp_path / "store" / "raw" / "events")
    assert "4.25" in seismark(
        "follow", "hourly-rollup", *events_args, "--out", tmp_path / "hours", "--once"
    )
    seismark("rearrange", *store_args, "--by", "location", "--out", tmp_path / "copy")
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 2


@pytest.mark.parametrize("job", ["hourly-rollup", "sliding-swarms", "swarm-sessions"])
def test_compaction_leaves_downstream_tables_unchanged(spark, seismark, tmp_path, job):
    with EventStore(spark, str(tmp_path / "store")).create().writing() as writer:
        for prefix in "ab":
            writer.append_unseen(
                events(spark, [event(f"{prefix}{i}") for i in range(6)])
            )
    follow_args = (
        "follow",
        job,
        "--events",
        tmp_path / "store" / "raw" / "events",
        "--out",
        tmp_path / "out",
        "--once",
    )
    output_before = seismark(*follow_args)
    assert seismark("compact", "--store", tmp_path / "store") == "Rewrote 1 dates\n"
    assert " 12|" in output_before and sorted(
        seismark(*follow_args).splitlines()
    ) == sorted(output_before.splitlines())


def test_message_files_to_ledger_and_change_feed_end_to_end(spark, seismark, tmp_path):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "_00:00.log").write_bytes(message(1, event("a"))["payload"])
    store_args = ("--store", tmp_path / "store")
    seismark("ingest", "--message-files", tmp_path / "dumps", *store_args, "--once")
    assert "topic|_00:00.log|  1|  read|      1|" in seismark("ledger", *store_args)
    assert (
        seismark("changes", *store_args, "--out", tmp_path / "received", "--once")
        == "Received up to commit 0\n"
    )
    assert spark.read.parquet(str(tmp_path / "received" / "0")).count() == 1


@pytest.fixture
def topic(spark, tmp_path):
    """Return CLI arguments for a topic with one valid message and one with a string magnitude."""
    rows = [
        message(1, event("a", magnitude=5.5)),
        message(2, event("b", magnitude="4")),
    ]
    BatchLog(spark, str(tmp_path / "topic"), schemas.MESSAGE_SCHEMA).append(
        0, make_df(spark, schemas.MESSAGE_SCHEMA, rows)
    )
    return "--topic", tmp_path / "topic"


def test_repair_loads_quarantined_messages(seismark, topic, tmp_path):
    store_args = ("--store", tmp_path / "store")
    seismark("ingest", *topic, *store_args, "--once")
    assert seismark("repair", *store_args) == "Added 1 events\n"
    assert "2 events stored" in seismark("status", *store_args)


def test_sort_backlog_setting_is_fixed_on_first_run(spark, seismark, topic, tmp_path):
    sorted_job_args, unsorted_job_args = (
        ("follow", "strong-alerts", *topic, "--out", tmp_path / name, "--once")
        for name in "ab"
    )
    assert "orange" in seismark(*sorted_job_args, "--sort-backlog")
    next_batch_df = make_df(
        spark, schemas.MESSAGE_SCHEMA, [message(3, event("c", magnitude=7))]
    )
    BatchLog(spark, str(topic[1]), schemas.MESSAGE_SCHEMA).append(1, next_batch_df)
    assert "purple" in seismark(*sorted_job_args)
    assert (tmp_path / "a" / "progress-sorted" / "topic" / "rows" / "1").exists()
    seismark(*unsorted_job_args)
    with pytest.raises(SystemExit, match="first start"):
        seismark(*unsorted_job_args, "--sort-backlog")


def test_topic_to_database_to_dashboard_end_to_end(spark, seismark, topic, tmp_path):
    store_args = ("--store", tmp_path / "store")
    read_args = (*store_args, "--from", "database", "--as-of", "2024-01-31T02:00")
    with embedded_database(spark) as database, default_settings(
        spark, {SETTINGS_PREFIX + "url": database.url}
    ):
        assert "Last 24 h: missing" in seismark("status", *read_args)
        seismark("ingest", *topic, *store_args, "--into", "database", "--once")
        assert "Last 24 h: ready" in seismark("status", *read_args)
        assert "M 5.5" in seismark("refresh", *read_args, "--once")


def test_error_message_names_missing_inputs(seismark, tmp_path):
    with pytest.raises(SystemExit, match="needs --polls and --topic"):
        seismark("follow", "publish-delays", "--out", tmp_path)
    with pytest.raises(SystemExit, match="jdbc.url"):
        seismark("export", "--out", tmp_path / "out")
