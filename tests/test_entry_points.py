"""Tests for the CLI entry points and their broker configuration. All hosts, usernames and passwords are fake."""

import json
import signal
import threading
import time
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import SparkConf
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from roadtally.config import BrokerConfig, JobConfig, parse_topics
from roadtally.jobs import count, echo, forward, keep, query
from roadtally.session import build_session, apply_defaults
from roadtally.sinks.topics import FolderTopic
from roadtally.sources import kafka
from roadtally.sources.folder import TopicFolder
from roadtally.sources.text import read_lines
from roadtally.streaming.launches import MeteredLaunch
from roadtally.streaming.live import live_broker_jobs
from roadtally.streaming.upserts import RunningTotals
from tests import plain
from tests.made_up import START_TIME_TEXT, BatchFeed, create_df, make_sightings

CONNECTION_ARGS = ["broker.invalid:9094", "cars, vans", "reader", "not-a-real-password"]
BROKER = BrokerConfig("a.invalid:9094,b.invalid:9094", "reader", 'made"up\\')


def test_reader_uses_sasl_and_defaults_to_latest_offsets():
    assert kafka.subscription_options(
        JobConfig(BROKER, ("cars", "vans"), partitions=5, group_id="g")
    ) == {
        "kafka.bootstrap.servers": "a.invalid:9094,b.invalid:9094",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.sasl.jaas.config": rf'{kafka.LOGIN_MODULE} required username="reader" password="made\"up\\";',
        "kafka.session.timeout.ms": "30000",
        "kafka.group.id": "g",
        "subscribe": "cars,vans",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "15000",
        "maxRecordsPerPartition": "500000",
    }


def test_starting_offsets_and_fail_on_data_loss_are_configurable():
    options = kafka.subscription_options(
        JobConfig(BROKER, ("cars",), starting_offsets="earliest", skip_expired=True)
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )


def test_config_repr_hides_password():
    assert "made" not in repr(JobConfig(BROKER, ("cars",)))


def test_parse_topics_trims_and_deduplicates():
    assert parse_topics(" cars ,,Cars,cars,") == ("cars", "Cars")


@pytest.mark.parametrize("main", [count.main, echo.main])
@pytest.mark.parametrize(
    "argv",
    [
        [],
        CONNECTION_ARGS[:3],
        [*CONNECTION_ARGS, "--interval", "0"],
        ["b", " , ", "u", "p"],
        [*CONNECTION_ARGS[:3], "env:NOT_SET"],
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_one(capsys, main, argv):
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 1
    assert "brokers topics username password" in " ".join(
        capsys.readouterr().err.split()
    )


def test_defaults_do_not_override_user_spark_conf(spark):
    user_conf = {
        "spark.master": "yarn",
        "spark.app.name": "mine",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    assert (
        user_conf.items()
        <= dict(
            apply_defaults(SparkConf(False).setAll(user_conf.items()), "job").getAll()
        ).items()
    )
    defaults = apply_defaults(SparkConf(False), "job")
    assert (defaults.get("spark.master"), defaults.get("spark.app.name")) == (
        "local[*]",
        "job",
    )
    assert build_session("job") is spark
    assert spark.conf.get("spark.sql.session.timeZone") == "Europe/Berlin"


@pytest.fixture
def feed(spark, tmp_path):
    return BatchFeed(
        spark,
        tmp_path,
        [
            *make_sightings("AA"),
            *make_sightings("A", topic="vans"),
            *make_sightings("B", topic="boats"),
        ],
    )


@pytest.mark.parametrize(
    ("write_topic", "published"), [(["counts"], [("A", 3)]), ([], []), ([" "], [])]
)
def test_counts_are_always_printed_but_published_only_to_non_blank_topic(
    spark, feed, folder, capsys, write_topic, published
):
    count.main(
        [*CONNECTION_ARGS, *write_topic, "--replay", str(feed.path), "--folder", folder]
    )
    assert capsys.readouterr().out.splitlines()[1:] == ["(A,3)"]
    sent = [
        json.loads(row.value)
        for row in FolderTopic(spark, f"{folder}/published").read().collect()
    ]
    assert [(record["name"], record["total"]) for record in sent] == published


def test_second_run_resumes_from_checkpoint(feed, capsys):
    count.main([*CONNECTION_ARGS, "--replay", str(feed.path)])
    feed.add(make_sightings("C", 2))
    count.main([*CONNECTION_ARGS, "--replay", str(feed.path)])
    assert capsys.readouterr().out.splitlines()[1::2] == ["(A,3)", "(C,1)"]


@pytest.mark.parametrize("main", [count.main, echo.main])
def test_job_requires_checkpoint_dir(monkeypatch, capsys, main):
    monkeypatch.setattr(
        "roadtally.jobs.launch.build_session",
        lambda _: Mock(**{"conf.get.return_value": None}),
    )
    with pytest.raises(SystemExit) as exc_info:
        main(CONNECTION_ARGS)
    assert exc_info.value.code == 1
    assert "spark.checkpoint.dir is not set" in capsys.readouterr().err


def test_folder_source_starts_at_latest_offsets_is_rate_limited_and_resumes(
    spark, folder
):
    topics = TopicFolder(spark, folder)
    config = JobConfig(
        BrokerConfig(f"folder:{folder}", *CONNECTION_ARGS[2:]), ("cars",)
    )
    topics.add_partitions(
        create_df(
            spark,
            [
                *make_sightings("A"),
                *make_sightings("A", partition=1),
                *make_sightings("A", topic="vans"),
            ],
        )
    )
    topics.deliver(create_df(spark, make_sightings("X")))
    first_launch = MeteredLaunch(spark, config)
    topics.deliver(create_df(spark, make_sightings("A" * 9000, 1)).coalesce(1))
    assert plain.collect_sorted(first_launch.run()) == [("A", 9000, 6000, 6000)]
    topics.deliver(
        create_df(
            spark,
            [*make_sightings("B", partition=1) * 2, *make_sightings("C", topic="vans")],
        ).coalesce(1)
    )
    assert plain.collect_sorted(MeteredLaunch(spark, config).run()) == [
        ("B", 2, 6000, 1)
    ]


def test_console_echo_commits_batches_without_writing_text_files(feed, folder):
    echo.main(
        [*CONNECTION_ARGS, "--console", "--replay", str(feed.path), "--folder", folder]
    )
    assert Path(folder, "console", "checkpoint", "commits", "0").exists()
    assert not Path(folder, "lines").exists()


def test_echo_job_writes_only_subscribed_topics(spark, feed, folder):
    echo.main([*CONNECTION_ARGS, "--replay", str(feed.path), "--folder", folder])
    assert (
        plain.collect_sorted(read_lines(spark, f"{folder}/lines"))
        == [(f"kafka: {START_TIME_TEXT},A",)] * 3
    )


@pytest.mark.parametrize("options", [[], ["--unkeyed"]])
def test_messages_are_forwarded_with_or_without_key(spark, feed, folder, options):
    forward.main(
        [
            *CONNECTION_ARGS,
            "copy",
            *options,
            "--replay",
            str(feed.path),
            "--folder",
            folder,
        ]
    )
    sent = FolderTopic(spark, f"{folder}/published").read().collect()
    assert [(row.topic, row.key is None, row.value) for row in sent] == [
        ("copy", bool(options), f"{START_TIME_TEXT},A")
    ] * 3


@pytest.mark.parametrize(
    ("main", "last"),
    [
        (forward.main, []),
        (forward.main, [" "]),
        (keep.main, ["no-such-table"]),
        (keep.main, ["archive", "surges", "--group-id", "shared"]),
    ],
)
def test_forward_and_keep_jobs_reject_invalid_arguments(spark, main, last):
    with pytest.raises(SystemExit) as exc_info:
        main([*CONNECTION_ARGS, *last])
    assert exc_info.value.code == 1


def test_all_sinks_run_from_cli(feed, folder):
    keep.main(
        [*CONNECTION_ARGS, *keep.SINKS, "--replay", str(feed.path), "--folder", folder]
    )
    assert {
        path.parts[-4] for path in Path(folder).glob("*/checkpoint/commits/0")
    } == set(keep.SINKS)
    totals_df = RunningTotals(feed.stream, f"{folder}/running-totals").table.read()
    assert plain.collect_sorted(totals_df.select("name", "total")) == [("A", 3)]


def test_query_result_is_written_to_parquet(spark, sample_dir, folder):
    query.main(["count_by_name", sample_dir, "--output", folder])
    assert dict(plain.collect_sorted(spark.read.parquet(folder))) == plain.name_counts(
        sample_dir
    )


def make_fake_kafka_connector(log_dir):
    """Return a fake Kafka source and sink that records its options and last written row in ``log_dir``."""

    def make_offsets(offset):
        return {
            "cars": {"0": offset},
            "vans": {str(partition): 0 for partition in range(23)},
        }

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return make_offsets(0)

        def read(self, start):
            return self.readBetweenOffsets(start, make_offsets(2)), make_offsets(2)

        def readBetweenOffsets(self, start, end):
            offsets = range(start["cars"]["0"], end["cars"]["0"])
            return iter(
                [
                    (None, b"t,A", "cars", 0, offset, datetime(2024, 4, 1), 0)
                    for offset in offsets
                ]
            )

    class Writer(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                Path(log_dir, "sent.json").write_text(json.dumps(row.asDict()))
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            Path(log_dir, "reader.json").write_text(json.dumps(dict(self.options)))
            return Reader()

        def writer(self, schema, overwrite):
            Path(log_dir, "writer.json").write_text(json.dumps(dict(self.options)))
            return Writer()

    return StandIn


@pytest.fixture
def stand_in_broker(spark, tmp_path, monkeypatch):
    spark.dataSource.register(make_fake_kafka_connector(str(tmp_path)))
    monkeypatch.setattr(kafka, "CONNECTOR", "StandIn")


@pytest.mark.usefixtures("stand_in_broker")
def test_live_job_publishes_through_connector_until_sigterm(
    spark, tmp_path, folder, monkeypatch, caplog
):
    monkeypatch.setenv("BROKER_PASSWORD", "made-up")
    handlers = {}
    monkeypatch.setattr(signal, "signal", handlers.__setitem__)

    def trigger_sigterm_after_publish():
        deadline = time.monotonic() + 120
        while not (tmp_path / "sent.json").exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        handlers[signal.SIGTERM]()

    threading.Thread(target=trigger_sigterm_after_publish, daemon=True).start()
    count.main(
        [*CONNECTION_ARGS[:3], "env:BROKER_PASSWORD", "counts", "--folder", folder]
    )

    log_paths = (tmp_path / f"{name}.json" for name in ("sent", "reader", "writer"))
    sent, reader_options, writer_options = (
        json.loads(path.read_text()) for path in log_paths
    )
    assert (sent["topic"], json.loads(sent["value"])["total"]) == ("counts", 2)
    assert (reader_options["subscribe"], reader_options["maxoffsetspertrigger"]) == (
        "cars,vans",
        "72000",
    )
    assert all(
        options["kafka.sasl.jaas.config"].endswith('password="made-up";')
        for options in (reader_options, writer_options)
    )
    assert Path(folder, "checkpoint", "commits", "0").exists()
    assert spark.streams.active == []
    assert "batch 0: 2 rows read" in caplog.text


@pytest.mark.usefixtures("stand_in_broker")
def test_trial_run_uses_broker_from_session_conf(spark, tmp_path, settings):
    settings({"spark.roadtally.brokers": CONNECTION_ARGS[0]})
    with pytest.raises(ValueError, match="but not spark.roadtally.topics"):
        live_broker_jobs(spark, "unused")

    conf_keys = [
        "brokers",
        "topics",
        "username",
        "password",
        "writeTopic",
        "trialSeconds",
    ]
    settings(
        {
            f"spark.roadtally.{key}": value
            for key, value in zip(
                conf_keys, [*CONNECTION_ARGS, "counts", "1"], strict=True
            )
        }
    )
    assert plain.collect_sorted(live_broker_jobs(spark, "unused")) == [
        ("broker", "count", "count_records", 1),
        ("broker", "count", "messages_counted", 2),
        ("broker", "echo", "lines_written", 2),
    ]
    assert json.loads((tmp_path / "sent.json").read_text())["topic"] == "counts"


def test_trial_run_without_broker_processes_all_stored_messages(spark, data_dir):
    rows = plain.read_car_rows(data_dir)
    counts = plain.name_counts(data_dir)
    newline_count = sum((row.msg_value or b"").count(b"\n") for row in rows)
    assert plain.collect_sorted(live_broker_jobs(spark, data_dir)) == [
        ("stored_messages", "count", "count_records", len(counts)),
        ("stored_messages", "count", "messages_counted", counts.total()),
        ("stored_messages", "count", "messages_rejected", len(rows) - counts.total()),
        ("stored_messages", "echo", "lines_written", len(rows) + newline_count),
    ]
