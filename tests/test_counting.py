"""Tests for the counting, echo and forwarding jobs."""

import json
import time
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from roadtally.sinks.topics import FolderTopic
from roadtally.streaming.counting import NameCounter, count_and_publish_job
from roadtally.streaming.echo import Echo
from roadtally.streaming.sending import Forwarder, send_keyed
from tests import plain
from tests.made_up import BatchFeed, message, make_sightings


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), "counts")


def test_counts_reset_per_batch_and_share_batch_timestamp(
    spark, tmp_path, folder, topic
):
    feed = BatchFeed(
        spark,
        tmp_path,
        [*make_sightings("AAB"), message(3, "no name")],
        make_sightings("A", 4),
    )
    clock = iter([datetime(2024, 4, 1, 8, 0, 0), datetime(2024, 4, 1, 8, 0, 30)])
    previews = []
    counter = NameCounter(
        feed.stream, folder, topic, clock=clock.__next__, show=previews.append
    )
    counter.job.drain()

    assert plain.collect_sorted(topic.read().select("batch_id", "topic", "value")) == [
        (0, "counts", '{"name":"A","total":2,"date_time":"2024-04-01 08:00:00"}'),
        (0, "counts", '{"name":"B","total":1,"date_time":"2024-04-01 08:00:00"}'),
        (1, "counts", '{"name":"A","total":1,"date_time":"2024-04-01 08:00:30"}'),
    ]
    assert all(row.key.isdigit() for row in topic.read().collect())
    assert [preview.splitlines()[1:] for preview in previews] == [
        ["(A,2)", "(B,1)"],
        ["(A,1)"],
    ]
    rejected_df = counter.rejects.read().select("msg_offset", "msg_value", "reason")
    assert plain.collect_sorted(rejected_df) == [(3, b"no name", "no_comma")]


def test_retried_batch_publishes_same_records(spark, tmp_path, folder, topic):
    feed = BatchFeed(spark, tmp_path, make_sightings("A"))
    failing_topic = Mock(**{"publish.side_effect": OSError("broker down")})
    with pytest.raises(StreamingQueryException, match="broker down"):
        NameCounter(
            feed.stream, folder, failing_topic, clock=lambda: datetime(2024, 4, 1, 8)
        ).job.drain()
    NameCounter(
        feed.stream, folder, topic, clock=lambda: datetime(2024, 4, 1, 9)
    ).job.drain()
    assert [row.value for row in topic.read().collect()] == [
        '{"name":"A","total":1,"date_time":"2024-04-01 08:00:00"}'
    ]


def test_duplicate_malformed_messages_are_quarantined_as_one_row(
    spark, tmp_path, folder
):
    # The invalid bytes are synthetic test data.
    malformed = message(7, b"\xff", key=b"\xfe")
    counter = NameCounter(
        BatchFeed(spark, tmp_path, [malformed] * 500).stream, folder, by=["topic"]
    )
    counter.job.drain()
    assert plain.collect_sorted(counter.rejects.read()) == [
        (*malformed, "no_comma", 500, 0)
    ]
    assert counter.counts.read().collect() == []


def test_preview_is_truncated_to_ten_counts(spark, tmp_path, folder):
    previews = []
    feed = BatchFeed(
        spark,
        tmp_path,
        make_sightings("KKJIHGFEDCBA"),
        make_sightings("ABCDEFGHIJ", 20),
    )
    NameCounter(feed.stream, folder, show=previews.append).job.drain()
    assert previews[0].splitlines()[1:] == [
        "(K,2)",
        *(f"({name},1)" for name in "ABCDEFGHI"),
        "...",
    ]
    assert previews[1].splitlines()[1:] == [f"({name},1)" for name in "ABCDEFGHIJ"]


def test_restart_without_new_input_writes_nothing(spark, tmp_path, folder):
    counter = NameCounter(
        BatchFeed(spark, tmp_path, make_sightings("A")).stream, folder
    )
    counter.job.drain()
    files_before = set(Path(folder).rglob("*.parquet"))
    counter.job.drain()
    assert set(Path(folder).rglob("*.parquet")) == files_before


def test_strict_mode_fails_on_first_malformed_line(spark, tmp_path, folder, topic):
    feed = BatchFeed(
        spark,
        tmp_path,
        make_sightings("A"),
        [*make_sightings("B", 1), message(2, None)],
        make_sightings("C", 3),
    )
    with pytest.raises(
        StreamingQueryException,
        match="malformed line in topic cars, partition 0, offset 2",
    ):
        NameCounter(feed.stream, folder, topic, strict=True).job.drain()
    assert [json.loads(row.value)["name"] for row in topic.read().collect()] == ["A"]


def test_published_totals_match_row_counts(spark, data_dir):
    published = plain.records(count_and_publish_job(spark, data_dir))
    assert {row.name: row.total for row in published} == plain.name_counts(data_dir)
    assert all(1 <= row.messages <= row.total for row in published)
    assert max(row.messages for row in published) >= 3


def test_echo_preserves_all_characters_across_restart(spark, tmp_path, folder):
    feed = BatchFeed(
        spark,
        tmp_path,
        [message(0, "a\r\n\nb"), message(1, None)],
        [message(2, ""), message(2, "")],
    )
    echo = Echo(feed.stream, folder)
    echo.job.run_one_batch()
    assert echo.lines().count() == 4
    Echo(feed.stream, folder).job.drain()
    lines = sorted(line for (line,) in echo.lines().collect())
    assert lines == ["", "b", *["kafka: "] * 2, "kafka: a\r", "kafka: null"]


def test_keyed_sends_use_current_timestamp_as_key(spark, data_dir):
    start_ms = time.time_ns() // 10**6
    sent = plain.records(send_keyed(spark, data_dir))
    expected_texts = (
        plain.decode_text(row.msg_value)
        for row in plain.read_car_rows(data_dir)
        if row.msg_value
    )
    assert Counter(row.value_text for row in sent) == Counter(expected_texts)
    assert all(start_ms <= int(row.key_text) <= time.time_ns() // 10**6 for row in sent)


def test_unkeyed_sends_match_metrics(spark, tmp_path, folder, topic):
    # The invalid byte is synthetic test data.
    feed = BatchFeed(
        spark,
        tmp_path,
        [message(0, b"\xff"), message(1, " "), message(2, "")],
        [message(3, None)],
    )
    forwarder = Forwarder(feed.stream, folder, topic, keyed=False)
    forwarder.job.drain()
    assert plain.collect_sorted(topic.read().select("key", "value")) == [
        (None, " "),
        (None, "�"),
    ]
    metrics_df = forwarder.metrics.read().select(
        "batch_id", "sent", "dropped", "bytes_sent"
    )
    assert plain.collect_sorted(metrics_df) == [(0, 2, 1, 4), (1, 0, 1, 0)]


def test_failed_write_raises_and_is_not_counted_as_sent(spark, tmp_path, folder, topic):
    (tmp_path / "topic").write_text("a file is in the way")
    forwarder = Forwarder(
        BatchFeed(spark, tmp_path, make_sightings("A")).stream,
        folder,
        topic,
        keyed=True,
    )
    with pytest.raises(StreamingQueryException, match="batch 0 did not reach counts"):
        forwarder.job.drain()
    assert forwarder.metrics.batch_ids == []
