"""Tests that sketch and sample estimates are within their error bounds of the exact results."""

import math
import random
from collections import Counter

import pytest

from roadtally.plans.counts.sketches import approx_distinct_counts
from roadtally.plans.lines.delays import arrival_delay_quantiles
from roadtally.sources.tables import SEND_ACKS
from roadtally.streaming.echo import echo_sample
from roadtally.streaming.popularity import approx_frequent_names
from roadtally.streaming.sending import ack_latency_quantiles
from tests import plain
from tests.made_up import START_TIME_TEXT, START_TIME, time_at, message, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one topic and day with more names, senders and sends than any sketch can represent exactly."""
    rng = random.Random(6)
    names = (
        [f"rare {n}" for n in range(38_641)]
        + ["hot"] * 20_820
        + ["just in"] * 300
        + ["just out"] * 239
    )
    rng.shuffle(names)
    messages = [
        message(
            n,
            f"{START_TIME_TEXT},{name}",
            key=f"s{n // 3}",
            time=time_at(rng.expovariate(0.01)),
        )
        for n, name in enumerate(names)
    ]
    acks = [
        (n, "out", "x", START_TIME, time_at(rng.expovariate(0.1)), 0, n, None)
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        files=3,
        car_messages=messages,
        send_acks=acks,
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile):
    """Assert that the estimate is within a rank error of 0.5% (plus one rank) of the exact quantile."""
    n = len(values)
    in_tolerance = [
        value
        for rank, value in enumerate(sorted(values), 1)
        if abs(rank - quantile * n) <= 0.005 * n + 1
    ]
    assert in_tolerance[0] <= estimate <= in_tolerance[-1]


def test_approx_distinct_counts(spark, data_dir):
    rows = plain.read_car_rows(data_dir)
    groups = {
        **plain.group_by(rows, lambda row: ("topic_day", row.topic, row.day)),
        **plain.group_by(rows, lambda row: ("topic", row.topic, None)),
        ("all", None, None): rows,
    }
    estimates = plain.records(approx_distinct_counts(spark, data_dir))
    assert Counter((e.grain, e.topic, e.arrival_day) for e in estimates) == Counter(
        groups.keys()
    )
    for estimate in estimates:
        group = groups[estimate.grain, estimate.topic, estimate.arrival_day]
        assert estimate.row_count == len(group)
        for field, estimated in (
            ("name", estimate.distinct_names),
            ("sender", estimate.distinct_senders),
        ):
            exact = len({getattr(row, field) for row in group} - {None})
            assert estimated == (
                pytest.approx(exact, rel=0.05) if exact > 100 else exact
            )


def test_approx_frequent_names(spark, data_dir):
    counts = plain.name_counts(data_dir)
    n = counts.total()
    estimates = plain.records(approx_frequent_names(spark, data_dir))
    assert {row.name for row in estimates} >= {
        name for name, count in counts.items() if count >= 0.005 * n
    }
    for row in estimates:
        assert counts[row.name] >= 0.004 * n
        assert abs(row.estimate - counts[row.name]) <= 0.001 * n
        assert row.named_rows == n


def test_arrival_delay_quantiles(spark, data_dir):
    timed_rows = (
        row
        for row in plain.read_car_rows(data_dir)
        if row.name is not None and row.event_time
    )
    groups = plain.group_by(timed_rows, lambda row: (row.topic, row.day))
    estimates = plain.records(arrival_delay_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate.topic, estimate.arrival_day]
        delays = [plain.elapsed_ms(row.event_time, row.msg_ts) for row in group]
        assert estimate.timed_rows == len(delays)
        assert estimate.p50_ms <= estimate.p95_ms <= estimate.p99_ms
        for value, quantile in (
            (estimate.p50_ms, 0.5),
            (estimate.p95_ms, 0.95),
            (estimate.p99_ms, 0.99),
        ):
            assert_near_quantile(value, delays, quantile)


def test_ack_latency_quantiles(spark, data_dir):
    sends = {row.send_id: row for row in plain.read_rows(data_dir, SEND_ACKS)}.values()
    groups = plain.group_by(sends, lambda send: (send.topic, send.started_at.date()))
    daily_stats = plain.records(ack_latency_quantiles(spark, data_dir))
    assert len(daily_stats) == len(groups)
    for stats in daily_stats:
        group = groups[stats.topic, stats.send_day]
        completed = [send for send in group if send.completed_at]
        confirmed = [
            send
            for send in completed
            if None not in (send.partition_id, send.msg_offset)
        ]
        latencies = [
            plain.elapsed_ms(send.started_at, send.completed_at) for send in confirmed
        ]
        assert (stats.confirmed, stats.failed) == (
            len(confirmed),
            len(completed) - len(confirmed),
        )
        assert (stats.pending, stats.max_ms) == (
            len(group) - len(completed),
            max(latencies, default=None),
        )
        if latencies:
            assert stats.p50_ms <= stats.p99_ms <= stats.max_ms
            assert_near_quantile(stats.p50_ms, latencies, 0.5)
            assert_near_quantile(stats.p99_ms, latencies, 0.99)


def test_echo_sample_is_one_percent_per_topic_and_day(spark, data_dir):
    messages = {
        (row.topic, row.partition_id, row.msg_offset): row
        for row in plain.read_car_rows(data_dir)
    }
    sample = plain.collect_sorted(echo_sample(spark, data_dir))
    lines = {row[:3]: row[3] for row in sample}
    assert len(lines) == len(sample)
    for position, line in lines.items():
        value = messages[position].msg_value
        assert line == "kafka: " + (
            "null" if value is None else plain.decode_text(value)
        )
    for key_func in (
        lambda _: "all",
        lambda position: position[0],
        lambda position: messages[position].day,
    ):
        for group in plain.group_by(messages, key_func).values():
            expected = 0.01 * len(group)
            assert abs(len(lines.keys() & group) - expected) <= 3 + 5 * math.sqrt(
                expected
            )


def test_echo_sample_depends_only_on_message_position(spark, tmp_path):
    ascending_dir = write_tables(
        tmp_path / "a", car_messages=[message(n, "a") for n in range(2000)]
    )
    descending_dir = write_tables(
        tmp_path / "b",
        2,
        car_messages=[message(n, "b", time=time_at(n)) for n in range(1999, -1, -1)],
    )
    first, second = (
        plain.collect_sorted(echo_sample(spark, path).select("msg_offset"))
        for path in (ascending_dir, descending_dir)
    )
    assert first and first == second
