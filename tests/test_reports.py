"""Test reports on small edge-case inputs against hand-computed results."""

import random
from datetime import date, timedelta

import pytest

from roadtally.catalog import QUERIES
from tests import plain
from tests.made_up import (
    START_TIME_TEXT,
    START_TIME,
    time_at,
    message,
    make_sightings,
    write_tables,
)

DAY_BEFORE = date(2024, 3, 29)
DAY = date(2024, 3, 30)
DAY_AFTER = date(2024, 3, 31)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: plain.collect_sorted(
        QUERIES[name](spark, write_tables(tmp_path / name, **tables))
    )


def make_commit(
    commit_id, next_offset, committed_at=START_TIME, group="g", partition=0
):
    return commit_id, group, "cars", partition, next_offset, committed_at


def launch(
    run_id,
    started_at,
    stopped_at,
    topics="cars",
    write_topic=None,
    kind="count",
    interval=30,
    group="g",
):
    return (
        run_id,
        kind,
        group,
        topics,
        write_topic,
        interval,
        started_at,
        stopped_at,
        None,
    )


def record(offset, name, total, date_time=START_TIME_TEXT, **kwargs):
    return message(
        offset,
        f'{{"name":"{name}","total":{total},"date_time":"{date_time}"}}',
        topic="out",
        **kwargs,
    )


def make_event_message(offset, event_time, arrival_time, **kwargs):
    return message(
        offset, f"{event_time:%Y-%m-%d %H:%M:%S},A", time=arrival_time, **kwargs
    )


def test_batch_ledger(report):
    rows = [
        message(5, "t,A"),
        message(5, "t,A"),
        message(9, None, time=time_at(30) - ONE_MICROSECOND),
        message(7, "t,", time=time_at(30)),
    ]
    assert report("batch_ledger", car_messages=rows) == [
        (START_TIME, "cars", 0, 5, 10, 3, 1, 1, 6),
        (time_at(30), "cars", 0, 7, 8, 1, 0, 1, 2),
    ]


def test_partition_balance(report):
    rows = [message(0, "xx", key="a")] * 2 + [
        message(1, None, key="B"),
        message(2, "x"),
        message(0, "é", partition=1),
    ]
    assert report("partition_balance", car_messages=rows) == [
        ("cars", 0, 3, 3, 1.5, "B", 1),
        ("cars", 1, 1, 2, 0.5, None, 0),
    ]


def test_offset_gaps(report):
    rows = [
        message(offset, None, time=time_at(-i))
        for i, offset in enumerate([62, 63, 64, 66, 2**33])
    ]
    assert report(
        "offset_gaps", car_messages=[*rows, *rows, message(65, None, partition=1)]
    ) == [
        ("cars", 0, 65, 65, 1, time_at(-2), time_at(-3)),
        ("cars", 0, 67, 2**33 - 1, 2**33 - 67, time_at(-3), time_at(-4)),
    ]


def test_commit_delay(report):
    commits = [
        make_commit(1, 1, START_TIME - ONE_MICROSECOND),
        make_commit(2, None, time_at(1)),
        make_commit(3, 2, time_at(3)),
        make_commit(4, 0, time_at(9)),
    ]
    result = report(
        "commit_delay",
        car_messages=make_sightings("ABC") * 2,
        offset_commits=[*commits, make_commit(5, None, group="h")],
    )
    assert result == [
        ("g", "cars", 3, 1, (3000 - 1) / 2, 3000),
        ("h", "cars", 3, 3, None, None),
    ]


def test_commit_rewinds(report):
    commits = [
        make_commit(n, offset, time_at(-n))
        for n, offset in enumerate([5, 5, None, 2, 900, 800])
    ]
    rows = [message(offset, None) for offset in (1, 2, 2, 4, 5)]
    assert report("commit_rewinds", car_messages=rows, offset_commits=commits) == [
        (3, "g", "cars", 0, time_at(-3), 2, 5, 2),
        (5, "g", "cars", 0, time_at(-5), 800, 900, 0),
    ]


def test_subscribed_run_counts(report):
    runs = [
        launch(1, START_TIME, time_at(9), " cars,cars,", "out"),
        launch(2, time_at(9), None, write_topic=" "),
    ]
    runs += [
        launch(3, START_TIME, None, "Cars", "out", "echo"),
        launch(4, START_TIME, None, interval=0),
        launch(5, START_TIME, None, None),
    ]
    rows = [
        *make_sightings("A") * 2,
        message(1, None),
        *make_sightings("B", 2, time=time_at(9)),
    ]
    assert report("subscribed_run_counts", car_messages=rows, job_runs=runs) == [
        (1, True, True, 3, 2, 1),
        (2, True, False, 1, 1, 1),
        (3, True, False, 0, 0, 0),
        (4, False, False, 0, 0, 0),
        (5, False, False, 0, 0, 0),
    ]


def test_downtime_losses(report):
    runs = [
        launch(1, time_at(1), time_at(3), "cars,cars"),
        launch(2, time_at(2), time_at(4), "cars,vans"),
        launch(3, START_TIME, None, interval=0),
    ]
    rows = [message(second, None, time=time_at(second)) for second in range(5)] * 2
    assert report("downtime_losses", car_messages=rows, job_runs=runs) == [
        ("g", "cars", 5, 2, 1),
        ("g", "vans", 0, 0, 0),
    ]


def test_uncommitted_at_stop(report):
    runs = [
        launch(run_id, START_TIME, time_at(9), group=group)
        for run_id, group in enumerate(["closing", "expired", "late"])
    ]
    commits = [
        make_commit(1, 3, time_at(9), "closing"),
        make_commit(2, 2, time_at(1), "expired"),
        make_commit(3, None, time_at(2), "expired"),
    ]
    rows = [*make_sightings("ABC"), message(3, None, time=time_at(9))]
    commits.append(make_commit(4, 3, time_at(9) + ONE_MICROSECOND, "late"))
    result = report(
        "uncommitted_at_stop", car_messages=rows, job_runs=runs, offset_commits=commits
    )
    assert result == [
        (0, "closing", None, 3, 0, 0),
        (1, "expired", None, 3, 1, 2),
        (2, "late", None, 3, 3, 0),
    ]


def test_publish_gaps(report):
    rows = [
        message(second, None, topic="out", time=time_at(second))
        for second in (0, 59, 90, 180)
    ]
    runs = [
        launch(1, time_at(60), time_at(90), write_topic="out"),
        launch(2, START_TIME, None, write_topic="out", kind="echo"),
    ]
    runs += [
        launch(3, time_at(120), time_at(150), write_topic="out"),
        launch(4, time_at(150), None, write_topic="out"),
    ]
    assert report("publish_gaps", count_messages=rows, job_runs=runs) == [
        ("out", time_at(60), time_at(90), 1, True),
        ("out", time_at(120), time_at(180), 2, False),
    ]


def test_publisher_clock_offsets(report):
    clock_times = ["00:07:29", "00:07:30", "05:44:00", "05:46:00"]
    rows = [
        record(offset, "A", 1, f"2024-03-30 {clock_time}")
        for offset, clock_time in enumerate(clock_times)
    ]
    assert report("publisher_clock_offsets", count_messages=rows) == [
        ("out", DAY, minutes, record_count, START_TIME, START_TIME, record_count / 4)
        for minutes, record_count in [(0, 1), (15, 1), (345, 2)]
    ]


def test_published_rollup(report):
    max_int32 = 2**31 - 1
    rows = [
        record(0, "A", max_int32),
        record(1, "A", max_int32),
        record(2, "\\u0041", 2, "2024-03-30 01:00:00"),
        record(3, "A", 0),
    ]
    assert report("published_rollup", count_messages=rows) == [
        ("all", None, None, max_int32 + 2, 2, max_int32),
        ("day", START_TIME, "A", max_int32 + 2, 2, max_int32),
        ("hour", START_TIME, "A", max_int32, 1, max_int32),
        ("hour", time_at(hours=1), "A", 2, 1, 2),
        ("name", None, "A", max_int32 + 2, 2, max_int32),
    ]


def test_history_and_reconciliation(report):
    published = [
        record(0, "A", 7, "2024-03-29 23:59:59"),
        record(1, "A", 1),
        record(2, "A", 1, key="1"),
        record(3, "C", 4),
    ]
    tables = {
        "count_messages": published,
        "car_messages": make_sightings("AAB", time=time_at(hours=20)) * 2,
    }
    assert report("history_serving_view", **tables) == [
        (DAY_BEFORE, "A", 7, "published"),
        (DAY, "A", 2, "recount"),
        (DAY, "B", 1, "recount"),
    ]
    assert report("count_reconciliation", **tables) == [
        (DAY, "A", 2, 2, 0),
        (DAY, "B", 1, 0, -1),
        (DAY, "C", 0, 4, 4),
    ]


def test_send_outages(report):
    ack_fields = {
        "F": (time_at(99), 0, None),
        "C": (time_at(99), 0, 1),
        "P": (None, None, None),
    }
    acks = [
        (n, "out", "x", time_at(n // 2), *ack_fields[status], None)
        for n, status in enumerate("FFCFPFFCFFF")
    ]
    assert report("send_outages", send_acks=acks * 2) == [
        ("out", 3, time_at(1), time_at(3), 3, time_at(3)),
        ("out", 8, time_at(4), time_at(5), 3, None),
    ]


def test_suppress_resent_lines(report):
    rows = [
        message(offset, "t,A", time=time)
        for offset, time in enumerate(
            [START_TIME, time_at(60), time_at(120), time_at(180) + ONE_MICROSECOND]
        )
    ]
    rows += [rows[0], message(9, "t,A", key=""), message(0, "t,A", topic="vans")]
    assert report("suppress_resent_lines", car_messages=rows) == [("A", 4, 2)]


def test_watched_name_series(report):
    rows = [
        *make_sightings(["Quorvane", "quorvane"], time=time_at(29)) * 2,
        *make_sightings(["Quorvane"], 2, time=time_at(60)),
    ]
    result = report(
        "watched_name_series", car_messages=[*rows, message(3, None, time=time_at(90))]
    )
    assert result == [
        (START_TIME, 2, 2),
        (time_at(30), 0, 2),
        (time_at(60), 1, 3),
        (time_at(90), 0, 3),
    ]


def test_daily_leaderboard(report):
    rows = [
        *make_sightings("ABCDEFGHIJa"),
        *make_sightings("aaaZ", 20, time=time_at(days=1)),
        *make_sightings("a", 30, time=time_at(days=3)),
    ]
    assert report("daily_leaderboard", car_messages=rows) == [
        *(
            (DAY, rank, name, 1, 1 / 11, None, None)
            for rank, name in enumerate("ABCDEFGHIJ", 1)
        ),
        (DAY_AFTER, 1, "a", 3, 0.75, 11, 1),
        (DAY_AFTER, 2, "Z", 1, 0.25, None, None),
        (date(2024, 4, 2), 1, "a", 1, 1.0, None, None),
    ]


def test_late_data_loss(report):
    rows = [
        make_event_message(0, time_at(days=9), START_TIME),
        make_event_message(1, time_at(days=-9), time_at(29)),
    ]
    rows += [
        make_event_message(2 + n, time_at(second), time_at(30))
        for n, second in enumerate([-30, -31, -601])
    ]
    assert report("late_data_loss", car_messages=rows) == [
        ("cars", allowed_lateness, 5, late_count)
        for allowed_lateness, late_count in [(30, 2), (600, 1), (3600, 0), (86_400, 0)]
    ]


def test_sender_quality(report):
    rows = [
        make_event_message(n, START_TIME, time, key="post")
        for n, time in enumerate(
            [time_at(-9), START_TIME - ONE_MICROSECOND, time_at(1), time_at(2)]
        )
    ]
    # The invalid UTF-8 byte is synthetic test data.
    rows += [rows[-1], message(7, b"noon,\xff"), message(8, None)]
    assert report("sender_quality", car_messages=rows) == [
        ("cars", None, 2, 1, 1, 1, None),
        ("cars", "post", 4, 0, 0, 0, -1),
    ]


def test_arrival_disorder(report):
    rows = [
        message(offset, None, time=time_at(second))
        for offset, second in [(0, 5), (1, 5), (2, 1), (2**20, 3), (2, 1)]
    ]
    assert report(
        "arrival_disorder", car_messages=[*rows, message(9, None, partition=1)]
    ) == [
        ("cars", 0, 4, 2, 4000),
        ("cars", 1, 1, 0, 0),
    ]


def test_key_partition_spread(report):
    rows = [
        message(n, None, key="post", partition=partition)
        for n, partition in enumerate([0, 1, 1, 2, 2])
    ]
    assert report(
        "key_partition_spread", car_messages=[*rows, rows[-1], message(9, None)]
    ) == [("cars", "post", 3, 1, 5, 3)]


def test_batch_interval_sizing(report):
    rows = [
        *make_sightings("AB"),
        *make_sightings("A", 2, time=time_at(10)),
        *make_sightings("A", 3, time=time_at(59)),
    ]
    rows.append(message(4, None, time=time_at(60)))
    assert report("batch_interval_sizing", car_messages=rows) == [
        (10, 4, 2, 4, 2),
        (30, 3, 3, 3, 2),
        (60, 2, 4, 2, 2),
        (300, 1, 5, 2, 2),
    ]


def test_retention_sizing_matches_peak_sliding_window_sum(report):
    rng = random.Random(3)
    sizes_by_topic = {
        "between hours": [
            (time_at(minutes=59), 1000),
            (time_at(hours=6, minutes=1), 1000),
        ],
        "just expired": [(time_at(7), 10), (time_at(7, hours=6), 10)],
        "random": [
            (time_at(minutes=20 * rng.randrange(400)), rng.randrange(50))
            for _ in range(300)
        ],
    }
    rows = [
        message(n, "x" * size, time=time, topic=topic)
        for topic in sizes_by_topic
        for n, (time, size) in enumerate(sizes_by_topic[topic])
    ]

    def compute_peak(messages, hours):
        retention = timedelta(hours=hours)
        retained_bytes = {
            now: sum(size for time, size in messages if now - retention < time <= now)
            for now, _ in messages
        }
        return max(retained_bytes.values()), min(
            retained_bytes, key=lambda now: (-retained_bytes[now], now)
        )

    result = report("retention_sizing", car_messages=rows * 2)
    assert result == [
        (topic, hours, *compute_peak(sizes_by_topic[topic], hours))
        for topic in sizes_by_topic
        for hours in (6, 24, 72)
    ]
    assert (result[0][2], result[3][2]) == (2000, 10)


def test_nearest_make(report):
    makes = [(3, "Abcd", None), (2, " ABCE", None), (1, None, None)]
    rows = make_sightings(["abcd\t", "abcx", "abcx", "ab", "a", "🚗bcd"])
    assert report("nearest_make", car_messages=rows, car_makes=makes) == [
        ("a", 1, None, None, None),
        ("ab", 1, 2, " ABCE", 2),
        ("abcx", 2, 2, " ABCE", 1),
        ("🚗bcd", 1, 3, "Abcd", 1),
    ]
