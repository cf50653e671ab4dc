"""Tests for batch job output, failure recovery and idempotency."""

import random
from datetime import date
from unittest.mock import Mock

import pytest

from roadtally.operators.joins import look_up
from roadtally.plans.counts.recount import count_echoed
from roadtally.plans.counts.replays import count_until_failure, republish
from roadtally.plans.partitions.intake import (
    simulate_backlog,
    count_rate_limited_batches,
)
from roadtally.plans.readers.commits import hourly_lag
from roadtally.plans.readers.restarts import (
    current_positions,
    resume_and_count,
    seek_and_count,
)
from roadtally.plans.sends.reports import audit_deliveries, write_ack_report
from roadtally.plans.sends.resend import Resender
from roadtally.plans.upkeep.corrections import event_day_table, merge_arrivals
from roadtally.plans.upkeep.intervals import backfill, compact, period_counts_table
from roadtally.plans.upkeep.repairs import RepairableCounts
from roadtally.sinks.topics import FolderTopic, PublishError
from roadtally.sources.tables import CAR_MESSAGES, OFFSET_COMMITS, SEND_ACKS
from roadtally.sources.text import read_lines
from roadtally.storage import store
from tests import plain
from tests.made_up import (
    START_TIME,
    time_at,
    create_df,
    message,
    make_sightings,
    write_tables,
)

FIRST_DAY = date(2024, 3, 30)
SECOND_DAY = date(2024, 3, 31)


def fail(*_):
    raise OSError("interrupted")


def test_backfill_overwrites_only_requested_days(spark, folder):
    table = period_counts_table(spark, folder)
    backfill(
        create_df(
            spark, make_sightings("A") + make_sightings("B", time=time_at(days=1))
        ),
        table,
    )
    backfill(
        create_df(
            spark,
            make_sightings("X")
            + make_sightings("CC", time=time_at(days=2, microseconds=-1)),
        ),
        table,
        [SECOND_DAY],
    )
    counts = table.read().select("arrival_day", "name", "total")
    assert plain.collect_sorted(counts) == [(FIRST_DAY, "A", 1), (SECOND_DAY, "C", 2)]


def test_compaction_is_atomic_and_idempotent(spark, tmp_path):
    table = period_counts_table(spark, str(tmp_path))
    rows = [
        row
        for second in (0, 30, 86_400, 86_430)
        for row in make_sightings("A", time=time_at(second))
    ]
    backfill(create_df(spark, rows), table)
    uncompacted_rows = plain.collect_sorted(table.read())

    compact(table)
    next(tmp_path.glob("version=1_*/_SUCCESS")).unlink()
    assert plain.collect_sorted(table.read()) == uncompacted_rows

    assert compact(table) == [FIRST_DAY]
    assert compact(table) == []
    assert plain.collect_sorted(table.read()) == [
        (START_TIME, "A", 3600, 2, FIRST_DAY),
        *uncompacted_rows[2:],
    ]


def test_late_arrival_merge_is_idempotent_and_rewrites_only_affected_days(
    spark, folder
):
    first_day = (FIRST_DAY - date(1970, 1, 1)).days
    rows = [
        message(0, "2024-03-29 10:00:00,A"),
        *make_sightings("A", 1),
        *make_sightings("A", 2, time=time_at(days=1)),
    ]
    table = event_day_table(spark, folder)
    for day in (first_day, first_day + 1, first_day + 1):
        merge_arrivals(create_df(spark, rows), table, day)
    assert plain.collect_sorted(table.read()) == [
        (date(2024, 3, 29), "A", 1),
        (FIRST_DAY, "A", 2),
    ]
    assert (table.version, table.days_written_by(1)) == (1, [FIRST_DAY])


def test_late_rows_for_already_merged_day_are_counted_once(spark, folder, monkeypatch):
    first_day = (FIRST_DAY - date(1970, 1, 1)).days
    table = event_day_table(spark, folder)
    merge_arrivals(create_df(spark, make_sightings("AB")), table, first_day)
    # A has since expired, B is duplicated, and C has arrived with a timestamp in the already merged day.
    updated_df = create_df(spark, [*make_sightings("BC", 1), *make_sightings("B", 1)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "merge", fail)
        merge_arrivals(updated_df, table, first_day + 1)
    for _ in range(2):
        merge_arrivals(updated_df, table, first_day + 1)
        assert plain.collect_sorted(table.read().drop("event_day")) == [
            ("A", 1),
            ("B", 2),
            ("C", 1),
        ]


def test_load_can_be_retried(spark, folder, monkeypatch):
    counts = RepairableCounts(spark, folder)
    rows = [message(0, "t,A"), message(1, "t;A")] * 2
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(counts.quarantine, "replace", fail)
        counts.load(create_df(spark, rows))
    counts.load(create_df(spark, rows))
    counts.load(create_df(spark, [*rows, message(2, "t,A")]))
    counts.repair()
    assert plain.collect_sorted(counts.totals()) == [("A", 3, 2, 5)]


def test_repair_is_idempotent_after_interruption(spark, folder, monkeypatch):
    counts = RepairableCounts(spark, folder)
    counts.load(
        create_df(
            spark,
            [
                message(n, line)
                for n, line in enumerate(["t,A", "t;A", "t|B", "t;", None])
            ],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(counts.quarantine, "replace", fail)
        counts.repair()
    counts.repair()
    counts.repair()
    assert plain.collect_sorted(counts.totals()) == [("A", 1, 1, 2), ("B", 0, 1, 1)]
    assert plain.collect_sorted(counts.quarantine.read().select("msg_value")) == [
        (None,),
        (b"t;",),
    ]


def test_load_after_interrupted_repair_loses_no_data(spark, folder, monkeypatch):
    counts = RepairableCounts(spark, folder)
    counts.load(create_df(spark, [message(0, "t;A")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(counts.quarantine, "replace", fail)
        counts.repair()
    counts.load(create_df(spark, [message(1, "t,B")]))
    counts.repair()
    assert plain.collect_sorted(counts.totals()) == [("A", 0, 1, 1), ("B", 1, 0, 1)]


def test_republish_writes_records_to_topic(spark, folder):
    topic = FolderTopic(spark, folder, "counts")
    republish(create_df(spark, make_sightings("AA", time=time_at(29))), topic)
    assert [row.value for row in topic.read().collect()] == [
        '{"name":"A","total":2,"date_time":"2024-03-30 00:00:30"}'
    ]


def test_strict_replay_writes_only_batches_before_failure(spark, folder):
    rows = [
        *make_sightings("A"),
        *make_sightings("B", 1, time=time_at(30)),
        message(2, "", time=time_at(59)),
    ]
    rows += make_sightings("C", 3, time=time_at(60))
    assert plain.collect_sorted(
        count_until_failure(create_df(spark, rows), folder)
    ) == [("cars", time_at(30), 0, 2, 1, 1, 3)]
    assert plain.collect_sorted(spark.read.parquet(f"{folder}/counts")) == [
        ("cars", START_TIME, "A", 1)
    ]


def test_malformed_echo_lines_are_quarantined(spark, tmp_path, folder):
    (tmp_path / "echo.txt").write_bytes(
        b"kafka: t,A\r\nt,B\nkafka: null\nkafka: kafka: ,A\r\n"
    )
    assert plain.collect_sorted(
        count_echoed(read_lines(spark, str(tmp_path / "echo.txt")), folder)
    ) == [("A\r", 2)]
    assert plain.collect_sorted(spark.read.parquet(folder)) == [
        ("kafka: null", "no_comma"),
        ("t,B", "no_prefix"),
    ]


def test_rate_limited_batches_record_offset_ranges(spark, folder):
    rows = [
        *make_sightings("AA", 7),
        *make_sightings("A", 7),
        message(10**12, None),
        *make_sightings("AB", 10**12 + 1),
    ]
    counts = count_rate_limited_batches(
        create_df(spark, [*rows, *make_sightings("A", partition=1)]), folder, cap=3
    )
    assert plain.collect_sorted(counts) == [(1, "A", 3), (2, "A", 1), (2, "B", 1)]
    assert plain.collect_sorted(spark.read.parquet(folder)) == [
        (1, "cars", 0, 7, 10**12 + 1, 3),
        (1, "cars", 1, 0, 1, 1),
        (2, "cars", 0, 10**12 + 1, 10**12 + 3, 2),
    ]


def test_backlog_matches_sequential_simulation(spark):
    arrivals = random.Random(9).choices([0, 0, 0, 10, 30, 60, 150], k=60)
    times = [
        time_at(30 * batch)
        for batch, count in enumerate(arrivals)
        for _ in range(count)
    ]
    expected = []
    for rate_limit in (1, 2, 5):
        backlogs = [0]
        for count in arrivals + [0] * 400:
            backlogs.append(max(0, backlogs[-1] + count - 30 * rate_limit))
        peak = max(backlogs)
        peak_time = time_at(30 * (backlogs.index(peak) - 1)) if peak else None
        expected.append(
            ("cars", 0, rate_limit, peak, peak_time, sum(map(bool, backlogs)))
        )
    messages = create_df(
        spark, [message(offset, None, time=time) for offset, time in enumerate(times)]
    )
    assert plain.collect_sorted(simulate_backlog(messages, (1, 2, 5))) == expected


def test_resume_from_saved_offsets_reads_only_new_messages(spark, folder):
    committed_offsets = {"behind": 11, "too old": 9, "expired": None, "ahead": 14}
    commits = [
        (n, group, "cars", 0, offset, START_TIME)
        for n, (group, offset) in enumerate(committed_offsets.items())
    ]
    positions = current_positions(create_df(spark, commits, OFFSET_COMMITS))
    assert plain.collect_sorted(
        resume_and_count(
            create_df(spark, make_sightings("AB", 10)), positions, f"{folder}/1"
        )
    ) == [("behind", "B", 1)]
    saved_positions = spark.read.parquet(f"{folder}/1")
    assert (
        resume_and_count(
            create_df(spark, make_sightings("AB", 10)), saved_positions, f"{folder}/2"
        ).collect()
        == []
    )
    new_counts = resume_and_count(
        create_df(spark, make_sightings("ABC", 10)), saved_positions, f"{folder}/3"
    )
    assert plain.collect_sorted(new_counts) == [
        ("behind", "C", 1),
        ("expired", "C", 1),
        ("too old", "C", 1),
    ]


def test_lag_includes_message_with_far_past_timestamp(spark):
    commits = create_df(spark, [(1, "group", "cars", 0, 2, START_TIME)], OFFSET_COMMITS)
    lag = hourly_lag(
        commits, create_df(spark, [message(6, None, time=time_at(days=-100_000))])
    )
    assert plain.collect_sorted(lag.select("mark_ts", "offset_lag")) == [
        (START_TIME, 5),
        (time_at(hours=1), 5),
    ]


def test_seek_writes_starting_offsets(spark, folder):
    rows = [
        *make_sightings("A", time=time_at(-1)),
        message(1, None),
        *make_sightings("B", 2, time=time_at(-5)),
    ]
    rows += make_sightings("C", partition=1, time=time_at(-1))
    assert plain.collect_sorted(
        seek_and_count(create_df(spark, rows), START_TIME, folder)
    ) == [("cars", "B", 1, 1)]
    assert plain.collect_sorted(spark.read.parquet(folder)) == [("cars", 0, 1)]


@pytest.mark.parametrize("partitions", [32, 240])
def test_resume_with_many_partitions_is_exact_and_within_jit_limit(
    spark, tmp_path, folder, settings, partitions
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows, commits = [], []
    for partition in range(partitions):
        topic = f"cars.{partition % 6}"
        rows += (
            make_sightings("ABC", 10 * partition, topic=topic, partition=partition) * 2
        )
        commits += [
            (
                2 * partition + num_read,
                f"read {num_read}",
                topic,
                partition,
                10 * partition + num_read,
                START_TIME,
            )
            for num_read in (1, 2)
        ]
    messages = CAR_MESSAGES.read(
        spark, write_tables(tmp_path / "data", car_messages=rows)
    )
    counts = resume_and_count(
        messages, current_positions(create_df(spark, commits, OFFSET_COMMITS)), folder
    )
    unread = [("read 1", "B"), ("read 1", "C"), ("read 2", "C")]
    assert plain.collect_sorted(counts) == [
        (group, name, partitions) for group, name in unread
    ]
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert 0 < plain.max_codegen_method_size(counts) <= 8000


def test_restarts_and_strict_replay_push_down_range_filters(
    spark, tmp_path, folder, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    rows = [
        *make_sightings("AB", 10, time=time_at(-60)),
        *make_sightings("C", 12),
        message(13, None),
    ]
    messages = CAR_MESSAGES.read(
        spark, write_tables(tmp_path / "data", car_messages=rows)
    )
    positions = current_positions(
        create_df(spark, [(1, "group", "cars", 0, 11, START_TIME)], OFFSET_COMMITS)
    )
    assert "GreaterThanOrEqual(msg_offset,11)" in plain.pushed_filters(
        resume_and_count(messages, positions, f"{folder}/a")
    )
    assert "GreaterThanOrEqual(msg_offset,12)" in plain.pushed_filters(
        seek_and_count(messages, START_TIME, f"{folder}/b")
    )
    store_spy = Mock(wraps=store)
    monkeypatch.setattr("roadtally.plans.counts.replays.store", store_spy)
    count_until_failure(messages, folder)
    assert "LessThanOrEqual(msg_ts," in plain.pushed_filters(
        store_spy.call_args.args[0]
    )


def make_send_ack(send_id, body, offset=None):
    return (
        send_id,
        "out",
        body,
        START_TIME,
        time_at(milliseconds=7),
        0,
        offset,
        "full",
    )


def test_ack_report_separates_confirmations_and_errors(spark, folder):
    write_ack_report(
        create_df(
            spark, [make_send_ack(1, "50%", 12), make_send_ack(2, "b")], SEND_ACKS
        ),
        folder,
    )
    lines = {
        channel: spark.read.parquet(f"{folder}/channel={channel}").first().line
        for channel in ("out", "err")
    }
    assert lines == {
        "out": "message(50%) sent to partition(0), offset(12) in 7 ms",
        "err": "full",
    }


def test_audit_during_outage_avoids_shuffling_payloads_and_joining_null_offsets(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("roadtally.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    look_up_spy = Mock(wraps=look_up)
    monkeypatch.setattr("roadtally.plans.sends.reports.look_up", look_up_spy)
    acks = (
        [make_send_ack(n, "a", n) for n in range(4)]
        + [make_send_ack(4, "a")] * 2
        + [make_send_ack(n, "never") for n in range(5, 500)]
    )
    stored_messages = [
        message(offset, value, topic="out")
        for offset, value in [(0, "a"), (0, "a"), (1, "b"), (2, None), (9, "a")]
    ]
    audit = audit_deliveries(
        create_df(spark, acks, SEND_ACKS), create_df(spark, stored_messages)
    )
    assert [row[3:] for row in plain.collect_sorted(audit)] == [
        *(
            (status, 2)
            for status in ("delivered", "altered", "altered", "lost", "present")
        ),
        *[("absent", 0)] * 495,
    ]
    offset_join_args, payload_join_args = (
        call.args for call in look_up_spy.call_args_list
    )
    assert offset_join_args[0].count() == 4
    assert not {"message_body", "msg_value"} & {
        name
        for df in (*offset_join_args[::2], *payload_join_args[::2])
        for name in df.columns
    }


def test_resend_is_idempotent_after_failed_run(spark, folder, monkeypatch):
    topics = FolderTopic(spark, f"{folder}/topics")
    resender = Resender(spark, folder, topics)
    acks = [
        make_send_ack(1, "lost"),
        make_send_ack(2, "lost"),
        make_send_ack(3, "got there"),
        make_send_ack(4, "got there", 9),
        make_send_ack(5, ""),
    ]
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        patch.setattr(topics, "_write", fail)
        resender.run(create_df(spark, acks, SEND_ACKS))

    updated_acks = create_df(spark, [*acks, make_send_ack(6, "new")], SEND_ACKS)
    assert [row.message_body for row in resender.run(updated_acks).collect()] == ["new"]
    assert resender.run(updated_acks).collect() == []
    assert plain.collect_sorted(topics.read().drop("batch_id")) == [
        ("out", None, "lost"),
        ("out", None, "new"),
    ]
