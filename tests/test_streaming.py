"""Test late data, duplicates and crash recovery in streaming jobs that maintain tables."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import concat, expr, lit, timestamp_seconds

from roadtally.operators.messages import filter_named
from roadtally.sinks import merged, tables
from roadtally.sources.tables import CAR_MAKES, SEND_ACKS
from roadtally.streaming.archive import Archiver
from roadtally.streaming.deliveries import DeliveryLog
from roadtally.streaming.echo import Echo, SampledEcho
from roadtally.streaming.popularity import DecayedScores, FrequentNames, KnownMakeCounts
from roadtally.streaming.senders import SenderActivity
from roadtally.streaming.sending import SendHealth
from roadtally.streaming.silences import InactivityMonitor
from roadtally.streaming.upserts import (
    ExactlyOnceTotals,
    LatestCounts,
    LatestValues,
    RunningTotals,
)
from roadtally.streaming.validation import LineValidator, RecordReader
from roadtally.streaming.windows import (
    EventTimeCounts,
    SlidingCounts,
    SurgeMonitor,
    WatermarkedCounts,
    to_window_increments,
)
from tests import plain
from tests.made_up import (
    START_TIME_TEXT,
    START_TIME,
    BatchFeed,
    time_at,
    create_df,
    message,
    make_sightings,
)


@pytest.fixture
def run_with_crash(spark, tmp_path, folder):
    """Run two batches, simulate a crash between the second write and its checkpoint commit, then restart the job."""

    def run(build, first_batch, second_batch, **feed_options):
        feed = BatchFeed(spark, tmp_path, first_batch, second_batch, **feed_options)
        build(feed.stream, folder).job.drain()
        for filename in ("1", ".1.crc"):
            Path(folder, "checkpoint", "commits", filename).unlink()
        restarted = build(feed.stream, folder)
        restarted.job.drain()
        assert Path(folder, "checkpoint", "commits", "1").exists()
        return restarted

    return run


@pytest.fixture(params=["merged at once", "left waiting"])
def either_table_size(request, monkeypatch):
    if request.param == "left waiting":
        monkeypatch.setattr(merged, "CHEAP_REWRITE_BYTES", 0)


with_small_and_large_table = pytest.mark.usefixtures("either_table_size")


def record(offset, total, date_time=START_TIME_TEXT, **kwargs):
    return message(
        offset, f'{{"name":"A","total":{total},"date_time":"{date_time}"}}', **kwargs
    )


@with_small_and_large_table
def test_running_totals(run_with_crash):
    totals = run_with_crash(
        RunningTotals,
        make_sightings("AA", time=time_at(9)),
        make_sightings("AB", 2, time=time_at(1)),
    )
    assert plain.collect_sorted(totals.table.read()) == [
        ("A", 3, time_at(1), time_at(9)),
        ("B", 1, time_at(1), time_at(1)),
    ]


@with_small_and_large_table
def test_late_row_does_not_overwrite_tombstone(run_with_crash):
    first_batch = [
        message(5, None, key="gone"),
        message(6, "old", key=""),
        message(7, None, key="back"),
    ]
    second_batch = [
        message(1, "late", key="gone"),
        message(8, "", key=""),
        message(9, "new", key="back"),
        message(10, "x"),
    ]
    latest_df = run_with_crash(LatestValues, first_batch, second_batch).current()
    assert plain.collect_sorted(latest_df.select("key_text", "value_text")) == [
        ("", ""),
        ("back", "new"),
    ]


def test_older_record_does_not_overwrite_newer_record(run_with_crash):
    second_batch = [
        record(2, 7, "2024-03-29 00:00:00", time=time_at(50)),
        record(3, 8, time=time_at(1)),
        message(4, None),
    ]
    counts = run_with_crash(LatestCounts, [record(1, 5, time=time_at(2))], second_batch)
    assert plain.collect_sorted(counts.current()) == [("cars", "A", 5, START_TIME_TEXT)]


@with_small_and_large_table
def test_deduplicates_within_and_across_batches(run_with_crash):
    first_batch = [
        *make_sightings("AB"),
        *make_sightings("A"),
        *make_sightings("C", 9, time=time_at(days=-40)),
    ]
    second_batch = [
        *make_sightings("ABA"),
        *make_sightings("A", partition=1),
        first_batch[-1],
    ]
    totals = run_with_crash(ExactlyOnceTotals, first_batch, second_batch)
    assert plain.collect_sorted(totals.table.read()) == [
        ("A", 3, 2),
        ("B", 1, 1),
        ("C", 1, 1),
    ]


def test_archive_deduplicates_messages_and_preserves_raw_bytes(run_with_crash):
    # The invalid UTF-8 bytes are synthetic test data.
    first_batch = [
        message(0, b"\xff,", key=b"\xfe"),
        message(1, None, time=time_at(days=-3)),
        message(0, b"", topic=""),
    ]
    second_batch = [
        *first_batch,
        *make_sightings("A", 2, time=time_at(microseconds=1)) * 2,
    ]
    archive_df = run_with_crash(Archiver, first_batch, second_batch).read()
    columns = [
        "topic",
        "partition_id",
        "msg_offset",
        "msg_ts",
        "ts_type",
        "msg_key",
        "msg_value",
    ]
    assert plain.collect_sorted(archive_df.select(*columns)) == sorted(
        set(second_batch)
    )
    assert any(
        "/topic=cars/arrival_day=2024-03-27/" in file
        for file in archive_df.inputFiles()
    )


def test_retry_completes_partially_archived_batch(spark, tmp_path, folder):
    archiver = Archiver(BatchFeed(spark, tmp_path).stream, folder)
    batch_df = create_df(
        spark, [*make_sightings("A"), *make_sightings("B", 1, time=time_at(days=1))]
    )
    archiver.process(batch_df, 0)
    next(Path(folder).glob("messages/*/arrival_day=2024-03-31/*.parquet")).unlink()
    archiver.process(batch_df, 0)
    assert plain.collect_sorted(archiver.read().select("msg_offset")) == [(0,), (1,)]


def test_archive_ignores_temporary_files_from_failed_write(spark, tmp_path, folder):
    uncommitted_path = f"{folder}/messages/_temporary/0/task_1_0001_m_000000/topic=cars/arrival_day=2024-03-30"
    create_df(spark, make_sightings("A")).drop("topic").write.parquet(uncommitted_path)
    archiver = Archiver(BatchFeed(spark, tmp_path, make_sightings("A")).stream, folder)
    archiver.job.drain()
    assert archiver.read().count() == 1


def test_each_line_is_accepted_or_quarantined(run_with_crash):
    validator = run_with_crash(
        LineValidator,
        make_sightings("A"),
        [message(1, "t,"), message(1, "t,"), message(2, "never,B")],
    )
    assert plain.collect_sorted(validator.accepted.read().select("name")) == [
        ("A",),
        ("B",),
    ]
    assert (
        plain.collect_sorted(validator.quarantine.read().select("msg_value", "reason"))
        == [(b"t,", "no_name")] * 2
    )


def test_quarantined_records_preserve_raw_bytes(run_with_crash):
    reader = run_with_crash(
        RecordReader, [record(0, 1)], [record(1, 2), message(2, "{")]
    )
    assert plain.collect_sorted(reader.records.read().select("total")) == [(1,), (2,)]
    assert plain.collect_sorted(
        reader.quarantine.read().select("msg_value", "status")
    ) == [(b"{", "not_object")]


@with_small_and_large_table
def test_very_late_row_updates_its_event_time_window(run_with_crash):
    first_batch = [
        message(0, f"{START_TIME_TEXT},A"),
        message(1, "2025-03-30 00:00:00,A"),
    ]
    second_batch = [
        message(2, "2024-03-30 00:00:29,A", time=time_at(days=900)),
        message(3, "noon,A"),
        message(4, "nameless"),
    ]
    counts = run_with_crash(EventTimeCounts, first_batch, second_batch)
    assert plain.collect_sorted(counts.table.read().drop("day")) == [
        (START_TIME, "A", 2),
        (time_at(days=365), "A", 1),
    ]
    assert plain.collect_sorted(counts.untimed.read().select("msg_offset")) == [(3,)]


def test_sliding_windows(run_with_crash):
    counts = run_with_crash(
        SlidingCounts,
        make_sightings("A", time=time_at(30)),
        make_sightings("AA", 1, time=time_at(29)),
    )
    expected = [
        (time_at(-30), time_at(30), "A", 2),
        (START_TIME, time_at(60), "A", 3),
        (time_at(30), time_at(90), "A", 1),
    ]
    assert plain.collect_sorted(counts.windows(60)) == expected
    with pytest.raises(ValueError, match="whole number"):
        counts.windows(45)


@with_small_and_large_table
def test_batch_retry_keeps_streaming_state_consistent(run_with_crash):
    def build(stream, folder):
        return WatermarkedCounts(stream, folder, window_sec=30, lateness_sec=60)

    counts = run_with_crash(build, make_sightings("A"), make_sightings("AB", 1))
    assert plain.collect_sorted(counts.table.read().select("name", "total")) == [
        ("A", 2),
        ("B", 1),
    ]


def test_closed_windows_are_evicted_from_state_but_still_count_late_rows(
    spark, tmp_path, folder
):
    feed = BatchFeed(spark, tmp_path)
    counts = WatermarkedCounts(feed.stream, folder, window_sec=30, lateness_sec=60)
    state_sizes = []
    late_rows = [*make_sightings("AD", 4), *make_sightings("A", 6, time=time_at(570))]
    for batch in (
        make_sightings("ABC"),
        make_sightings("A", 3, time=time_at(600)),
        late_rows,
    ):
        feed.add(batch)
        counts.job.drain()
        state_sizes.append(
            spark.read.format("statestore").load(f"{folder}/checkpoint").count()
        )
    assert state_sizes == [3, 1, 2]
    assert plain.collect_sorted(
        counts.table.read().filter("name IN ('A', 'D')").drop("day")
    ) == [
        (START_TIME, "A", 2, 1, 1),
        (START_TIME, "D", 1, 0, 1),
        (time_at(570), "A", 1, 1, 0),
        (time_at(600), "A", 1, 1, 0),
    ]


@with_small_and_large_table
def test_late_rows_from_previous_day_retract_surge_alert(spark, tmp_path, folder):
    feed = BatchFeed(spark, tmp_path, make_sightings("A" * 20 + "B" * 19))
    monitor = SurgeMonitor(feed.stream, folder)
    monitor.job.drain()
    assert plain.collect_sorted(monitor.alerts()) == [(START_TIME, "A", 20, 0)]
    feed.add(
        [
            row
            for n in range(48)
            for row in make_sightings("A", 100 + n, time=time_at(-3600 + 60 * n))
        ]
    )
    monitor.job.drain()
    assert monitor.alerts().collect() == []


def test_detects_surge_across_batches(run_with_crash):
    monitor = run_with_crash(
        SurgeMonitor,
        make_sightings("A" * 19) + make_sightings("A", time=time_at(-1)),
        make_sightings("A", 30),
    )
    assert plain.collect_sorted(monitor.alerts()) == [(START_TIME, "A", 20, 1)]


def make_sender_messages(sender, *seconds):
    return [
        message(second, None, key=sender, time=time_at(second)) for second in seconds
    ]


@with_small_and_large_table
def test_late_row_merges_two_sessions(run_with_crash):
    activity = run_with_crash(
        SenderActivity,
        make_sender_messages("post", -300, 300, 601),
        [*make_sender_messages("post", 0), *make_sender_messages(None, 902)],
    )
    assert plain.collect_sorted(activity.sessions()) == [
        ("post", time_at(-300), time_at(300), 3, 0),
        ("post", time_at(601), time_at(601), 1, 0),
    ]


def test_late_row_retracts_inactivity_alert(run_with_crash):
    first_batch = make_sender_messages("post", -300, 300, 601)
    second_batch = [*make_sender_messages("post", 0), *make_sender_messages(None, 902)]
    monitor = run_with_crash(
        lambda stream, folder: InactivityMonitor(stream, folder, 300),
        first_batch,
        second_batch,
    )
    assert plain.collect_sorted(monitor.alerts()) == [
        ("post", time_at(300), time_at(601)),
        ("post", time_at(601), None),
    ]
    events_df = monitor.events.read(1).select("silent_from", "event")
    assert plain.collect_sorted(events_df) == [
        (time_at(-300), "withdrawn"),
        (time_at(601), "raised"),
    ]


def test_inactivity_alert_is_raised_and_closed_in_separate_batches(
    spark, tmp_path, folder
):
    week_sec = 7 * 86_400
    batches = (
        make_sender_messages("post", 0) + make_sender_messages(None, 300),
        make_sender_messages(None, 301),
        [],
        make_sender_messages("post", week_sec),
        make_sender_messages("post", -week_sec),
    )
    monitor = InactivityMonitor(
        BatchFeed(spark, tmp_path, *batches).stream, folder, 300
    )
    monitor.job.drain()
    assert plain.collect_sorted(
        monitor.events.read().select("batch_id", "event", "silent_from", "silent_until")
    ) == [
        (1, "raised", START_TIME, None),
        (3, "closed", START_TIME, time_at(week_sec)),
        (4, "closed", time_at(-week_sec), START_TIME),
    ]


def generate_messages(spark, num_rows, offset_expr, seconds_expr, name_expr):
    columns = {
        "topic": lit("cars"),
        "partition_id": lit(0).cast("long"),
        "msg_offset": expr(offset_expr),
    }
    columns |= {
        "msg_ts": timestamp_seconds(expr(seconds_expr) + int(START_TIME.timestamp()))
    }
    return spark.range(num_rows).withColumns(
        columns | {"msg_value": concat(lit("t,"), expr(name_expr)).cast("binary")}
    )


def test_small_batch_scan_is_independent_of_delivery_log_size(spark, folder):
    batch_df = create_df(spark, make_sightings("AB", 64))
    scanned_row_counts = []
    for num_bitmap_words in (20_000, 200_000):
        log = DeliveryLog.of_messages(spark, f"{folder}/{num_bitmap_words}")
        log.first_deliveries(
            generate_messages(spark, num_bitmap_words, "id * 64", "0", "'A'"), 0
        )
        new_messages_df = log.first_deliveries(batch_df, 1)
        scanned_row_counts.append(plain.count_scanned_rows(new_messages_df, folder))
        assert [row.msg_offset for row in new_messages_df.collect()] == [65]
        assert len(list(Path(folder, str(num_bitmap_words), "merged").iterdir())) == 1
    assert 0 < scanned_row_counts[0] == scanned_row_counts[1] < 5000


def test_small_batch_scans_only_nearby_window_counts(
    spark, tmp_path, folder, settings, monkeypatch
):
    settings({"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"})
    monitor = SurgeMonitor(BatchFeed(spark, tmp_path).stream, folder)
    scanned_row_counts = []
    full_day_df = generate_messages(
        spark, 288 * 500, "id", "id % 288 * 300", "id div 288"
    )
    monitor.process(to_window_increments(filter_named(full_day_df), "msg_ts", 300), 0)
    monkeypatch.setattr(
        monitor._flagged,
        "upsert",
        lambda df, _: scanned_row_counts.append(plain.count_scanned_rows(df, folder)),
    )
    monitor.process(
        to_window_increments(
            filter_named(
                create_df(spark, make_sightings("7" * 30, time=time_at(hours=12)))
            ),
            "msg_ts",
            300,
        ),
        1,
    )
    assert 0 < scanned_row_counts[0] < 35 * 500


@pytest.mark.parametrize("build", [RunningTotals, LineValidator, Echo])
def test_restart_fails_if_checkpoint_is_lost_after_first_batch(
    spark, tmp_path, folder, build
):
    feed = BatchFeed(spark, tmp_path, make_sightings("A"))
    build(feed.stream, folder).job.drain()
    shutil.rmtree(Path(folder, "checkpoint"))
    with pytest.raises(tables.LostProgressError, match="checkpoint is gone"):
        build(feed.stream, folder).job.drain()


def test_run_lists_each_table_once_and_cleans_up_intermediate_tables(
    spark, tmp_path, folder, monkeypatch
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    find_paths_spy = Mock(wraps=tables.find_paths)
    initial_paths = set(shared_dir.iterdir())
    monkeypatch.setattr(tables, "find_paths", find_paths_spy)
    SampledEcho(
        BatchFeed(spark, tmp_path, *(make_sightings("A", n) for n in range(3))).stream,
        folder,
        rate=1,
    ).job.drain()
    patterns = [call.args[1] for call in find_paths_spy.call_args_list]
    assert len(patterns) == len(set(patterns))
    assert set(shared_dir.iterdir()) == initial_paths


@with_small_and_large_table
def test_scores_decay_by_half_life_without_overflow_over_decades(run_with_crash):
    first_batch = [
        *make_sightings("A"),
        *make_sightings("C", 1, time=time_at(days=-15_000)),
    ]
    second_batch = [
        *make_sightings("AB", 2, time=time_at(hours=-6)),
        *make_sightings("B", 4, time=time_at(hours=-15)),
    ]
    scores = plain.collect_sorted(
        run_with_crash(DecayedScores, first_batch, second_batch).current()
    )
    assert scores == [
        ("A", 1.5, 2),
        ("B", pytest.approx(0.5 + 0.5**2.5), 2),
        ("C", 0.0, 1),
    ]


def test_summary_stays_bounded_and_finds_heavy_hitter_across_batches(run_with_crash):
    def make_batch(batch_id):
        return make_sightings(
            ["steady"] * 20
            + [f"burst {batch_id}"] * 30
            + [f"rare {batch_id} {i}" for i in range(50)]
        )

    frequent_names = run_with_crash(
        lambda stream, folder: FrequentNames(stream, folder, counters=25),
        make_batch(0),
        make_batch(1),
    )
    assert frequent_names.table.read().count() <= 26
    [(name, estimate, named_row_count)] = plain.collect_sorted(
        frequent_names.frequent(share=0.2)
    )
    assert (name, named_row_count) == ("steady", 200)
    assert 40 - 200 / 25 <= estimate <= 40


def test_known_make_counts(spark, run_with_crash):
    makes_df = create_df(spark, [(2, "a", None), (1, " A", "Holding")], CAR_MAKES)
    counts = run_with_crash(
        lambda stream, folder: KnownMakeCounts(stream, makes_df, folder),
        make_sightings("aX"),
        make_sightings("AY"),
    )
    assert plain.collect_sorted(counts.table.read().drop("arrival_day")) == [
        (None, None, None, 2),
        (1, " A", "Holding", 2),
    ]


@with_small_and_large_table
def test_sampled_message_is_echoed_once(run_with_crash):
    echo = run_with_crash(
        lambda stream, folder: SampledEcho(stream, folder, rate=1),
        make_sightings("A"),
        make_sightings("AB") * 2,
    )
    assert plain.collect_sorted(echo.sample.read().select("line")) == [
        (f"kafka: {START_TIME_TEXT},A",),
        (f"kafka: {START_TIME_TEXT},B",),
    ]


def test_send_health_deduplicates_sends(run_with_crash):
    confirmed = [
        (n, "out", "x", START_TIME, time_at(milliseconds=10 * n), 0, n, None)
        for n in (1, 2, 3)
    ]
    unconfirmed = [
        (4, "out", "x", START_TIME, time_at(1), None, None, "full"),
        (5, "idle", "x", START_TIME, None, None, None, None),
    ]
    health = run_with_crash(
        SendHealth,
        [*confirmed[:2], unconfirmed[1]],
        confirmed + unconfirmed,
        table=SEND_ACKS,
    )
    report = plain.collect_sorted(health.report().drop("send_day"))
    assert report == [("idle", 0, 0, 1, None, None, None), ("out", 3, 1, 0, 20, 30, 30)]
