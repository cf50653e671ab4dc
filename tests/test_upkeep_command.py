"""CLI tests for the scheduled maintenance jobs, each run against data persisted by an earlier run."""

from datetime import date

import pytest

from roadtally.jobs import upkeep
from roadtally.plans.upkeep.corrections import event_day_table
from roadtally.plans.upkeep.intervals import period_counts_table
from roadtally.plans.upkeep.repairs import RepairableCounts
from roadtally.sources.tables import CAR_MESSAGES, OFFSET_COMMITS, SEND_ACKS
from tests import plain
from tests.made_up import START_TIME, time_at, message, make_sightings, write_tables


@pytest.fixture
def messages(tmp_path):
    rows = [
        *make_sightings("A"),
        *make_sightings("A", 1, time=time_at(30)),
        *make_sightings("A", 2, time=time_at(days=1)),
        message(3, "t;B"),
    ]
    return CAR_MESSAGES.path(write_tables(tmp_path / "data", car_messages=rows))


@pytest.mark.parametrize(
    "argv", [[], ["compact"], ["correct", "messages", "table", "yesterday"]]
)
def test_invalid_arguments_exit_with_code_one(argv):
    with pytest.raises(SystemExit) as exc_info:
        upkeep.main(argv)
    assert exc_info.value.code == 1


def test_backfill_by_day_then_compact(spark, messages, folder, capsys):
    for day in ("2024-03-30", "2024-03-31"):
        upkeep.main(["backfill", messages, folder, "--days", day])
    upkeep.main(["compact", folder])
    assert capsys.readouterr().out == "days compacted: 1\n"
    counts_df = period_counts_table(spark, folder).read().drop("arrival_day")
    assert plain.collect_sorted(counts_df) == [
        (START_TIME, "A", 3600, 2),
        (time_at(days=1), "A", 30, 1),
    ]


def test_correct_updates_event_day_counts_for_each_arrival_day(spark, messages, folder):
    for arrival_day, expected_total in [("2024-03-30", 2), ("2024-03-31", 3)]:
        upkeep.main(["correct", messages, folder, arrival_day])
        assert plain.collect_sorted(event_day_table(spark, folder).read()) == [
            (date(2024, 3, 30), "A", expected_total)
        ]


def test_load_and_repair(spark, messages, folder):
    upkeep.main(["repair", folder, "--load", messages])
    assert plain.collect_sorted(RepairableCounts(spark, folder).totals()) == [
        ("A", 3, 0, 3),
        ("B", 0, 1, 1),
    ]


def test_recount(spark, tmp_path, folder):
    (tmp_path / "echo.txt").write_text("kafka: t,A\nstray\n")
    upkeep.main(["recount", str(tmp_path / "echo.txt"), folder])
    assert plain.collect_sorted(spark.read.parquet(f"{folder}/counts")) == [("A", 1)]


def test_positions_prints_latest_consumer_group_commits_as_starting_offsets(
    spark, tmp_path, capsys
):
    committed_offsets = [
        ("old", 0, 9),
        ("old", 0, 2**40),
        ("old", 1, 3),
        ("old", 1, None),
        ("other", 2, 5),
    ]
    commits = [
        (n, group, "cars", partition, offset, START_TIME)
        for n, (group, partition, offset) in enumerate(committed_offsets)
    ]
    upkeep.main(
        [
            "positions",
            OFFSET_COMMITS.path(write_tables(tmp_path, offset_commits=commits)),
            "old",
        ]
    )
    assert capsys.readouterr().out == '{"cars": {"0": 1099511627776, "1": -1}}\n'


def test_resend_is_idempotent(spark, tmp_path, folder, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        send_acks=[(1, "out", "lost", START_TIME, time_at(1), None, None, "full")],
    )
    for _ in range(2):
        upkeep.main(["resend", SEND_ACKS.path(data_dir), folder])
    assert capsys.readouterr().out == "messages resent: 1\nmessages resent: 0\n"
