"""Tests for message expiry, erasure and migration, including failure recovery and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadtally.jobs import upkeep
from roadtally.plans.custody.erasure import daily_counts_table, erase, refresh_counts
from roadtally.plans.custody.expiry import expire
from roadtally.plans.custody.migration import CopyMismatchError, Migration
from roadtally.plans.custody.store import message_table, store_messages
from roadtally.sources.tables import CAR_MESSAGES, OFFSET_COMMITS
from tests import plain
from tests.made_up import (
    START_TIME,
    time_at,
    create_df,
    message,
    make_sightings,
    write_tables,
)


def fail(*_):
    raise OSError("interrupted")


def commits(spark, **group_offsets):
    rows = [
        (n, group, "cars", 0, offset, START_TIME)
        for n, (group, offset) in enumerate(group_offsets.items())
    ]
    return create_df(spark, rows, OFFSET_COMMITS)


def read_column_values(folder, column):
    files = Path(folder, "messages").rglob("*.parquet")
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


def test_expires_only_old_messages_consumed_by_all_groups(spark, folder):
    rows = [
        message(0, "abc", time=time_at(-1)),
        message(1, "x"),
        message(2, "x", time=time_at(-1)),
    ]
    rows.append(message(3, None, time=time_at(hours=48)))
    table = message_table(spark, folder)
    commits_df = commits(spark, slow=2, fast=4, gone=None)
    store_messages(create_df(spark, rows * 2), table)
    assert plain.collect_sorted(expire(table, commits_df)) == [
        ("cars", 0, 1, 3, 3, 1, "slow")
    ]
    assert plain.collect_sorted(expire(table, commits_df)) == [
        ("cars", 0, 0, 3, 0, 1, "slow")
    ]
    assert plain.collect_sorted(table.read().drop("arrival_day")) == rows[1:]
    assert sorted(read_column_values(folder, "msg_offset")) == [1, 2, 3]


def test_interrupted_erasure_completes_on_retry_and_leaves_no_copies(
    spark, folder, monkeypatch
):
    rows = [
        *make_sightings("AB", key="gone"),
        message(2, None, key="gone"),
        *make_sightings("A", 3),
        message(4, None),
    ]
    rows += [
        message(5, None, key="back"),
        *make_sightings("A", 6, key="back", time=time_at(1)),
    ]
    messages = message_table(spark, folder)
    counts = daily_counts_table(spark, folder)
    store_messages(create_df(spark, rows), messages)
    refresh_counts(messages, counts)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(counts, "replace", fail)
        erase(messages, counts)
    for _ in range(2):
        erase(messages, counts)
        assert (counts.version, plain.collect_sorted(counts.read())) == (
            1,
            [(date(2024, 3, 30), "A", 2)],
        )
    assert set(read_column_values(folder, "msg_key")) == {None, b"back"}


def test_files_from_previous_run_are_reported_but_not_deleted(
    spark, tmp_path, folder, capsys
):
    data_dir = write_tables(
        tmp_path / "data",
        car_messages=[message(0, None, key="gone"), *make_sightings("A", 1)],
    )
    upkeep.main(["store", CAR_MESSAGES.path(data_dir), folder])
    upkeep.main(["erase", folder])
    [stale_partition] = Path(folder).glob("messages/version=0_*/arrival_day=*")
    assert str(stale_partition) in capsys.readouterr().out
    assert plain.collect_sorted(
        message_table(spark, folder).read().select("msg_offset")
    ) == [(1,)]


def test_cli_runs_expiry_and_migration(spark, tmp_path, folder, capsys):
    rows = [*make_sightings("A"), *make_sightings("B", 5, time=time_at(hours=2))]
    data_dir = write_tables(
        tmp_path / "data",
        car_messages=rows,
        offset_commits=[(1, "group", "cars", 0, 5, START_TIME)],
    )
    messages_path = CAR_MESSAGES.path(data_dir)
    commits_path = OFFSET_COMMITS.path(data_dir)
    upkeep.main(["migrate", messages_path, commits_path, f"{folder}-moved"])
    assert capsys.readouterr().out == "positions translated: 1\n"
    upkeep.main(["store", messages_path, folder])
    upkeep.main(["expire", folder, commits_path, "--hours", "1"])
    assert plain.collect_sorted(daily_counts_table(spark, folder).read()) == [
        (date(2024, 3, 30), "B", 1)
    ]


def test_offsets_are_migrated_only_after_copy_is_validated(spark, folder):
    rows = [
        message(offset, value, time=time_at(offset))
        for offset, value in [(10, None), (12, ""), (2**20, "t,A")]
    ]
    migration = Migration(spark, folder)
    commits_df = commits(spark, first=10, hole=13, lost=9)
    with pytest.raises(CopyMismatchError, match="topic cars, partition 0"):
        migration.topics.replace(
            create_df(
                spark, [(*row[:2], 2 - n, *row[3:]) for n, row in enumerate(rows)]
            ),
            0,
        )
        migration.run(create_df(spark, rows), commits_df)
    assert migration.positions.version is None

    migration = Migration(spark, f"{folder}/again")
    for _ in range(2):
        offsets_df = migration.run(create_df(spark, rows * 2), commits_df).select(
            "group_id", "new_offset", "unread", "next_ts"
        )
        assert plain.collect_sorted(offsets_df) == [
            ("first", 0, 3, time_at(10)),
            ("hole", 2, 1, time_at(2**20)),
            ("lost", 3, 0, None),
        ]
    assert plain.collect_sorted(migration.topics.read()) == [
        (*row[:2], n, *row[3:]) for n, row in enumerate(rows)
    ]
