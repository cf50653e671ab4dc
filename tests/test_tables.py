"""Tests for the restart-safe table sinks and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import array, expr, inline, lit, raise_error, struct

from roadtally.operators.counts import add_totals
from roadtally.sinks import merged, tables
from roadtally.sinks.merged import MergedTable
from roadtally.sinks.tables import (
    BatchTable,
    DailyTable,
    LostProgressError,
    SnapshotTable,
    SplitTables,
)
from roadtally.storage import materialize, shared_root, stores_result, temporary_steps
from tests import plain

SCHEMA = "day date, total bigint"
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
LONG_AGO = date(1, 1, 1)


@pytest.fixture
def totals(spark):
    def build_df(*rows):
        structs = (
            struct(lit(str(day)).cast("date"), lit(total).cast("long"))
            for day, total in rows
        )
        return (
            spark.range(1, numPartitions=1)
            .select(inline(array(*structs)))
            .toDF("day", "total")
        )

    return build_df


def test_batch_append_is_idempotent(spark, folder, totals):
    table = BatchTable(spark, folder, SCHEMA)
    assert table.read().collect() == []
    for batch_id in (1, 10, 1):
        table.append(totals((MONDAY, 5)), batch_id)
    assert plain.collect_sorted(table.read()) == [(MONDAY, 5, 1), (MONDAY, 5, 10)]
    assert plain.collect_sorted(table.read(1)) == [(MONDAY, 5, 1)]


def test_ignores_batch_without_success_marker(spark, folder, totals):
    table = BatchTable(spark, folder, SCHEMA)
    table.append(totals((MONDAY, 1)), 0)
    next(Path(folder).glob("*/_SUCCESS")).unlink()
    assert table.batch_ids == []
    table.append(totals((MONDAY, 2)), 0)
    assert plain.collect_sorted(table.read()) == [(MONDAY, 2, 0)]


def test_snapshot_merge_is_atomic_and_idempotent(spark, folder, totals):
    table = SnapshotTable(spark, folder, SCHEMA)
    table.merge(totals((MONDAY, 1)), 0, add_totals)
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            totals((MONDAY, 2)).withColumn(
                "total", raise_error("disk full").cast("long")
            ),
            1,
            add_totals,
        )
    assert plain.collect_sorted(table.read()) == [(MONDAY, 1)]
    for version in (1, 1, 0):
        table.merge(totals((MONDAY, 2), (TUESDAY, 4)), version, add_totals)
    assert plain.collect_sorted(table.read()) == [(MONDAY, 3), (TUESDAY, 4)]
    assert plain.collect_sorted(table.read(as_of=0)) == [(MONDAY, 1)]


def test_merge_rewrites_only_affected_partitions(spark, folder, totals):
    table = DailyTable(spark, folder, SCHEMA, "day")
    table.merge(totals((MONDAY, 1), (TUESDAY, 1), (LONG_AGO, 1)), 0, add_totals)
    monday_files = table.read([MONDAY]).inputFiles()
    table.merge(totals((TUESDAY, 2), (LONG_AGO, 4)), 1, add_totals)
    assert plain.collect_sorted(table.read()) == [
        (LONG_AGO, 5),
        (MONDAY, 1),
        (TUESDAY, 3),
    ]
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert sorted(table.days_written_by(1)) == [LONG_AGO, TUESDAY]


def test_replace_with_empty_dataframe_clears_partition(spark, folder, totals):
    table = DailyTable(spark, folder, SCHEMA, "day")
    table.replace(totals((MONDAY, 1), (TUESDAY, 1)), 0)
    table.replace(totals((MONDAY, 1)).limit(0), 1, [MONDAY])
    assert plain.collect_sorted(table.read()) == [(TUESDAY, 1)]


def test_retention_deletes_only_superseded_versions_from_current_run(
    spark, folder, totals, monkeypatch
):
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    DailyTable(spark, folder, SCHEMA, "day").replace(totals((TUESDAY, 0)), 0)
    table = DailyTable(spark, folder, SCHEMA, "day")
    for version, day in enumerate([MONDAY, TUESDAY, TUESDAY, TUESDAY], 1):
        table.replace(totals((day, version)), version)
    assert sorted(path.name.split("_")[0] for path in Path(folder).iterdir()) == [
        f"version={n}" for n in (0, 1, 3, 4)
    ]
    assert plain.collect_sorted(table.read(as_of=3)) == [(MONDAY, 1), (TUESDAY, 3)]


def test_batch_id_reset_raises_lost_progress_error(spark, folder, totals):
    batch_table = BatchTable(spark, f"{folder}/a", SCHEMA)
    merged_table = MergedTable(spark, f"{folder}/u", SCHEMA, add_totals)
    for write_batch in (batch_table.append, merged_table.upsert):
        for batch_id in (0, 1, 1):
            write_batch(totals((MONDAY, 1)), batch_id)
        with pytest.raises(LostProgressError, match="batches after 0"):
            write_batch(totals((MONDAY, 1)), 0)


def test_split_tables_partition_each_batch_by_output(spark, folder, totals):
    df = totals((MONDAY, 1), (TUESDAY, -1)).withColumn(
        "output", expr("if(total > 0, 'good', 'bad')")
    )
    split_tables = SplitTables(spark, folder, df.schema)
    for batch_id, batch_df in [
        (0, df.limit(0)),
        (1, df),
        (1, df),
        (2, df.filter("total > 0")),
    ]:
        split_tables.append(batch_df, batch_id)
    assert plain.collect_sorted(split_tables.output("good", ["total"]).read()) == [
        (1, 1),
        (1, 2),
    ]
    assert plain.collect_sorted(split_tables.output("bad", ["day"]).read()) == [
        (TUESDAY, 1)
    ]
    assert split_tables.output("bad", ["day"]).read(0).collect() == []
    assert sorted(path.name for path in Path(folder).glob("batch=1_*/output=*")) == [
        "output=bad",
        "output=good",
    ]


@pytest.fixture
def large_table(spark, folder, monkeypatch):
    """Return a factory for a table treated as too large to rewrite until three batches accumulate."""
    monkeypatch.setattr(merged, "CHEAP_REWRITE_BYTES", 0)
    monkeypatch.setattr(merged, "WORTHWHILE_SHARE", 1000)
    monkeypatch.setattr(merged, "MAX_WAITING_BATCHES", 2)
    return lambda: MergedTable(spark, folder, SCHEMA, add_totals, "day")


def list_write_numbers(folder, subdir):
    return sorted(
        int(path.name.split("=")[1].split("_")[0])
        for path in Path(folder, subdir).iterdir()
    )


def test_large_table_defers_compaction_and_merges_pending_batches_on_read(
    folder, totals, large_table
):
    table = large_table()
    for batch_id in range(8):
        for _ in range(2):
            table.upsert(totals((TUESDAY if batch_id else MONDAY, 1)), batch_id)
        assert (
            plain.collect_sorted(table.read())
            == [(MONDAY, 1), (TUESDAY, batch_id)][: batch_id + 1]
        )
    assert (
        list_write_numbers(folder, "merged"),
        list_write_numbers(folder, "waiting"),
    ) == ([0, 3, 6], [4, 5, 7])
    assert plain.collect_sorted(table.read([TUESDAY], as_of=5)) == [(TUESDAY, 5)]
    assert plain.collect_sorted(table.read([MONDAY])) == [(MONDAY, 1)]
    assert table.days_changed_by(6) == table.days_changed_by(7) == {TUESDAY}


def test_merges_pending_batches_after_restart_and_retains_their_files(
    folder, totals, large_table
):
    for batch_id in range(7):
        large_table().upsert(totals((MONDAY, 1)), batch_id)
    assert plain.collect_sorted(large_table().read()) == [(MONDAY, 7)]
    assert list_write_numbers(folder, "waiting") == [1, 2, 4, 5]


def test_compacts_early_when_pending_batches_exceed_size_ratio(
    folder, totals, large_table, monkeypatch
):
    monkeypatch.setattr(merged, "WORTHWHILE_SHARE", 0.25)
    for batch_id in range(3):
        large_table().upsert(totals((MONDAY, 1)), batch_id)
    assert list_write_numbers(folder, "merged") == [0, 2]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def session_without_shared_folder(master):
    return Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext": Mock(master=master, getCheckpointDir=lambda: None),
        }
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session_without_shared_folder("yarn"))


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )


def test_step_retains_result_and_deletes_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    duplicate_rows = stores_result(lambda df: materialize(materialize(df).union(df)))
    with temporary_steps():
        assert duplicate_rows(spark.range(3)).count() == 6
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
