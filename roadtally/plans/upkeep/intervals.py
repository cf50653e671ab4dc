"""Maintain the per-batch counts table: backfill it, rebuild individual days and compact completed days."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadtally.config import BATCH_SECONDS
from roadtally.functions.times import HOUR, floor_time, utc_day
from roadtally.operators.counts import add_totals, count_per_interval
from roadtally.operators.messages import filter_named
from roadtally.sinks.tables import DailyTable
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import new_folder


def period_counts_table(spark: SparkSession, path: str) -> DailyTable:
    schema = "period_start timestamp, name string, period_sec int, total bigint, arrival_day date"
    return DailyTable(spark, path, schema, "arrival_day")


def backfill(messages: DataFrame, table: DailyTable, days: Sequence[date] = ()) -> None:
    """Recompute counts for the given days, or for all days with messages. Other partitions are unchanged."""
    if days:
        start = datetime.combine(min(days), time.min, UTC)
        end = datetime.combine(max(days), time.min, UTC) + timedelta(days=1)
        # The plain range predicate can be pushed down, letting the Parquet scan skip files.
        in_range = (col("msg_ts") >= start) & (col("msg_ts") < end)
        messages = messages.filter(in_range & utc_day("msg_ts").isin(*days))
    counts = (
        count_per_interval(filter_named(messages))
        .withColumnRenamed("interval_start", "period_start")
        .withColumns(
            {"period_sec": lit(BATCH_SECONDS), "arrival_day": utc_day("period_start")}
        )
    )
    table.replace(counts, table.next_version, days)


def compact(table: DailyTable) -> list[date]:
    """Roll up batch counts into hourly totals for all but the latest day, and return the days that changed.

    Those days are committed in a single version, so an interrupted run leaves the table unchanged.
    """
    completed = table.read(sorted(table.days())[:-1])
    uncompacted = (
        completed.filter(col("period_sec") < HOUR).select("arrival_day").distinct()
    )
    days = sorted(day for (day,) in uncompacted.collect())
    if days:
        hourly_columns = {
            "period_start": floor_time("period_start", HOUR),
            "period_sec": lit(HOUR),
        }
        table.replace(
            add_totals(table.read(days).withColumns(hourly_columns)), table.next_version
        )
    return days


def count_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table, partitioned by day, with the counts of every 30-second batch."""
    table = period_counts_table(spark, new_folder(spark, "period_counts"))
    backfill(CAR_MESSAGES.read(spark, data_dir), table)
    return table.read().select(
        col("period_start").alias("interval_start"),
        "name",
        col("total").cast("int"),
        "arrival_day",
    )
