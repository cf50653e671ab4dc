"""Erasure of withdrawn senders from the message table and the daily counts.

Counts are never decremented. Days whose messages have changed are recomputed instead, which keeps
erasure idempotent when a step is interrupted or retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from roadtally.functions.columns import coalesce_zero
from roadtally.operators.counts import count_names
from roadtally.operators.joins import look_up
from roadtally.operators.latest import latest_per_key
from roadtally.operators.messages import filter_named
from roadtally.plans.custody.store import days_of, message_table, store_messages
from roadtally.sinks.tables import DailyTable
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, new_folder, temporary_steps


def daily_counts_table(spark: SparkSession, folder: str) -> DailyTable:
    """Return the daily counts table. Its version is the message table version it was computed from."""
    return DailyTable(
        spark,
        f"{folder}/counts",
        "arrival_day date, name string, total bigint",
        "arrival_day",
    )


def refresh_counts(messages: DailyTable, counts: DailyTable) -> None:
    """Recompute the counts for days whose messages have changed since the last refresh."""
    start_version = counts.next_version
    if days := [
        day for day, version in messages.days().items() if version >= start_version
    ]:
        counts.replace(
            count_names(filter_named(messages.read(days)), "arrival_day"),
            messages.version,
            days,
        )


def find_withdrawn_senders(messages: DataFrame) -> DataFrame:
    """Return the ``key`` of each sender that has a tombstone (null value) at its latest timestamp."""
    flagged = messages.select(
        col("msg_key").alias("key"),
        "msg_ts",
        isnull("msg_value").alias("has_withdrawn"),
    )
    latest = latest_per_key(
        flagged.filter(isnotnull("key")), ["key"], ["msg_ts", "has_withdrawn"]
    )
    return latest.filter("has_withdrawn").drop("msg_ts")


def erase(messages: DailyTable, counts: DailyTable) -> None:
    """Delete all messages from withdrawn senders and refresh the counts."""
    with temporary_steps():
        senders = materialize(find_withdrawn_senders(messages.read()))
        if days := days_of(look_up(messages.read(), col("msg_key"), senders, "inner")):
            remaining = look_up(messages.read(days), col("msg_key"), senders).filter(
                isnull("has_withdrawn")
            )
            messages.replace(remaining, messages.next_version, days)
    messages.purge()
    refresh_counts(messages, counts)


def erase_withdrawn_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages and their daily counts, erase withdrawn senders, and report the decrease in each count."""
    folder = new_folder(spark, "erasure")
    messages = message_table(spark, folder)
    counts = daily_counts_table(spark, folder)
    store_messages(CAR_MESSAGES.read(spark, data_dir), messages)
    refresh_counts(messages, counts)
    counts_before = counts.read().withColumnRenamed("total", "before")
    erase(messages, counts)
    total_after = coalesce_zero("total")
    joined = counts_before.join(counts.read(), ["arrival_day", "name"], "left")
    return joined.select(
        "arrival_day",
        "name",
        (col("before") - total_after).alias("erased"),
        total_after.alias("total"),
    )
