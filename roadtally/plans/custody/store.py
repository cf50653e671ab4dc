"""A raw message table that supports deletes.

Deletes are copy-on-write: only the affected daily partitions are rewritten, as a new version. The previous
version stays current until the new one is complete, so an interrupted delete has no effect.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.times import utc_day
from roadtally.sinks.tables import DailyTable
from roadtally.sources.tables import MESSAGE_SCHEMA


def message_table(spark: SparkSession, folder: str) -> DailyTable:
    return DailyTable(
        spark,
        f"{folder}/messages",
        f"{MESSAGE_SCHEMA}, arrival_day date",
        "arrival_day",
    )


def store_messages(messages: DataFrame, table: DailyTable) -> None:
    """Merge messages into the table, dropping duplicate rows."""
    table.merge(
        messages.withColumn("arrival_day", utc_day("msg_ts")),
        table.next_version,
        lambda df: df.distinct(),
    )


def days_of(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("arrival_day").distinct().collect()]
