"""Infer the UTC offset of each publishing job's timestamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from roadtally.functions.columns import floor_div
from roadtally.functions.times import MINUTE, utc_day
from roadtally.operators.records import valid_records
from roadtally.sources.tables import COUNT_MESSAGES

# Every UTC offset in use is a multiple of 15 minutes.
ZONE_STEP_MINUTES = 15


def estimate_utc_offsets(messages: DataFrame) -> DataFrame:
    """Count records by topic, arrival day and the estimated UTC offset of their ``date_time``.

    Jobs timestamp records in local time without a time zone. The offset is the record timestamp minus the
    arrival time, rounded to the nearest 15 minutes. Two offsets with large shares on one day indicate a
    daylight saving change or jobs in different time zones.
    """
    step_sec = ZONE_STEP_MINUTES * MINUTE
    offset_sec = unix_seconds("date_time") - unix_seconds("msg_ts")
    offset_minutes = floor_div(offset_sec + step_sec // 2, step_sec) * ZONE_STEP_MINUTES
    return (
        valid_records(messages)
        .groupBy(
            "topic",
            utc_day("msg_ts").alias("arrival_day"),
            offset_minutes.alias("offset_minutes"),
        )
        .agg(
            count("*").alias("records"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .withColumn(
            "share",
            col("records")
            / F.sum("records").over(Window.partitionBy("topic", "arrival_day")),
        )
    )


def publisher_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the time zone of each output topic's timestamps and when it changed."""
    return estimate_utc_offsets(COUNT_MESSAGES.read(spark, data_dir))
