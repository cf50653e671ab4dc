"""Aggregate the published counts and reconcile them with a recount of the raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    lit,
    when,
)

from roadtally.functions.columns import sum_if
from roadtally.functions.times import DAY, HOUR, floor_time, utc_day
from roadtally.operators.messages import filter_named
from roadtally.operators.offsets import count_messages
from roadtally.operators.records import deduplicate_records
from roadtally.sources.tables import CAR_MESSAGES, COUNT_MESSAGES

PUBLISHED = "published"
RECOUNT = "recount"


def roll_up_totals(records: DataFrame) -> DataFrame:
    """Roll up the total, record count and peak by name and hour, by name and day, by name, and overall."""
    hourly = records.groupBy("name", floor_time("date_time", HOUR).alias("hour")).agg(
        F.sum("total").alias("total"),
        count("*").alias("records"),
        F.max("total").alias("peak"),
    )
    grain = (
        when(grouping("name") == 1, "all")
        .when(grouping("day") == 1, "name")
        .when(grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    return (
        hourly.withColumn("day", floor_time("hour", DAY))
        .rollup("name", "day", "hour")
        .agg(
            grain.alias("grain"),
            F.sum("total").alias("total"),
            F.sum("records").alias("records"),
            F.max("peak").alias("peak"),
        )
        .select(
            "grain",
            coalesce("hour", "day").alias("period_start"),
            "name",
            "total",
            "records",
            "peak",
        )
    )


def daily_totals(raw_messages: DataFrame, published_messages: DataFrame) -> DataFrame:
    """Union recounted and published totals per day and name, tagged by ``origin``. Duplicates and resends count once."""
    named_messages = filter_named(raw_messages).withColumn(
        "count_day", utc_day("msg_ts")
    )
    recounted = count_messages(named_messages, "count_day", "name", alias="total")
    published = (
        deduplicate_records(published_messages)
        .groupBy(utc_day("date_time").alias("count_day"), "name")
        .agg(F.sum("total").alias("total"))
    )
    return recounted.withColumn("origin", lit(RECOUNT)).unionByName(
        published.withColumn("origin", lit(PUBLISHED))
    )


def daily_history(raw_messages: DataFrame, published_messages: DataFrame) -> DataFrame:
    """Return recounted totals from the day of the oldest raw message onward, and published totals for earlier days."""
    first_raw_day = raw_messages.agg(utc_day(F.min("msg_ts"))).scalar()
    is_before_raw = coalesce(col("count_day") < first_raw_day, lit(True))
    return daily_totals(raw_messages, published_messages).filter(
        (col("origin") == RECOUNT) | is_before_raw
    )


def reconcile_totals(
    raw_messages: DataFrame, published_messages: DataFrame
) -> DataFrame:
    """Compare recounted and published totals for the days that have raw messages."""
    raw_days = raw_messages.select(utc_day("msg_ts").alias("count_day")).distinct()
    return (
        daily_totals(raw_messages, published_messages)
        .filter(
            array_contains(
                raw_days.agg(collect_list("count_day")).scalar(), col("count_day")
            )
        )
        .groupBy("count_day", "name")
        .agg(
            sum_if(col("origin") == RECOUNT, "total").alias("recounted"),
            sum_if(col("origin") == PUBLISHED, "total").alias("published"),
        )
        .withColumn("difference", col("published") - col("recounted"))
    )


def published_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the published records and roll them up by hour, day, name and overall."""
    return roll_up_totals(deduplicate_records(COUNT_MESSAGES.read(spark, data_dir)))


def history_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each name's daily history from retained raw messages, using published totals for earlier days."""
    return daily_history(
        CAR_MESSAGES.read(spark, data_dir), COUNT_MESSAGES.read(spark, data_dir)
    )


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published counts with a recount, per day and name, to detect data loss and double counting."""
    return reconcile_totals(
        CAR_MESSAGES.read(spark, data_dir), COUNT_MESSAGES.read(spark, data_dir)
    )
