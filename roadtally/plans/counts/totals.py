"""All-time counts per name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from roadtally.functions.bitmaps import word_index
from roadtally.functions.lines import has_name, name_of
from roadtally.functions.times import add_seconds, period_number
from roadtally.operators.counts import count_names
from roadtally.operators.messages import filter_named
from roadtally.operators.offsets import distinct_in_word
from roadtally.sources.tables import CAR_MESSAGES

RESEND_WINDOW_SEC = 60


def count_without_resends(
    messages: DataFrame, window_sec: int = RESEND_WINDOW_SEC
) -> DataFrame:
    """Count original messages (``total``) and ``resends`` per name. Duplicate rows are counted once.

    A resend has the same topic, key and value as a message at most ``window_sec`` before it. Identical
    lines are pre-aggregated to one row per time bucket of that length. Every message after the first in
    a bucket is a resend, so only buckets are sorted, even when a topic is heavily skewed towards one line.
    """
    dedup_keys = ["topic", "msg_key", "msg_value"]
    first_ts = F.min("first_ts").alias("first_ts")
    last_ts = F.max("last_ts").alias("last_ts")
    buckets = (
        messages.filter(has_name("msg_value"))
        .withColumns(
            {
                "slot": period_number("msg_ts", window_sec),
                "first_ts": "msg_ts",
                "last_ts": "msg_ts",
            }
        )
        .groupBy(*dedup_keys, "slot", "partition_id", word_index("msg_offset"))
        .agg(distinct_in_word().alias("messages"), first_ts, last_ts)
        .groupBy(*dedup_keys, "slot")
        .agg(F.sum("messages").alias("messages"), first_ts, last_ts)
    )
    previous_ts = lag("last_ts").over(Window.partitionBy(*dedup_keys).orderBy("slot"))
    is_original = previous_ts.isNull() | (
        add_seconds(previous_ts, window_sec) < col("first_ts")
    )
    original_count = count_if("is_original")
    return (
        buckets.withColumn("is_original", is_original)
        .groupBy(name_of("msg_value").alias("name"))
        .agg(
            original_count.alias("total"),
            (F.sum("messages") - original_count).alias("resends"),
        )
    )


def count_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lines per name, over all topics."""
    return count_names(filter_named(CAR_MESSAGES.read(spark, data_dir)))


def suppress_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names, excluding lines resent by the same sender within a minute."""
    return count_without_resends(CAR_MESSAGES.read(spark, data_dir))
