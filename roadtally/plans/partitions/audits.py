"""Partition audits: per-batch statistics, load skew and offset gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from roadtally.config import BATCH_SECONDS
from roadtally.functions.bitmaps import word_index
from roadtally.functions.columns import coalesce_zero
from roadtally.functions.lines import has_name
from roadtally.functions.text import byte_length
from roadtally.functions.times import floor_time
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.messages import with_sender
from roadtally.operators.offsets import (
    count_messages,
    distinct_in_word,
    find_offset_gaps,
)
from roadtally.sources.tables import CAR_MESSAGES, PARTITION_KEY, POSITION_KEY


def audit_partition_intervals(
    messages: DataFrame, interval_sec: int = BATCH_SECONDS
) -> DataFrame:
    """Return the offset range and the row, duplicate, nameless-row and byte counts per interval and partition."""
    keys = ["interval_start", *PARTITION_KEY]
    word_stats = (
        messages.withColumn("interval_start", floor_time("msg_ts", interval_sec))
        .groupBy(*keys, word_index("msg_offset"))
        .agg(
            F.min("msg_offset").alias("lowest"),
            F.max("msg_offset").alias("highest"),
            count("*").alias("rows"),
            distinct_in_word().alias("messages"),
            count_if(~has_name("msg_value")).alias("nameless"),
            F.sum(byte_length("msg_value")).alias("value_bytes"),
        )
    )
    return word_stats.groupBy(*keys).agg(
        F.min("lowest").alias("from_offset"),
        (F.max("highest") + 1).alias("until_offset"),
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - F.sum("messages")).alias("repeats"),
        F.sum("nameless").alias("nameless"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def find_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets with the timestamps of the messages before and after it."""
    lower = col("lower")
    upper = col("upper")
    offset = col("msg_offset")
    gap_bounds = find_offset_gaps(messages).withColumn(
        "msg_offset", explode(array(lower, upper))
    )
    return (
        messages.join(materialize_lookup(gap_bounds), POSITION_KEY)
        .groupBy(
            *PARTITION_KEY,
            (lower + 1).alias("first_missing"),
            (upper - 1).alias("last_missing"),
            (upper - lower - 1).alias("missing"),
        )
        .agg(
            F.max(when(offset == lower, col("msg_ts"))).alias("ts_before"),
            F.max(when(offset == upper, col("msg_ts"))).alias("ts_after"),
        )
    )


def measure_partition_skew(messages: DataFrame) -> DataFrame:
    """Return each partition's load, its ratio to the topic mean, and its top sender by message count."""
    sized_messages = with_sender(messages).withColumn("size", byte_length("msg_value"))
    by_sender = (
        count_messages(sized_messages, *PARTITION_KEY, "sender", "size")
        .groupBy(*PARTITION_KEY, "sender")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(col("messages") * col("size")).alias("value_bytes"),
        )
    )
    sort_key = struct((-col("messages")).alias("negated"), "sender")
    partitions = by_sender.groupBy(*PARTITION_KEY).agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min(when(col("sender").isNotNull(), sort_key)).alias("top"),
    )
    return partitions.select(
        *PARTITION_KEY,
        "messages",
        "value_bytes",
        (col("messages") / avg("messages").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        col("top.sender").alias("top_sender"),
        coalesce_zero(-col("top.negated")).alias("top_sender_messages"),
    )


def batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each 30-second batch consumed from each partition."""
    return audit_partition_intervals(CAR_MESSAGES.read(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each partition's offset gaps to check whether the stored messages are complete."""
    return find_gaps(CAR_MESSAGES.read(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the load across each topic's partitions and identify the top sender in each."""
    return measure_partition_skew(CAR_MESSAGES.read(spark, data_dir))
