"""Rate-limited ingestion: process a backlog and compare candidate limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from roadtally.config import BATCH_SECONDS, MAX_RATE_PER_PARTITION
from roadtally.functions.bitmaps import WORD_SIZE, word_index
from roadtally.functions.columns import floor_div
from roadtally.functions.times import period_number, period_start
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.messages import filter_named
from roadtally.operators.offsets import count_messages, split_by_rank
from roadtally.sources.tables import CAR_MESSAGES, PARTITION_KEY
from roadtally.storage import materialize, new_folder

MAX_BATCH_MESSAGES_PER_PARTITION = MAX_RATE_PER_PARTITION * BATCH_SECONDS
RATE_LIMITS_TO_COMPARE = (1, 10, MAX_RATE_PER_PARTITION)


def count_rate_limited_batches(
    messages: DataFrame, ranges_path: str, cap: int = MAX_BATCH_MESSAGES_PER_PARTITION
) -> DataFrame:
    """Count messages per batch and name, with each batch reading the next ``cap`` messages per partition.

    Batch offset ranges are planned first, from offsets alone, and written to ``ranges_path``. All
    batches are then counted at once. Messages are joined to their ranges on buckets of about ``cap``
    offsets, each of which overlaps only a few batches.
    """

    def offset_bucket(offset_col: str) -> Column:
        return floor_div(word_index(offset_col), max(1, cap // WORD_SIZE)).alias(
            "stretch"
        )

    bucket_ranges = materialize(
        split_by_rank(messages, cap)
        .groupBy(
            (col("part") + 1).alias("batch_no"), *PARTITION_KEY, offset_bucket("lowest")
        )
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("size").alias("size"),
        )
    )
    batch_ranges = bucket_ranges.groupBy("batch_no", *PARTITION_KEY).agg(
        F.min("lowest").alias("from_offset"),
        (F.max("highest") + 1).alias("until_offset"),
        F.sum("size").alias("messages"),
    )
    batch_ranges.write.parquet(ranges_path)
    batched_messages = (
        filter_named(messages)
        .select("*", offset_bucket("msg_offset"))
        .join(broadcast_if_small(bucket_ranges), [*PARTITION_KEY, "stretch"])
        .filter(col("msg_offset").between(col("lowest"), col("highest")))
    )
    counts = count_messages(batched_messages, "batch_no", "name", alias="total")
    return counts.withColumn("total", col("total").cast("int"))


def simulate_backlog(
    messages: DataFrame, rate_limits: Sequence[int] = RATE_LIMITS_TO_COMPARE
) -> DataFrame:
    """Return the peak backlog, its first occurrence and the number of lagging batches per partition and rate limit.

    The backlog is cumulative arrivals minus cumulative capacity, relative to the running minimum of that
    difference. This closed form needs no per-batch loop and no rows for empty batches. The windows process
    one row per batch and partition, regardless of message volume.
    """
    arrivals = count_messages(
        messages.withColumn("batch", period_number("msg_ts", BATCH_SECONDS)),
        *PARTITION_KEY,
        "batch"
    )
    keys = [*PARTITION_KEY, "cap_per_sec"]
    window = Window.partitionBy(*keys).orderBy("batch")
    capacity = col("cap_per_sec").cast("long") * BATCH_SECONDS
    excess_after = F.sum("messages").over(window) - capacity * (col("batch") + 1)
    excess_before = col("excess") - col("messages") + capacity
    backlog = greatest(col("excess") - F.min(excess_before).over(window), lit(0))
    batches_to_drain = floor_div(col("backlog") + capacity - 1, capacity)
    batches_to_next_arrival = lead("batch").over(window) - col("batch")
    peak_backlog = F.max("backlog")
    peak_batch = max_by("batch", struct("backlog", -col("batch")))
    return (
        arrivals.withColumn("cap_per_sec", explode(lit(list(rate_limits))))
        .withColumn("excess", excess_after)
        .withColumn("backlog", backlog)
        .withColumn("behind", least(batches_to_drain, batches_to_next_arrival))
        .groupBy(*keys)
        .agg(
            peak_backlog.alias("peak_backlog"),
            when(peak_backlog > 0, period_start(peak_batch, BATCH_SECONDS)).alias(
                "peak_interval"
            ),
            F.sum("behind").alias("intervals_behind"),
        )
    )


def capped_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a backlog in batches limited to 100 messages per second per partition."""
    return count_rate_limited_batches(
        CAR_MESSAGES.read(spark, data_dir), new_folder(spark, "batch_ranges")
    )


def intake_cap_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the size and duration of each partition's backlog under three rate limits."""
    return simulate_backlog(CAR_MESSAGES.read(spark, data_dir))
