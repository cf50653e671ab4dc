"""Restart counting from committed offsets or from a timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by, when

from roadtally.functions.columns import sum_if
from roadtally.functions.times import HOUR, add_seconds
from roadtally.operators.bounds import build_pushdown_filter
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.latest import latest_time
from roadtally.operators.messages import filter_named
from roadtally.operators.offsets import count_messages
from roadtally.sources.tables import CAR_MESSAGES, OFFSET_COMMITS, PARTITION_KEY
from roadtally.storage import new_folder, store

REPLAY_LOOKBACK_SEC = 36 * HOUR
# Above this many partitions, use one bound per topic. A much longer filter makes the generated scan loop
# too large for the JVM to compile.
MAX_SCAN_BOUNDS = 32


def current_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, or null if it has expired."""
    return commits.groupBy("group_id", *PARTITION_KEY).agg(
        max_by("next_offset", "commit_id").alias("next_offset")
    )


def read_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Join each row of the materialized ``start_offsets`` to its partition's messages at or after ``start_offset``."""
    pruned_messages = messages.filter(
        build_pushdown_filter(
            start_offsets,
            "msg_offset",
            PARTITION_KEY,
            low="start_offset",
            max_ranges=MAX_SCAN_BOUNDS,
        )
    )
    return pruned_messages.join(
        broadcast_if_small(start_offsets), PARTITION_KEY
    ).filter(col("msg_offset") >= col("start_offset"))


def resume_and_count(
    messages: DataFrame, positions: DataFrame, checkpoint_path: str
) -> DataFrame:
    """Count unread messages per group and name.

    A position that is null or precedes the oldest stored message is reset to the end of the partition.
    Each ``start_offset`` and the ``next_offset`` after reading are written to ``checkpoint_path``.
    Resuming from that table reads only the messages added since.
    """
    bounds = messages.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("oldest"), (F.max("msg_offset") + 1).alias("end")
    )
    start_offset = when(
        col("next_offset") >= col("oldest"), col("next_offset")
    ).otherwise(col("end"))
    new_positions = positions.join(bounds, PARTITION_KEY, "left").select(
        "group_id",
        *PARTITION_KEY,
        start_offset.alias("start_offset"),
        greatest("next_offset", "end").alias("next_offset")
    )
    unread_ranges = store(new_positions, checkpoint_path).filter(
        col("start_offset") < col("next_offset")
    )
    return count_messages(
        filter_named(read_from_offsets(messages, unread_ranges)),
        "group_id",
        "name",
        alias="total",
    )


def seek_and_count(
    messages: DataFrame, restart_time: Column | datetime, offsets_path: str
) -> DataFrame:
    """Count per topic and name from each partition's first message at or after ``restart_time``.

    Reads are offset-based, so they can include messages with earlier timestamps; ``older`` counts those.
    The ``start_offset`` of each partition is written to ``offsets_path``.
    """
    recent = messages.filter(col("msg_ts") >= restart_time)
    start_offsets = store(
        recent.groupBy(*PARTITION_KEY).agg(F.min("msg_offset").alias("start_offset")),
        offsets_path,
    )
    named_messages = filter_named(
        read_from_offsets(messages, start_offsets)
    ).withColumn("is_older", col("msg_ts") < restart_time)
    return (
        count_messages(named_messages, "topic", "name", "is_older")
        .groupBy("topic", "name")
        .agg(
            F.sum("messages").alias("total"),
            sum_if(col("is_older"), "messages").alias("older"),
        )
    )


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its latest committed offsets and count the messages it reads."""
    positions = current_positions(OFFSET_COMMITS.read(spark, data_dir))
    return resume_and_count(
        CAR_MESSAGES.read(spark, data_dir),
        positions,
        new_folder(spark, "positions_reached"),
    )


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seek every partition to 36 hours before the latest message and count from there."""
    messages = CAR_MESSAGES.read(spark, data_dir)
    restart_time = add_seconds(latest_time(messages, "msg_ts"), -REPLAY_LOOKBACK_SEC)
    return seek_and_count(messages, restart_time, new_folder(spark, "start_offsets"))
