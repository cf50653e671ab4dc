"""Message ordering checks: out-of-order timestamps and keys that span multiple partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, max_by, struct

from roadtally.functions.times import elapsed_ms
from roadtally.operators.messages import filter_keyed
from roadtally.operators.offsets import count_messages, offset_block
from roadtally.operators.ordered import with_preceding
from roadtally.sources.tables import CAR_MESSAGES, PARTITION_KEY, POSITION_KEY


def count_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Count messages timestamped earlier than one at a lower offset, and their maximum lateness, per partition.

    A watermark on arrival time must allow at least ``max_behind_ms``, and a seek by timestamp can return
    messages up to that much older than requested. Duplicates count once.
    """
    timestamps = messages.select(*POSITION_KEY, "msg_ts").distinct()
    with_running_max = with_preceding(
        timestamps,
        "reached",
        F.max,
        "msg_ts",
        keys=PARTITION_KEY,
        order=["msg_offset"],
        block=offset_block("msg_offset"),
    )
    return with_running_max.groupBy(*PARTITION_KEY).agg(
        count("*").alias("messages"),
        count_if(col("msg_ts") < col("reached")).alias("out_of_order"),
        greatest(F.max(elapsed_ms("msg_ts", "reached")), lit(0)).alias("max_behind_ms"),
    )


def count_partitions_per_key(messages: DataFrame) -> DataFrame:
    """Count the ``partitions`` used per topic and sender. Ordering is only guaranteed within a partition.

    ``home_partition`` holds the most messages from the sender, with ties broken by the lowest id.
    ``strays`` counts its messages in other partitions. Duplicates count once.
    """
    return (
        count_messages(filter_keyed(messages), *PARTITION_KEY, "sender")
        .groupBy("topic", "sender")
        .agg(
            count("*").alias("partitions"),
            max_by("partition_id", struct("messages", -col("partition_id"))).alias(
                "home_partition"
            ),
            F.sum("messages").alias("messages"),
            (F.sum("messages") - F.max("messages")).alias("strays"),
        )
    )


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much each partition's timestamps are out of order."""
    return count_out_of_order_messages(CAR_MESSAGES.read(spark, data_dir))


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sender uses one partition per topic, as ordering and latest-value lookups require."""
    return count_partitions_per_key(CAR_MESSAGES.read(spark, data_dir))
