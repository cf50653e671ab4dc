"""Data quality metrics per sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, when

from roadtally.functions.lines import has_name
from roadtally.functions.text import is_damaged
from roadtally.functions.times import elapsed_ms
from roadtally.operators.medians import lower_median
from roadtally.operators.messages import with_event_time, with_sender
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize


def quality_by_sender(messages: DataFrame) -> DataFrame:
    """Return the message count, error counts by type and exact median delay per topic and sender.

    Duplicate rows are counted once, and messages without a key are grouped under a null sender.
    A median far from zero suggests clock skew.
    """
    flagged = with_event_time(with_sender(messages)).select(
        # Wrap the join key in a struct so that the join is null-safe for the sender.
        struct("topic", "sender").alias("source"),
        "partition_id",
        "msg_offset",
        has_name("msg_value").alias("is_named"),
        is_damaged("msg_value").alias("is_damaged"),
        when(has_name("msg_value"), elapsed_ms("event_time", "msg_ts")).alias(
            "delay_ms"
        ),
    )
    flagged = materialize(flagged.distinct().drop("partition_id", "msg_offset"))
    error_counts = flagged.groupBy("source").agg(
        count("*").alias("messages"),
        count_if(~col("is_named")).alias("nameless"),
        count_if(col("is_named") & col("delay_ms").isNull()).alias("bad_time"),
        count_if("is_damaged").alias("bad_bytes"),
    )
    medians = lower_median(flagged, "source", "delay_ms")
    return error_counts.join(medians, "source", "left").select(
        "source.*",
        "messages",
        "nameless",
        "bad_time",
        "bad_bytes",
        col("delay_ms").alias("median_delay_ms"),
    )


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines, invalid bytes and clock skew per sender."""
    return quality_by_sender(CAR_MESSAGES.read(spark, data_dir))
