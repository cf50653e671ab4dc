"""Batch replays that reproduce the output of the streaming jobs from stored messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import coalesce_zero
from roadtally.functions.lines import has_name
from roadtally.functions.records import record_json
from roadtally.functions.times import add_seconds, floor_time, format_time
from roadtally.operators.bounds import build_pushdown_filter
from roadtally.operators.counts import count_names, count_per_interval
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.messages import filter_named
from roadtally.operators.records import RECORD_FIELDS, to_messages, to_records
from roadtally.sinks.topics import FolderTopic, Topic
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize, new_folder, store


def republish(
    messages: DataFrame,
    topic: Topic,
    batch_id: int = 0,
    interval_sec: int = BATCH_SECONDS,
) -> DataFrame:
    """Publish and return one record per interval and name, timestamped with the interval end."""
    counts = count_per_interval(filter_named(messages), interval_sec)
    records = materialize(
        to_records(counts, format_time(add_seconds("interval_start", interval_sec)))
    )
    topic.publish(to_messages(records), batch_id)
    return records


def find_first_failures(messages: DataFrame) -> DataFrame:
    """Return each topic's ``row_count``, its first interval with a line missing a name, and that line's position."""
    is_missing_name = ~has_name("msg_value")
    failure = struct("failed_interval", "bad_partition_id", "bad_offset")
    return (
        messages.groupBy(
            "topic",
            when(is_missing_name, floor_time("msg_ts", BATCH_SECONDS)).alias(
                "failed_interval"
            ),
            col("partition_id").alias("bad_partition_id"),
        )
        .agg(F.min("msg_offset").alias("bad_offset"), count("*").alias("row_count"))
        .groupBy("topic")
        .agg(
            F.min(when(col("failed_interval").isNotNull(), failure)).alias("failure"),
            F.sum("row_count").alias("row_count"),
        )
        .select("topic", "failure.*", "row_count")
    )


def count_until_failure(messages: DataFrame, folder: str) -> DataFrame:
    """Count each topic as a fail-fast job would, stopping at the first batch with a malformed line.

    Writes ``failures`` and the ``counts`` of the preceding batches under ``folder``, and returns
    the progress of each topic.
    """
    failures = store(find_first_failures(messages), f"{folder}/failures")
    is_before_failure = col("failed_interval").isNull() | (
        col("msg_ts") < col("failed_interval")
    )
    candidates = messages.filter(
        build_pushdown_filter(failures, "msg_ts", ["topic"], high="failed_interval")
    )
    processed = candidates.join(broadcast_if_small(failures), "topic").filter(
        is_before_failure
    )
    interval_start = floor_time("msg_ts", BATCH_SECONDS).alias("interval_start")
    counts = store(
        count_names(filter_named(processed), "topic", interval_start),
        f"{folder}/counts",
    )
    progress = counts.groupBy("topic").agg(
        count("*").alias("records"), F.sum("total").alias("counted")
    )
    return (
        failures.join(progress, "topic", "left")
        .withColumns(
            {"records": coalesce_zero("records"), "counted": coalesce_zero("counted")}
        )
        .withColumn("unprocessed", col("row_count") - col("counted"))
        .drop("row_count")
    )


def replay_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate, byte for byte, the JSON records of every 30-second batch and publish them."""
    topic = FolderTopic(spark, new_folder(spark, "republished"), "counts")
    records = republish(CAR_MESSAGES.read(spark, data_dir), topic)
    return records.select(
        "date_time", "name", record_json(*RECORD_FIELDS).alias("value_text")
    )


def count_job_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per topic where the strict count job would fail and how many rows would remain unprocessed."""
    return count_until_failure(
        CAR_MESSAGES.read(spark, data_dir), new_folder(spark, "strict_counts")
    )
