"""Count the messages each job run left uncommitted when it stopped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from roadtally.functions.columns import sum_if
from roadtally.operators.joins import range_join, materialize_lookup
from roadtally.operators.offsets import count_messages
from roadtally.plans.readers.launches import validate_launches, subscriptions
from roadtally.sources.tables import (
    CAR_MESSAGES,
    JOB_RUNS,
    OFFSET_COMMITS,
    PARTITION_KEY,
)


def count_uncommitted_at_stop(
    runs: DataFrame, commits: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count the received and ``uncommitted`` messages for each valid run that has stopped.

    A message is committed if the group's last committed offset in its partition is past it, considering
    commits from the run's start up to and including its stop. Uncommitted messages are replayed on a restart
    from committed offsets, and may be lost on a restart from the latest offsets. Offset expiry does not undo
    a commit; ``expired`` counts the committed messages whose group offset had expired by the stop.
    """
    stopped_runs = runs.filter(col("stopped_at").isNotNull())
    run_intervals = subscriptions(stopped_runs)
    inclusive_intervals = run_intervals.withColumn(
        "stopped_at", timestamp_micros(unix_micros("stopped_at") + 1)
    )
    last_committed = max_by(
        "next_offset", when(isnotnull("next_offset"), col("commit_id"))
    )
    positions = (
        range_join(
            commits,
            inclusive_intervals,
            ["group_id", "topic"],
            "committed_at",
            "started_at",
            "stopped_at",
        )
        .groupBy("run_id", *PARTITION_KEY)
        .agg(
            last_committed.alias("next_offset"),
            max_by("next_offset", "commit_id").isNull().alias("has_expired"),
        )
    )
    received = (
        range_join(
            messages, run_intervals, ["topic"], "msg_ts", "started_at", "stopped_at"
        )
        .join(materialize_lookup(positions), ["run_id", *PARTITION_KEY], "left")
        .withColumn(
            "is_open",
            col("next_offset").isNull() | (col("msg_offset") >= col("next_offset")),
        )
    )
    counts = (
        count_messages(received, "run_id", "is_open", "has_expired")
        .groupBy("run_id")
        .agg(
            F.sum("messages").alias("messages"),
            sum_if(col("is_open"), "messages").alias("uncommitted"),
            sum_if(~col("is_open") & col("has_expired"), "messages").alias("expired"),
        )
    )
    valid_runs = (
        validate_launches(stopped_runs)
        .filter("is_valid")
        .select("run_id", "group_id", "stop_kind")
    )
    return valid_runs.join(counts, "run_id", "left").fillna(0)


def uncommitted_at_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each run had received but not committed when it stopped or crashed."""
    tables = (
        table.read(spark, data_dir)
        for table in (JOB_RUNS, OFFSET_COMMITS, CAR_MESSAGES)
    )
    return count_uncommitted_at_stop(*tables)
