"""Detect periods in which an output topic received no messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit

from roadtally.config import BATCH_SECONDS
from roadtally.functions.times import period_number, period_start
from roadtally.sources.tables import COUNT_MESSAGES, JOB_RUNS


def find_publishing_gaps(
    messages: DataFrame, interval_sec: int = BATCH_SECONDS
) -> DataFrame:
    """Return each range of empty intervals between two non-empty intervals, per topic.

    The window processes one row per topic and interval, regardless of message volume.
    """
    active_intervals = messages.select(
        "topic", period_number("msg_ts", interval_sec).alias("interval")
    ).distinct()
    first_empty = (
        lag("interval").over(Window.partitionBy("topic").orderBy("interval")) + 1
    )
    return active_intervals.select(
        "topic",
        period_start(first_empty, interval_sec).alias("gap_start"),
        period_start("interval", interval_sec).alias("gap_end"),
        (col("interval") - first_empty).alias("missed_batches"),
    ).filter(col("missed_batches") > 0)


def with_job_status(gaps: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``job_was_up``: whether a single count job run for the topic covered the entire gap.

    Runs and gaps are unioned and ordered by start time. A gap is covered if and only if a run started by
    then is still active, or the running maximum of the stop times is at or after the gap's end.
    """
    count_job_runs = runs.filter(col("job_kind") == "count").select(
        col("write_topic").alias("topic"),
        col("started_at").alias("gap_start"),
        "stopped_at",
        col("stopped_at").isNull().alias("still_running"),
    )
    window = Window.partitionBy("topic").orderBy("gap_start")
    is_covered = F.max("still_running").over(window) | (
        F.max("stopped_at").over(window) >= col("gap_end")
    )
    return (
        gaps.unionByName(count_job_runs, allowMissingColumns=True)
        .select(*gaps.columns, coalesce(is_covered, lit(False)).alias("job_was_up"))
        .filter(col("gap_end").isNotNull())
    )


def publish_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each output topic's publishing gaps and distinguish those with a running job from outages."""
    return with_job_status(
        find_publishing_gaps(COUNT_MESSAGES.read(spark, data_dir)),
        JOB_RUNS.read(spark, data_dir),
    )
