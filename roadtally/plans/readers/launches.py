"""Count the messages received by each job run and those missed during downtime."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from roadtally.functions.columns import sum_if
from roadtally.operators.counts import count_names
from roadtally.operators.joins import range_join
from roadtally.operators.messages import with_name
from roadtally.operators.offsets import count_messages
from roadtally.sources.tables import CAR_MESSAGES, JOB_RUNS


def validate_launches(runs: DataFrame) -> DataFrame:
    """Add ``topics``, ``is_valid`` and ``publishes`` to each run, following the rules of ``JobConfig``."""
    topics = transform(
        split(coalesce("read_topics", lit("")), ","), lambda topic: trim(topic)
    )
    has_write_topic = coalesce(col("write_topic").rlike(r"(?U)\S"), lit(False))
    return (
        runs.withColumn("topics", array_distinct(array_remove(topics, "")))
        .withColumn("is_valid", (size("topics") > 0) & (col("interval_sec") > 0))
        .withColumn(
            "publishes",
            col("is_valid") & (col("job_kind") == "count") & has_write_topic,
        )
    )


def subscriptions(runs: DataFrame) -> DataFrame:
    """Return one row per valid run and subscribed topic, with the run's start and stop times."""
    valid_runs = validate_launches(runs).filter("is_valid")
    return valid_runs.select(
        "run_id",
        "group_id",
        explode("topics").alias("topic"),
        "started_at",
        "stopped_at",
    )


def count_received_by_launch(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the rows and names that arrived on each run's topics while it was active."""
    received = range_join(
        with_name(messages),
        subscriptions(runs),
        ["topic"],
        "msg_ts",
        "started_at",
        "stopped_at",
    )
    counts = (
        count_names(received, "run_id")
        .groupBy("run_id")
        .agg(
            F.sum("total").alias("messages"),
            sum_if(col("name").isNotNull(), "total").alias("named"),
            count("name").alias("distinct_names"),
        )
    )
    run_flags = validate_launches(runs).select("run_id", "is_valid", "publishes")
    return run_flags.join(counts, "run_id", "left").fillna(0)


def compute_coverage_intervals(runs: DataFrame) -> DataFrame:
    """Split the timeline into intervals with a constant number of active runs (``running``) per group and topic.

    The first interval has a null ``since`` and the last a null ``until``.
    """

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("since"), lit(delta).alias("step"))

    started_at = col("started_at")
    stopped_at = col("stopped_at")
    initial_event = make_event(lit(None).cast("timestamp"), 0)
    events = (
        when(stopped_at.isNull(), array(initial_event, make_event(started_at, 1)))
        .when(
            started_at < stopped_at,
            array(initial_event, make_event(started_at, 1), make_event(stopped_at, -1)),
        )
        .otherwise(array(initial_event))
    )
    window = Window.partitionBy("group_id", "topic").orderBy("since")
    return (
        subscriptions(runs)
        .select("group_id", "topic", inline(events))
        .groupBy("group_id", "topic", "since")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"until": lead("since").over(window), "running": F.sum("step").over(window)}
        )
        .drop("step")
    )


def count_missed_and_overlapping(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Count all messages, those received by no run and those received by multiple runs, per group and topic."""
    keys = ["group_id", "topic"]
    with_coverage = range_join(
        messages,
        compute_coverage_intervals(runs),
        ["topic"],
        "msg_ts",
        "since",
        "until",
    )
    counts = (
        count_messages(with_coverage, *keys, "running")
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            sum_if(col("running") == 0, "messages").alias("missed"),
            sum_if(col("running") > 1, "messages").alias("overlapped"),
        )
    )
    return (
        subscriptions(runs)
        .select(*keys)
        .distinct()
        .join(counts, keys, "left")
        .fillna(0)
    )


def subscribed_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's arguments and count the messages and names it received."""
    return count_received_by_launch(
        JOB_RUNS.read(spark, data_dir), CAR_MESSAGES.read(spark, data_dir)
    )


def downtime_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages lost between runs or consumed by overlapping runs, per consumer group."""
    return count_missed_and_overlapping(
        JOB_RUNS.read(spark, data_dir), CAR_MESSAGES.read(spark, data_dir)
    )
