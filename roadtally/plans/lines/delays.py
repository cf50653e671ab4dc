"""Arrival delays, and the late data that a watermark would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
)

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import sum_if
from roadtally.functions.times import add_seconds, elapsed_ms, period_number, utc_day
from roadtally.operators.messages import filter_named_and_timed
from roadtally.operators.ordered import preceding_rows_window
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import materialize

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ALLOWED_LATENESS_SEC = (30, 600, 3600, 86400)


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate quantiles of arrival time minus event time, per topic and arrival day."""
    delay = elapsed_ms("event_time", "msg_ts")
    estimates = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_named_and_timed(messages)
        .groupBy("topic", utc_day("msg_ts").alias("arrival_day"))
        .agg(count("*").alias("timed_rows"), estimates.alias("estimates"))
        .withColumns(
            {column: col("estimates")[i] for i, column in enumerate(DELAY_QUANTILES)}
        )
        .drop("estimates")
    )


def count_late_events(
    messages: DataFrame, thresholds_sec: Sequence[int] = ALLOWED_LATENESS_SEC
) -> DataFrame:
    """Count the events that would arrive behind the watermark, per topic and allowed lateness.

    A batch's watermark is based on the maximum event time in the topic's earlier batches. Event times
    are capped at arrival time for this purpose, so clock skew cannot push the watermark into the future.
    """
    batch = period_number("msg_ts", BATCH_SECONDS).alias("batch")
    arrivals = materialize(
        filter_named_and_timed(messages)
        .groupBy("topic", batch, "event_time")
        .agg(
            count("*").alias("lines"),
            F.max(least("event_time", "msg_ts")).alias("progress"),
        )
    )
    # Each window partition has one row per batch, regardless of the topic's message volume.
    watermarks = (
        arrivals.groupBy("topic", "batch")
        .agg(F.max("progress").alias("progress"))
        .select(
            "topic",
            "batch",
            F.max("progress")
            .over(preceding_rows_window(["topic"], "batch"))
            .alias("mark"),
        )
    )
    lateness_stats = [
        struct(
            lit(allowed_sec).alias("allowed_sec"),
            F.sum("lines").alias("timed_rows"),
            sum_if(add_seconds("event_time", allowed_sec) < col("mark"), "lines").alias(
                "late_rows"
            ),
        )
        for allowed_sec in thresholds_sec
    ]
    return (
        arrivals.join(watermarks, ["topic", "batch"])
        .groupBy("topic")
        .agg(array(*lateness_stats).alias("losses"))
        .select("topic", inline("losses"))
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from event time to broker arrival, per topic and day."""
    return delay_quantiles(CAR_MESSAGES.read(spark, data_dir))


def late_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that each of four watermark delays would drop, to help choose one per topic."""
    return count_late_events(CAR_MESSAGES.read(spark, data_dir))
