"""Batch interval sizing: shorter intervals publish more records, longer ones hold more rows per batch."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, unix_seconds

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import floor_div
from roadtally.operators.counts import add_totals, count_per_interval
from roadtally.operators.messages import with_name
from roadtally.sources.tables import CAR_MESSAGES

INTERVAL_CHOICES_SEC = (10, BATCH_SECONDS, 60, 300)


def compare_intervals(
    messages: DataFrame, intervals_sec: Sequence[int] = INTERVAL_CHOICES_SEC
) -> DataFrame:
    """Return the non-empty batch count, peak batch size and published record counts for each batch interval.

    Messages are counted once, at the greatest common divisor of the intervals, and then rolled up.
    """
    base_counts = count_per_interval(with_name(messages), math.gcd(*intervals_sec))
    batch = floor_div(unix_seconds("interval_start"), col("interval_sec"))
    batched = base_counts.withColumn(
        "interval_sec", explode(lit(list(intervals_sec)))
    ).withColumn("batch", batch)
    return (
        add_totals(batched.drop("interval_start"))
        .groupBy("interval_sec", "batch")
        .agg(F.sum("total").alias("rows"), count("name").alias("records"))
        .groupBy("interval_sec")
        .agg(
            count("*").alias("batches"),
            F.max("rows").alias("peak_rows"),
            F.sum("records").alias("records"),
            F.max("records").alias("peak_records"),
        )
    )


def batch_interval_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four batch intervals by peak batch size and the number of records they would publish."""
    return compare_intervals(CAR_MESSAGES.read(spark, data_dir))
