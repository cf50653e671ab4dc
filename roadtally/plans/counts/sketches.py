"""Approximate distinct counts of names and senders, using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from roadtally.functions.times import utc_day
from roadtally.operators.messages import with_name, with_sender
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import new_folder, store

# 2 ** 15 registers: at most 32 KiB per sketch, for a standard error of 0.6%.
SKETCH_LG_REGISTERS = 15


def _hll_sketch(column: str) -> Column:
    # Sketches ignore the empty string, which is a valid name, so append a suffix to have it counted.
    return hll_sketch_agg(concat(column, lit(".")).cast("binary"), SKETCH_LG_REGISTERS)


def daily_sketches(messages: DataFrame) -> DataFrame:
    """Return the row count and the name and sender sketches per topic and arrival day."""
    return (
        with_sender(with_name(messages))
        .groupBy("topic", utc_day("msg_ts").alias("arrival_day"))
        .agg(
            count("*").alias("row_count"),
            _hll_sketch("name").alias("names"),
            _hll_sketch("sender").alias("senders"),
        )
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`daily_sketches` into distinct count estimates per topic and day, per topic and overall."""
    grain = when(grouping("topic") == 1, "all").when(
        grouping("arrival_day") == 1, "topic"
    )
    estimates = sketches.rollup("topic", "arrival_day").agg(
        grain.otherwise("topic_day").alias("grain"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("names")).alias("distinct_names"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("distinct_senders"),
    )
    return estimates.select(
        "grain",
        "topic",
        "arrival_day",
        "row_count",
        "distinct_names",
        "distinct_senders",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small sketch per topic and day, and estimate distinct names and senders from them."""
    sketches = daily_sketches(CAR_MESSAGES.read(spark, data_dir))
    return estimate_distinct(store(sketches, new_folder(spark, "daily_sketches")))
