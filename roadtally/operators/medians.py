"""Exact medians of groups that are too large to sort in one task.

A log-scale histogram locates the value range that contains each group's median. It has at most a few
thousand bins, regardless of how widely the values are spread. The range is refined the same way until
it is small enough to sort, which usually takes a single iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, log1p, shiftright, signum

from roadtally.functions.columns import coalesce_zero
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.ordered import preceding_rows_window
from roadtally.storage import materialize

# Ratio of a bin's distance from the histogram origin to its width.
HISTOGRAM_RESOLUTION = 32
# Maximum number of distinct values to sort per group.
SORT_LIMIT = 65_536


def lower_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Compute the lower median of the integer ``value`` column per ``group`` of a materialized table."""
    value_column = col(value)
    values = df.filter(value_column.isNotNull()).select(
        group, value, _bar(value_column).alias("_first_bar")
    )
    bin_aggs = (
        count("*").alias("count"),
        F.min(value).alias("_lowest"),
        F.max(value).alias("_highest"),
    )
    median_rank = shiftright(F.sum("count").over(Window.partitionBy(group)) + 1, 1)
    exceeds_sort_limit = (
        least("count", col("_highest") - col("_lowest") + 1) > SORT_LIMIT
    )

    histogram = (
        values.groupBy(group, "_first_bar")
        .agg(*bin_aggs)
        .withColumn("_rank", median_rank)
    )
    while True:
        median_bins = materialize(_find_bin_at_rank(histogram, group, "_lowest"))
        joined = values.join(broadcast_if_small(median_bins), [group, "_first_bar"])
        candidates = joined.filter(
            value_column.between(col("_lowest"), col("_highest"))
        )
        if median_bins.filter(exceeds_sort_limit).isEmpty():
            break
        histogram = candidates.groupBy(
            group,
            "_first_bar",
            "_rank",
            _bar(value_column - col("_lowest")).alias("_bar"),
        )
        histogram = histogram.agg(*bin_aggs).drop("_bar")
    return _find_bin_at_rank(
        candidates.groupBy(group, "_rank", value).count(), group, value
    ).select(group, value)


def _bar(distance: Column) -> Column:
    return (signum(distance) * log1p(F.abs(distance)) * HISTOGRAM_RESOLUTION).cast(
        "int"
    )


def _find_bin_at_rank(histogram: DataFrame, group: str, order: str) -> DataFrame:
    """Return the bin containing each group's ``_rank``-th row, with ``_rank`` made relative to that bin."""
    rank_in_bin = col("_rank") - coalesce_zero(
        F.sum("count").over(preceding_rows_window([group], order))
    )
    return histogram.withColumn("_rank", rank_in_bin).filter(
        col("_rank").between(1, col("count"))
    )
