"""Name count aggregations. Spark's map-side partial aggregation means a hot name adds no shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, row_number, struct, when

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import ColumnOrName
from roadtally.functions.times import floor_time


def count_names(lines: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count rows per ``keys`` and name, as ``total``."""
    return lines.groupBy(*keys, "name").agg(F.count("*").alias("total"))


def count_per_interval(
    lines: DataFrame, seconds: int = BATCH_SECONDS, time_column: str = "msg_ts"
) -> DataFrame:
    """Count names per epoch-aligned tumbling window, matching the output of batches of that duration."""
    return count_names(lines, floor_time(time_column, seconds).alias("interval_start"))


def count_or_quarantine(
    df: DataFrame,
    is_valid: Column,
    keys: Sequence[str],
    quarantine_columns: Sequence[str],
) -> DataFrame:
    """Count valid rows and quarantine invalid rows in a single scan of ``df``.

    Valid rows are aggregated into a ``total`` per ``keys``. Invalid rows are grouped by
    ``quarantine_columns`` and counted as ``copies``, so duplicates of a bad message produce one row.
    Columns that don't apply to a row's category are null.
    """
    count = col("count")
    is_quarantined = col("_aside").isNotNull()
    grouped = df.groupBy(
        *(when(is_valid, col(key)).alias(key) for key in keys),
        when(~is_valid, struct(*quarantine_columns)).alias("_aside")
    )
    unpacked = {column: col("_aside")[column] for column in quarantine_columns}
    unpacked |= {
        key: coalesce(key, unpacked[key]) for key in keys if key in quarantine_columns
    }
    count_columns = {
        "total": when(~is_quarantined, count),
        "copies": when(is_quarantined, count),
    }
    return grouped.count().withColumns(unpacked | count_columns).drop("_aside", "count")


def add_totals(counts: DataFrame) -> DataFrame:
    """Sum ``total``, grouping by all other columns."""
    keys = [column for column in counts.columns if column != "total"]
    return counts.groupBy(*keys).agg(F.sum("total").alias("total"))


def ranking_order() -> list[Column]:
    """Return the sort order for all rankings: total descending, then name in code point order."""
    return [desc("total"), asc("name")]


def top_names(counts: DataFrame, group_column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` names per group, with their 1-based rank as ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    """
    rank = row_number().over(Window.partitionBy(group_column).orderBy(*ranking_order()))
    return counts.withColumn("place", rank).filter(col("place") <= limit)
