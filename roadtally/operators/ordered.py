"""Running aggregates over ordered groups that are too large for one task.

A window function sorts each group in a single task, which fails when the data is heavily skewed toward
one partition or sender. This module splits each group into consecutive blocks. Each block is sorted
independently, with one carry-in row holding the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from roadtally.functions.columns import ColumnOrName, as_column
from roadtally.storage import materialize


def preceding_rows_window(keys: Sequence[str], *order: ColumnOrName) -> WindowSpec:
    """Return a window over all preceding rows in a group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding(
    df: DataFrame,
    alias: str,
    agg_func: Callable[[str], Column],
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: ColumnOrName,
    descending: bool = False,
) -> DataFrame:
    """Add ``alias``, the aggregate of ``value`` over the group's preceding rows, or null if there are none.

    ``agg_func`` must be able to merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    ``block`` must be non-decreasing in ``order``. With ``descending``, the following rows are aggregated.
    """
    direction = desc if descending else asc
    data_rows = df.withColumns(
        {"_block": as_column(block), alias: as_column(value), "_own": lit(True)}
    )
    carry_in_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(agg_func(alias).alias(alias))
        .withColumn(
            alias,
            agg_func(alias).over(preceding_rows_window(keys, direction("_block"))),
        )
        .withColumn("_own", lit(False))
    )
    block_window = preceding_rows_window(
        [*keys, "_block"], "_own", *map(direction, order)
    )
    return (
        data_rows.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn(alias, agg_func(alias).over(block_window))
        .filter("_own")
        .drop("_block", "_own")
    )


def with_range_block(df: DataFrame, *order: str) -> DataFrame:
    """Add a ``block`` column that range-partitions the rows evenly, regardless of their distribution.

    Spark samples the range boundaries, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )
