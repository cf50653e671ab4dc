"""Aggregations that select the latest row or timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, timestamp_micros, unix_micros


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order, *value_columns)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def latest_time(df: DataFrame, time_column: str) -> Column:
    """Return the maximum timestamp of a materialized table as a literal, so scans can use it to skip files."""
    micros = df.agg(unix_micros(F.max(time_column))).first()[0]
    return timestamp_micros(lit(micros).cast("long"))
