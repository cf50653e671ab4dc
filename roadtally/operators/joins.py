"""Joins between large message tables and lookup tables that are usually, but not always, small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadtally.functions.columns import (
    floor_div,
    coalesce_zero,
    flatten_struct,
    unique_column_name,
)
from roadtally.functions.text import byte_length
from roadtally.storage import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 16
SPAN_BUCKETS = 128
HOT_KEY_SHARE = 0.001
HOT_KEY_SALTS = 256


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from its actual contents."""
    row_bytes = sum(
        _estimate_value_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    return rows.agg(F.sum(lit(row_bytes))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, MapType):
        raise TypeError(
            f"the size of a column of type {kind.simpleString()} can't be measured"
        )
    if isinstance(kind, ArrayType):
        zero = lit(0).cast("long")
        element_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
        return BYTES_PER_FIELD + coalesce_zero(element_bytes)
    if isinstance(kind, StructType):
        return BYTES_PER_FIELD + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, StringType | BinaryType):
        return BYTES_PER_FIELD + byte_length(value)
    return BYTES_PER_FIELD


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it is within the size limit; otherwise hint a sort-merge join.

    A materialized table feeds the shuffle join directly, which is the plan shape that adaptive query
    execution (AQE) needs to split skewed keys on the other side across tasks.
    """
    return (
        broadcast(side)
        if estimate_size_bytes(side) <= BROADCAST_LIMIT_BYTES
        else side.hint("merge")
    )


def materialize_lookup(side: DataFrame) -> DataFrame:
    """Materialize a computed lookup table, then apply :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(side))


def look_up(
    rows: DataFrame, key: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup ``table``, matching the ``key`` expression to its ``key`` column.

    Adds the table's other columns, replacing any with the same name. ``how`` is ``left`` or
    ``inner``. Use a struct as the join key for null-safe matching.

    Small tables are broadcast. Otherwise, hot keys (over 0.1% of ``rows``) are detected in one pass,
    and each is salted across 256 tasks.
    """
    key_column, salt_column, match_column = (
        unique_column_name(rows, name) for name in ("_key", "_salt", "_found")
    )
    keyed = rows.withColumn(key_column, key)
    lookup = table.select(
        col("key").alias(key_column),
        struct(*table.drop("key").columns).alias(match_column),
    )
    if estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES:
        return flatten_struct(
            keyed.join(broadcast(lookup), key_column, how).drop(key_column),
            match_column,
        )
    key_hash = xxhash64(key_column)
    hot_key_hashes = (
        keyed.select(key_hash.alias("digest"))
        .freqItems(["digest"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = when(key_hash.isin(hot_key_hashes), HOT_KEY_SALTS).otherwise(1)
    keyed = keyed.withColumn(salt_column, spark_partition_id() % num_salts)
    lookup = lookup.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1)))
    return flatten_struct(
        keyed.join(lookup.hint("merge"), [key_column, salt_column], how).drop(
            key_column, salt_column
        ),
        match_column,
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join points to intervals on ``keys`` where ``start <= time < end``.

    A null ``start`` or ``end`` is unbounded. Intervals are exploded into every time bucket they overlap,
    so a point is compared only with nearby intervals instead of all intervals for its keys. The buckets
    cover the intervals' overall time range; times outside it are clamped to the first or last bucket.
    """
    bounds = unix_seconds(start), unix_seconds(end)
    earliest, latest = intervals.agg(
        coalesce_zero(F.min(least(*bounds))), coalesce_zero(F.max(greatest(*bounds)))
    ).first()

    def to_bucket(column: str, if_null: int = earliest) -> Column:
        epoch_seconds = coalesce(unix_seconds(column), lit(if_null))
        clamped = least(greatest(epoch_seconds, lit(earliest)), lit(latest))
        return floor_div(clamped - earliest, (latest - earliest) // SPAN_BUCKETS + 1)

    first_bucket = to_bucket(start)
    last_bucket = to_bucket(end, if_null=latest)
    buckets = when(first_bucket <= last_bucket, sequence(first_bucket, last_bucket))
    at_or_after_start = col(start).isNull() | (col(start) <= col(time))
    before_end = col(end).isNull() | (col(time) < col(end))
    return (
        points.withColumn("_bucket", to_bucket(time))
        .join(
            materialize_lookup(intervals.withColumn("_bucket", explode(buckets))),
            [*keys, "_bucket"],
        )
        .filter(at_or_after_start & before_end)
        .drop("_bucket")
    )
