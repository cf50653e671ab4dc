"""Helpers that prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from roadtally.functions.columns import flatten_struct, unique_column_name


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters use it.

    The optimizer inlines a regular column's expression into every filter on it, which multiplies the
    parsing cost. A generator acts as an optimization barrier, even if it yields a single row.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def with_expensive_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and flatten its fields into columns, replacing any with the same name."""
    temp_column = unique_column_name(rows, "_record")
    return flatten_struct(
        with_costly_column(rows, temp_column, struct_expr), temp_column
    )
