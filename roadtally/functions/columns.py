"""General-purpose helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(number: ColumnOrName, step: Column | int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return as_column(number) - pmod(as_column(number), lit(step))


def floor_div(number: ColumnOrName, divisor: Column | int) -> Column:
    """Divide, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", floor_to(number, divisor), lit(divisor))


def coalesce_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def sum_if(condition: Column, number: ColumnOrName) -> Column:
    """Sum ``number`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(number)).otherwise(0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)
