"""The preview that the counting job prints for each batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from roadtally.operators.counts import ranking_order

PREVIEW_ROWS = 10


def show_now(text: str) -> None:
    """Print and flush, since the buffer can take hours to fill when output is redirected to a log file."""
    print(text, flush=True)


def preview_line() -> Column:
    """Format a count as ``(name,total)``."""
    return concat(lit("("), "name", lit(","), col("total").cast("string"), lit(")"))


def format_preview(counts: DataFrame, heading: str) -> str:
    """Format the top counts under a heading, followed by ``...`` if the list is truncated."""
    top_counts = counts.orderBy(*ranking_order()).limit(PREVIEW_ROWS + 1)
    lines = [line for (line,) in top_counts.select(preview_line()).collect()]
    if len(lines) > PREVIEW_ROWS:
        lines[PREVIEW_ROWS] = "..."
    return "\n".join([f"--- {heading} ---", *lines])
