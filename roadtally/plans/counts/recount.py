"""Recompute counts from the echo job's text files when the source messages are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from roadtally.functions.lines import strip_echo_prefix
from roadtally.operators.counts import count_names
from roadtally.operators.messages import filter_named, rejects


def count_echoed(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the names in echoed lines. Lines missing the prefix or a name are written to ``quarantine_path``."""
    messages = lines.withColumn("msg_value", strip_echo_prefix("line"))
    reason = when(col("msg_value").isNull(), "no_prefix").otherwise(col("reason"))
    rejects(messages).select("line", reason.alias("reason")).write.parquet(
        quarantine_path
    )
    return count_names(filter_named(messages))
