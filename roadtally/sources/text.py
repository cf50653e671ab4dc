"""Text file source."""

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per ``line``, splitting on line feeds only and preserving carriage returns."""
    return spark.read.text(path, lineSep="\n").toDF("line")
