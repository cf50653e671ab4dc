"""Replay stored tables as streams, so backfills and tests run the same jobs that read from Kafka."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtally.sources.tables import Table
from roadtally.storage import OwnFolder, is_file, shared_root

DEFAULT_NUM_BATCHES = 3

# Replay rate limit: batch size scales with the cluster, not with the table.
MAX_FILES_PER_CORE = 8
# Below this row count, the overhead of opening a file outweighs the gain in parallelism.
MIN_SLICE_ROWS = 40_000
# The temporary files are read once in full, so dictionary encoding and statistics are not worth the cost.
_SLICE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream a Parquet file or folder in place. Files added to the folder later are also read."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@contextmanager
def replay(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    columns: Sequence[str] = ("*",),
    batches: int = 1,
) -> Iterator[DataFrame]:
    """Stream the selected columns of a whole table in at least ``batches`` batches, given enough rows.

    A table with enough files is read in place. Batches read whole files, so a table with too few is
    first split into temporary files, which are deleted when the ``with`` block exits.
    """
    df = table.read(spark, data_dir).select(*columns)
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(df.inputFiles())
    if num_files >= batches:
        max_files = files_per_batch(num_files, batches, num_cores)
        yield stream_files(spark, table.path(data_dir), table.schema, max_files).select(
            *columns
        )
        return

    temp_folder = OwnFolder(spark, f"{shared_root(spark)}/slices-")
    try:
        writer = df.write.option(
            "maxRecordsPerFile", _rows_per_slice(df.count(), batches, num_cores)
        )
        writer.options(**_SLICE_OPTIONS).parquet(temp_folder.path)
        num_files = len(
            spark.read.schema(df.schema).parquet(temp_folder.path).inputFiles()
        )
        yield stream_files(
            spark,
            temp_folder.path,
            df.schema,
            files_per_batch(num_files, batches, num_cores),
        )
    finally:
        temp_folder.remove()


def files_per_batch(num_files: int, batches: int, num_cores: int) -> int:
    """Return a per-batch file limit that spreads files evenly without leaving the last of ``batches`` empty."""
    max_files = min(math.ceil(num_files / batches), MAX_FILES_PER_CORE * num_cores)
    if batches > 1:
        max_files = min(max_files, (num_files - 1) // (batches - 1))
    return max(max_files, 1)


def _rows_per_slice(num_rows: int, batches: int, num_cores: int) -> int:
    rows_per_batch = max(num_rows // batches, 1)
    slices_per_batch = min(max(rows_per_batch // MIN_SLICE_ROWS, 1), num_cores)
    return math.ceil(rows_per_batch / slices_per_batch)
