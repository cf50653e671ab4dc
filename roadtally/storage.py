"""Storage utilities for the cluster's shared file system."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadtally.session import temporary_settings

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Folders of the intermediate tables written in the innermost ``temporary_steps`` block.
_step_folders: ContextVar[list["OwnFolder"] | None] = ContextVar("steps", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset and gets a temporary folder. On a cluster such a folder
    would exist on one machine alone, so there the missing setting is an error.
    """
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtally-"))
    return sc.getCheckpointDir()


def persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a path that is stable across processes. Requires ``spark.checkpoint.dir``, with no temporary fallback."""
    if not spark.conf.get(CHECKPOINT_DIR_SETTING, None):
        raise ValueError(
            f"{CHECKPOINT_DIR_SETTING} is not set, so nothing could be kept beyond this process"
        )
    return f"{shared_root(spark)}/{name}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate lineage by writing to shared storage, which survives executor loss."""
    return _store_step(rows, _step_folders.get())


def _store_step(rows: DataFrame, step_folders: list["OwnFolder"] | None) -> DataFrame:
    folder = OwnFolder(rows.sparkSession, f"{shared_root(rows.sparkSession)}/step-")
    if step_folders is not None:
        step_folders.append(folder)
    # Upstream shuffle files are no longer needed once the table is written.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return store(rows, folder.path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the intermediate tables that :func:`materialize` wrote inside the ``with`` block."""
    step_folders: list[OwnFolder] = []
    token = _step_folders.set(step_folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in step_folders:
            folder.remove()


def stores_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @functools.wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_step_folders = _step_folders.get()
        with temporary_steps():
            return _store_step(function(*args, **kwargs), outer_step_folders)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_folders(
    spark: SparkSession,
    table_path: str,
    folders: Sequence[str],
    schema: StructType | str,
) -> DataFrame:
    """Read zero or more partition folders of a Parquet table without listing the others."""
    if folders:
        return (
            spark.read.schema(schema).option("basePath", table_path).parquet(*folders)
        )
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in as_schema(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


def partition_value(folder: str) -> str:
    """Extract the partition value from a ``column=value`` folder name."""
    return folder.rpartition("=")[2]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


class OwnFolder:
    """A managed folder with a unique random name. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}{uuid.uuid4().hex}"

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or one of its immediate subfolders."""
        if "/" in subfolder or subfolder == "..":
            raise ValueError(f"{subfolder} is not the name of a subfolder")
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self.path}/{subfolder}"
        )
        file_system.delete(hadoop_path, True)
