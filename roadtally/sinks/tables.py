"""Parquet tables that stay consistent when a write fails partway or is retried.

Nothing is overwritten. Every write is numbered and goes to its own folder,
``<table>/<label>=<number>_<random>``, and is committed once Spark writes the ``_SUCCESS``
marker there. Readers ignore uncommitted attempts, and writers skip numbers that are already committed.
No atomic rename is needed, so this also works on object stores. A table supports one writer at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from roadtally.storage import (
    OwnFolder,
    as_schema,
    cached,
    find_paths,
    folder_bytes,
    make_folder,
    partition_value,
    read_folders,
)

Combine = Callable[[DataFrame], DataFrame]

# Number of recent versions retained for long-running readers.
KEPT_VERSIONS = 20
# Parquet skips data page by page, so a table that is read in small ranges gets small pages.
SORTED_PAGE_ROWS = 2048

# Maps each table path to the folders of its committed writes, keyed by write number.
Listings = dict[str, dict[int, str]]
_listings: ContextVar[Listings | None] = ContextVar("listings", default=None)


class LostProgressError(RuntimeError):
    """Raised when a job's batch ids go back further than a replay of the last batch. Continuing would skip input."""

    def __init__(self, reason: str):
        super().__init__(f"{reason}; restore the checkpoint or use a new folder")


@contextmanager
def as_only_writer(listings: Listings) -> Iterator[None]:
    """Cache each table's folder listing in ``listings`` for the duration of the block.

    A running job is the only writer of its tables, so only its own writes can change them. Its batches
    therefore don't need to relist the growing set of folders.
    """
    token = _listings.set(listings)
    try:
        yield
    finally:
        _listings.reset(token)


class _NumberedWriteTable:
    label: str
    order: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        # Only folders written by this instance are ever deleted.
        self._written_here: dict[int, OwnFolder] = {}

    def bytes_written(self, numbers: Iterable[int]) -> int:
        """Return the total file size of the given committed writes."""
        return sum(
            folder_bytes(self.spark, folder) for folder in self._folders(numbers)
        )

    def _finished(self) -> dict[int, str]:
        """Return the folder of each committed write, ordered by write number."""
        listings = _listings.get()
        if listings is None:
            return self._list_finished()
        if self.path not in listings:
            listings[self.path] = self._list_finished()
        return listings[self.path]

    def _list_finished(self) -> dict[int, str]:
        markers = find_paths(self.spark, f"{self.path}/{self.label}=*_*/_SUCCESS")
        folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return dict(
            sorted(
                (int(partition_value(folder).partition("_")[0]), folder)
                for folder in folders
            )
        )

    def _remembered(self) -> dict[int, str]:
        return (_listings.get() or {}).get(self.path, {})

    def _folders(self, numbers: Iterable[int]) -> list[str]:
        committed = self._finished()
        return [committed[number] for number in numbers]

    def _new_attempt(self, number: int) -> OwnFolder:
        return OwnFolder(self.spark, f"{self.path}/{self.label}={number}_")

    def _write(
        self, df: DataFrame, number: int, attempt: OwnFolder, *partition_by: str
    ) -> None:
        writer = (
            df.select(*self.schema.names)
            .write.mode("append")
            .partitionBy(*partition_by)
        )
        if self.order:
            writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(attempt.path)
        self._written_here[number] = attempt
        self._remembered()[number] = attempt.path

    def _retire(self, number: int) -> None:
        self._remembered().pop(number, None)
        self._written_here.pop(number).remove()

    def _read(self, folders: Iterable[str], *extra_columns: Column) -> DataFrame:
        schema = StructType([*self.schema.fields]).add(self.label, "string")
        return read_folders(self.spark, self.path, list(folders), schema).select(
            *self.schema.names, *extra_columns
        )


class BatchTable(_NumberedWriteTable):
    """An append-only table that holds the rows of each batch exactly once."""

    label = "batch"
    partition_by: Sequence[str] = ()

    @property
    def batch_ids(self) -> list[int]:
        return list(self._finished())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Replaying the last batch is a no-op."""
        committed = self._finished()
        if batch_id not in committed:
            self._write(df, batch_id, self._new_attempt(batch_id), *self.partition_by)
        elif batch_id + 1 in committed:
            raise LostProgressError(
                f"{self.path} already holds batches after {batch_id}"
            )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch or all batches, adding a ``batch_id`` column."""
        batch_id_column = (
            substring_index(self.label, "_", 1).cast("long").alias("batch_id")
        )
        committed = self._finished()
        selected_ids = (
            committed.keys() if batch_id is None else committed.keys() & {batch_id}
        )
        return self._read(
            (committed[number] for number in selected_ids), batch_id_column
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given committed batches without adding a ``batch_id`` column."""
        return self._read(self._folders(batch_ids))

    def retire_batches_before(self, batch_id: int) -> None:
        """Delete the batches before ``batch_id`` that this instance appended. Batches from other runs are kept."""
        for expired_id in [
            number for number in self._written_here if number < batch_id
        ]:
            self._retire(expired_id)


@dataclass(frozen=True)
class SplitOutput:
    """A single output table of a :class:`SplitTables`."""

    tables: BatchTable
    name: str
    columns: Sequence[str]

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Like :meth:`BatchTable.read`. Partition pruning skips the files of the other outputs."""
        return (
            self.tables.read(batch_id)
            .filter(col("output") == self.name)
            .select(*self.columns, "batch_id")
        )


class SplitTables(BatchTable):
    """Append-only tables populated by a single write, with each row routed by its ``output`` column.

    Each batch is read once regardless of the number of outputs, and is committed to all of them atomically.
    """

    partition_by = ("output",)

    def output(self, name: str, columns: Sequence[str]) -> SplitOutput:
        return SplitOutput(self, name, columns)


class _VersionedTable(_NumberedWriteTable):
    """A table whose rows are replaced by writes with increasing version numbers, such as batch ids."""

    label = "version"

    @property
    def version(self) -> int | None:
        return max(self._finished(), default=None)

    @property
    def next_version(self) -> int:
        return max(self._finished(), default=-1) + 1

    def has_reached(self, version: int) -> bool:
        return any(
            committed_version >= version for committed_version in self._finished()
        )

    def versions(self, as_of: int | None = None) -> list[int]:
        """Return the committed versions up to and including ``as_of``, oldest first."""
        return list(self._version_folders(as_of))

    def _version_folders(self, as_of: int | None) -> dict[int, str]:
        return {
            version: folder
            for version, folder in self._finished().items()
            if as_of is None or version <= as_of
        }

    def _versions_in_use(self, as_of: int) -> set[int]:
        raise NotImplementedError

    def _retire_old_versions(self) -> None:
        written = list(self._written_here)
        if len(written) > KEPT_VERSIONS:
            for expired_version in set(
                written[:-KEPT_VERSIONS]
            ) - self._versions_in_use(written[-KEPT_VERSIONS]):
                self._retire(expired_version)


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot."""

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._read(list(self._version_folders(as_of).values())[-1:])

    def replace(self, df: DataFrame, version: int) -> None:
        if self.has_reached(version):
            return
        self._write(df, version, self._new_attempt(version))
        self._retire_old_versions()

    def merge(self, changes: DataFrame, version: int, combine: Combine) -> None:
        """Upsert ``changes``. ``combine`` receives their union with the stored rows and returns one row per key."""
        self.replace(combine(changes.unionByName(self.read())), version)

    def _versions_in_use(self, as_of: int) -> set[int]:
        return {as_of}


class DailyTable(_VersionedTable):
    """A table partitioned by a date column. Each version replaces only the partitions it contains.

    With an ``order``, each partition is stored sorted, so filters on those columns can skip most of its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.day_column, self.order = day_column, order
        # Committed versions are immutable, so their partition listings are cached.
        self._days_in: dict[str, list[str]] = {}

    def days(self, as_of: int | None = None) -> dict[date, int]:
        """Map each day to the latest version that wrote it."""
        return {day: version for day, (version, _) in self._day_folders(as_of).items()}

    def days_written_by(self, version: int) -> list[date]:
        return [
            day
            for day, day_version in self.days(version).items()
            if day_version == version
        ]

    def read(
        self, days: Iterable[date] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given days, or all days. Files in other partitions are not listed."""
        folders = self._day_folders(as_of)
        selected_days = folders.keys() if days is None else folders.keys() & set(days)
        return self._read(folders[day][1] for day in sorted(selected_days))

    def replace(self, df: DataFrame, version: int, days: Iterable[date] = ()) -> None:
        """Replace the partitions present in ``df``, plus those in ``days`` even if that leaves them empty."""
        if self.has_reached(version):
            return
        attempt = self._new_attempt(version)
        for day in days:
            make_folder(self.spark, f"{attempt.path}/{self.day_column}={day}")
        # Both branches coalesce small days into few files and split a large day across many tasks.
        if self.order:
            sort_columns = self.day_column, *self.order
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        else:
            df = df.hint("rebalance", self.day_column)
        self._write(df, version, attempt, self.day_column)
        self._retire_old_versions()

    def merge(self, changes: DataFrame, version: int, combine: Combine) -> None:
        """Upsert into the partitions affected by ``changes``; see :meth:`SnapshotTable.merge`."""
        if self.has_reached(version):
            return
        if self.version is None:
            self.replace(combine(changes), version)
            return
        with cached(combine(changes)) as reduced:
            days = [
                day for (day,) in reduced.select(self.day_column).distinct().collect()
            ]
            self.replace(combine(reduced.unionByName(self.read(days))), version)

    def superseded_folders(self) -> list[str]:
        """Return partition folders replaced by a later version. Deleting them affects only ``as_of`` reads."""
        current = {folder for _, folder in self._day_folders(None).values()}
        return [
            folder
            for folders in self._days_in.values()
            for folder in folders
            if folder not in current
        ]

    def purge(self) -> None:
        """Immediately delete the superseded partitions this instance wrote. Those from other runs are kept."""
        latest_version_by_day = self.days()
        for version, folder in self._written_here.items():
            for day in self.days_written_by(version):
                if latest_version_by_day[day] > version:
                    folder.remove(f"{self.day_column}={day}")
        self._days_in = {}

    def _day_folders(self, as_of: int | None) -> dict[date, tuple[int, str]]:
        version_folders = self._version_folders(None)
        self._days_in = {
            folder: self._days_in.get(folder)
            or find_paths(self.spark, f"{folder}/{self.day_column}=*")
            for folder in version_folders.values()
        }
        return {
            date.fromisoformat(partition_value(day_folder)): (version, day_folder)
            for version, folder in version_folders.items()
            if as_of is None or version <= as_of
            for day_folder in self._days_in[folder]
        }

    def _versions_in_use(self, as_of: int) -> set[int]:
        return set(self.days(as_of).values())
