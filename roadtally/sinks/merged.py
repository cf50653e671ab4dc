"""A table that a stream's batches are upserted into."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadtally.sinks.tables import (
    BatchTable,
    Combine,
    DailyTable,
    LostProgressError,
    SnapshotTable,
)

# Rewrites up to this size run on every batch.
CHEAP_REWRITE_BYTES = 256 * 1024 * 1024
# A larger rewrite is deferred until pending changes reach this fraction of its size, or this many batches.
WORTHWHILE_SHARE = 0.25
MAX_WAITING_BATCHES = 120


class MergedTable:
    """A table holding the result of ``combine`` over all batches so far, with each batch applied exactly once.

    ``combine`` must reduce any mix of new and stored rows to rows with the same columns, regardless of row
    order. With a ``day_column``, a batch incurs no cost for the partitions it doesn't touch.

    Parquet files are immutable, so an upsert requires a rewrite. Once rewrites become expensive, small
    batches are staged separately and merged in together; merge-on-read still makes them visible immediately.
    The work per batch therefore scales with the batch size rather than the table size.

    Setting ``order`` sorts each partition, for tables that batches use for small range lookups. A rewrite
    would dominate the cost of such a batch, so changes are staged however small the table is.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Combine,
        day_column: str | None = None,
        order: Sequence[str] = (),
    ):
        table_args = spark, f"{path}/merged", schema
        self._merged = (
            DailyTable(*table_args, day_column, order)
            if day_column
            else SnapshotTable(*table_args)
        )
        self._waiting = BatchTable(spark, f"{path}/waiting", schema)
        self._combine = combine
        self._day_column = day_column

    @property
    def next_batch_id(self) -> int:
        return max(
            self._merged.next_version, max(self._waiting.batch_ids, default=-1) + 1
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes. Replaying the last batch is a no-op."""
        last_batch_id = self.next_batch_id - 1
        if batch_id < last_batch_id:
            raise LostProgressError(
                f"{self._merged.path} already holds batches after {batch_id}"
            )
        if batch_id == last_batch_id:
            return
        pending_ids = self._waiting_batches(as_of=batch_id)
        if not self._is_rewrite_due(pending_ids):
            self._waiting.append(self._combine(changes), batch_id)
            return
        if pending_ids:
            changes = changes.unionByName(self._waiting.read_batches(pending_ids))
        # Keep the batches merged by this rewrite until the next one, as in-flight readers may still need them.
        first_unmerged_id = self._merged.next_version
        self._merged.merge(changes, batch_id, self._combine)
        self._waiting.retire_batches_before(first_unmerged_id)

    def read(
        self,
        days: Collection[date] | None = None,
        as_of: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the given days or the whole table, either in its current state or as of batch ``as_of``.

        ``narrow`` filters rows by key. It runs before ``combine``, so only matching rows are shuffled.
        """
        as_of = self.next_batch_id - 1 if as_of is None else as_of
        merged = (
            self._merged.read(as_of=as_of)
            if days is None
            else self._merged.read(days, as_of)
        )
        pending_ids = self._waiting_batches(as_of)
        if not pending_ids:
            return narrow(merged)
        changes = self._waiting.read_batches(pending_ids)
        if days is not None:
            changes = changes.filter(col(self._day_column).isin(*days))
        return self._combine(narrow(merged.unionByName(changes))).select(
            *merged.columns
        )

    def days_changed_by(self, batch_id: int) -> set[date]:
        """Return the days changed by a batch, including those of any pending batches merged with it."""
        if batch_id not in self._waiting.batch_ids:
            return set(self._merged.days_written_by(batch_id))
        return {
            day
            for (day,) in self._waiting.read(batch_id)
            .select(self._day_column)
            .distinct()
            .collect()
        }

    def _waiting_batches(self, as_of: int) -> list[int]:
        last_rewrite_id = max(self._merged.versions(as_of), default=-1)
        return [
            batch_id
            for batch_id in self._waiting.batch_ids
            if last_rewrite_id < batch_id <= as_of
        ]

    def _is_rewrite_due(self, pending_ids: list[int]) -> bool:
        """Return whether to rewrite now, estimating the cost from the size of the last rewrite."""
        rewrite_bytes = self._merged.bytes_written(self._merged.versions()[-1:])
        threshold_bytes = 0 if self._merged.order else CHEAP_REWRITE_BYTES
        if rewrite_bytes <= threshold_bytes or len(pending_ids) >= MAX_WAITING_BATCHES:
            return True
        return (
            self._waiting.bytes_written(pending_ids) >= WORTHWHILE_SHARE * rewrite_bytes
        )
