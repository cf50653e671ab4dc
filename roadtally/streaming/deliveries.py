"""Deduplication of redelivered stream messages, however late they arrive.

``dropDuplicates`` without a watermark would keep one state row per message indefinitely and send all
duplicates of a message to one task. This log uses a bitmap with one bit per message and merges duplicates
before any shuffle. A duplicate has the same timestamp as its original, so a batch reads only the day
partitions it touches. These are sorted by offset, and only the offset ranges in the batch are scanned.
"""

from collections.abc import Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_or, bitwise_not, col, count, shiftright
from pyspark.sql.types import StructType

from roadtally.functions.bitmaps import bit_of, word_index
from roadtally.functions.columns import coalesce_zero
from roadtally.functions.times import utc_day
from roadtally.operators.bounds import build_pushdown_filter
from roadtally.sinks.merged import MergedTable
from roadtally.storage import materialize

# Within each block of 2 ** BLOCK_BITS bitmap words, a batch scans from its minimum to its maximum word index.
BLOCK_BITS = 12


class DeliveryLog:
    """Tracks which values of the ``number`` column have been seen within each ``scope``.

    Querying a batch also logs it. This is idempotent: a retried batch gets the same result as its first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        number: str,
        time: str,
        scope: Sequence[str] = (),
    ):
        schema = StructType.fromDDL(
            ", ".join(["day date", *scope, "word bigint", "mask bigint"])
        )
        self._keys = schema.names[:-1]
        self._table = MergedTable(
            spark, path, schema, self._unite, "day", order=self._keys[1:]
        )
        self._number, self._time = number, time

    @classmethod
    def of_messages(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark, path, "msg_offset", "msg_ts", ["topic string", "partition_id bigint"]
        )

    @classmethod
    def of_sends(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark, path, "send_id", "started_at")

    def has_logged(self, batch_id: int) -> bool:
        return batch_id < self._table.next_batch_id

    def days_of(self, batch_id: int) -> set[date]:
        """Return a superset of the days in a logged batch."""
        return self._table.days_changed_by(batch_id)

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows not seen in any earlier batch."""
        seen_words = self._log(batch_df, batch_id)
        bits = self._with_bit(batch_df.distinct())
        return (
            self._without(bits, seen_words)
            .filter(col("mask") != 0)
            .select(*batch_df.columns)
        )

    def count_deliveries(
        self, batch_df: DataFrame, batch_id: int, *keys: str
    ) -> DataFrame:
        """Count first deliveries (``total``) and duplicates (``repeats``) as partial sums, several per ``keys``."""
        seen_words = self._log(batch_df, batch_id)
        bits = self._with_bit(batch_df)
        words = bits.groupBy(*self._keys, *keys).agg(
            bit_or("mask").alias("mask"), count("*").alias("rows")
        )
        total = bit_count("mask").cast("long")
        duplicate_count = col("rows") - total
        return self._without(words, seen_words).select(
            *keys, total.alias("total"), duplicate_count.alias("repeats")
        )

    def _with_bit(self, df: DataFrame) -> DataFrame:
        day = utc_day(self._time)
        word = word_index(self._number)
        mask = bit_of(self._number)
        return df.withColumns({"day": day, "word": word, "mask": mask})

    def _log(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's bitmap words into the log and return their state as of the previous batch."""
        words = materialize(self._unite(self._with_bit(batch_df)))
        self._table.upsert(words, batch_id)
        if batch_id == 0:
            return words.limit(0)
        scope = self._keys[1:-1]
        block_index = shiftright("word", BLOCK_BITS)
        pushdown_filter = build_pushdown_filter(
            words, "word", scope, low="word", high="word", stretch=block_index
        )

        def filter_to_batch_words(logged_words: DataFrame) -> DataFrame:
            return logged_words.filter(pushdown_filter).join(
                words, self._keys, "left_semi"
            )

        return self._table.read(
            self.days_of(batch_id), batch_id - 1, filter_to_batch_words
        )

    def _without(self, df: DataFrame, seen_words: DataFrame) -> DataFrame:
        """Clear the bits of each ``mask`` that are already set in ``seen_words``."""
        new_bits = col("mask").bitwiseAND(bitwise_not(coalesce_zero("earlier")))
        return df.join(
            seen_words.withColumnRenamed("mask", "earlier"), self._keys, "left"
        ).withColumn("mask", new_bits)

    def _unite(self, words: DataFrame) -> DataFrame:
        return words.groupBy(*self._keys).agg(bit_or("mask").alias("mask"))
