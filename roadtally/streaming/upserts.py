"""Streaming upserts that maintain all-time totals and the latest value per key.

Each batch is reduced to one row per key and merged under its batch id, which makes the upsert idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadtally.functions.text import decode_utf8
from roadtally.functions.times import format_time
from roadtally.operators.latest import latest_per_key
from roadtally.operators.messages import filter_named
from roadtally.operators.records import RECORD_FIELDS, valid_records
from roadtally.sinks.merged import MergedTable
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import (
    CAR_MESSAGES,
    COUNT_MESSAGES,
    PARTITION_KEY,
    POSITION_KEY,
)
from roadtally.storage import new_folder
from roadtally.streaming.deliveries import DeliveryLog
from roadtally.streaming.job import StreamJob
from roadtally.streaming.merging import MergedStream


class RunningTotals(MergedStream):
    """Maintains each name's running count and its first and last seen timestamps."""

    def __init__(self, messages: DataFrame, folder: str):
        occurrences = filter_named(messages).select(
            "name",
            lit(1).cast("long").alias("total"),
            col("msg_ts").alias("first_seen"),
            col("msg_ts").alias("last_seen"),
        )
        super().__init__(occurrences, folder)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("name").agg(
            F.sum("total").alias("total"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class LatestValues(MergedStream):
    """Keeps the message with the highest offset per partition and key, like Kafka log compaction."""

    def __init__(self, messages: DataFrame, folder: str):
        keyed_messages = messages.filter(col("msg_key").isNotNull()).select(
            *POSITION_KEY,
            "msg_ts",
            decode_utf8("msg_key").alias("key_text"),
            decode_utf8("msg_value").alias("value_text"),
        )
        super().__init__(keyed_messages, folder)

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*PARTITION_KEY, "key_text"], ["msg_offset"])

    def current(self) -> DataFrame:
        """Return the rows of non-deleted keys. Tombstones stay in the table so a late row can't undo a delete."""
        return self.table.read().filter(col("value_text").isNotNull())


class LatestCounts(MergedStream):
    """Keeps the latest valid record per output topic and name."""

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(
            valid_records(messages).select(*POSITION_KEY, "msg_ts", *RECORD_FIELDS),
            folder,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, ["topic", "name"], ["date_time", "msg_ts", "partition_id", "msg_offset"]
        )

    def current(self) -> DataFrame:
        return self.table.read().select(
            "topic", "name", "total", format_time("date_time").alias("date_time")
        )


class ExactlyOnceTotals:
    """Counts distinct messages (``total``) and duplicate deliveries (``repeats``) per name."""

    def __init__(self, messages: DataFrame, folder: str):
        spark = messages.sparkSession
        self._deliveries = DeliveryLog.of_messages(spark, f"{folder}/deliveries")
        self.table = MergedTable(
            spark,
            f"{folder}/table",
            "name string, total bigint, repeats bigint",
            self._combine,
        )
        self.job = StreamJob.per_batch(
            filter_named(messages).select(*POSITION_KEY, "msg_ts", "name"),
            self.process,
            folder,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self._deliveries.count_deliveries(batch_df, batch_id, "name"), batch_id
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("name").agg(
            F.sum("total").alias("total"), F.sum("repeats").alias("repeats")
        )


def running_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute all-time totals per name, across a restart."""
    with replay(
        spark, CAR_MESSAGES, data_dir, ["msg_ts", "msg_value"], DEFAULT_NUM_BATCHES
    ) as messages:
        totals = RunningTotals(messages, new_folder(spark, "running_totals"))
        totals.job.run_one_batch()
        totals.job.drain()
    return totals.table.read()


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each key's latest value across a restart; a null value (tombstone) deletes the key."""
    with replay(spark, CAR_MESSAGES, data_dir, batches=DEFAULT_NUM_BATCHES) as messages:
        values = LatestValues(messages, new_folder(spark, "latest_values"))
        values.job.run_one_batch()
        values.job.drain()
    return values.current()


def latest_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the most recent published count per output topic and name, across a restart."""
    with replay(
        spark,
        COUNT_MESSAGES,
        data_dir,
        [*POSITION_KEY, "msg_ts", "msg_value"],
        DEFAULT_NUM_BATCHES,
    ) as messages:
        counts = LatestCounts(messages, new_folder(spark, "latest_counts"))
        counts.job.run_one_batch()
        counts.job.drain()
    return counts.current()


def deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each message exactly once, even if redelivered after a restart, and count duplicates separately."""
    with replay(
        spark,
        CAR_MESSAGES,
        data_dir,
        [*POSITION_KEY, "msg_ts", "msg_value"],
        DEFAULT_NUM_BATCHES,
    ) as messages:
        totals = ExactlyOnceTotals(messages, new_folder(spark, "exactly_once_totals"))
        totals.job.run_one_batch()
        totals.job.drain()
    return totals.table.read()
