"""Raw message archive, used to replay any batch after the broker's retention period has expired."""

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from roadtally.functions.text import byte_length
from roadtally.functions.times import utc_day
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES, MESSAGE_SCHEMA, POSITION_KEY
from roadtally.storage import find_paths, new_folder, partition_value, read_folders
from roadtally.streaming.deliveries import DeliveryLog
from roadtally.streaming.job import StreamJob

ARCHIVE_SCHEMA = f"{MESSAGE_SCHEMA}, arrival_day date"


class Archiver:
    """Writes deduplicated messages to ``<folder>/messages``, a plain Parquet table partitioned by topic and day.

    Each batch is deduplicated against a log of delivered offsets. Only a batch retried after a crash
    is also checked against the archive itself, which may already contain any of its rows.
    """

    def __init__(self, messages: DataFrame, folder: str):
        self._spark = messages.sparkSession
        self._path = f"{folder}/messages"
        self._deliveries = DeliveryLog.of_messages(self._spark, f"{folder}/deliveries")
        self.job = StreamJob.per_batch(messages, self.process, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_retry = self._deliveries.has_logged(batch_id)
        new_df = self._deliveries.first_deliveries(batch_df, batch_id).withColumn(
            "arrival_day", utc_day("msg_ts")
        )
        if is_retry:
            new_df = new_df.join(
                self.read(self._deliveries.days_of(batch_id)), POSITION_KEY, "left_anti"
            )
        writer = new_df.hint("rebalance", "topic", "arrival_day").write.partitionBy(
            "topic", "arrival_day"
        )
        # Use a unique staging folder so this write cannot commit files left behind by a crashed attempt.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).mode("append").parquet(self._path)

    def read(self, days: set[date] | None = None) -> DataFrame:
        """Read the archived messages for the given days, or for all days by default."""
        folders = find_paths(self._spark, f"{self._path}/topic=*/arrival_day=*")
        if days is not None:
            folders = [
                folder
                for folder in folders
                if date.fromisoformat(partition_value(folder)) in days
            ]
        # Spark reads an empty partition value back as null.
        return read_folders(self._spark, self._path, folders, ARCHIVE_SCHEMA).fillna(
            {"topic": ""}
        )


def summarise_archive(archive: DataFrame) -> DataFrame:
    return archive.groupBy("topic", "arrival_day").agg(
        count("*").alias("messages"),
        count_if(col("msg_value").isNull()).alias("null_values"),
        F.sum(byte_length("msg_value")).alias("value_bytes"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
    )


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each raw message exactly once across a restart, and summarise the archive by topic and day."""
    with replay(spark, CAR_MESSAGES, data_dir, batches=DEFAULT_NUM_BATCHES) as messages:
        archiver = Archiver(messages, new_folder(spark, "archive"))
        archiver.job.run_one_batch()
        archiver.job.drain()
    return summarise_archive(archiver.read())
