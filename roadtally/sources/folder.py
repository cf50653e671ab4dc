"""Input topics backed by a folder of Parquet files, for deployments without a broker.

Subscriptions behave like Kafka's: a job starts at the latest offsets by default, and its rate
limit is derived from the number of partitions.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from roadtally.config import BATCH_SECONDS, MAX_RATE_PER_PARTITION, JobConfig
from roadtally.operators.joins import broadcast_if_small
from roadtally.sinks.tables import SnapshotTable
from roadtally.sources.replay import stream_files
from roadtally.sources.tables import MESSAGE_COLUMNS, MESSAGE_SCHEMA, PARTITION_KEY
from roadtally.storage import make_folder

# Prefix that marks a folder path passed in place of a broker list.
FOLDER_PREFIX = "folder:"
# Batches read whole files, so cap each file at the per-partition batch limit.
FILE_MESSAGES = MAX_RATE_PER_PARTITION * BATCH_SECONDS


class TopicFolder:
    """Stores topic partition metadata and message files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = f"{path}/messages"
        self._partitions = SnapshotTable(
            spark, f"{path}/partitions", "topic string, partition_id bigint"
        )

    def add_partitions(self, partitions: DataFrame) -> None:
        """Register partitions. Empty partitions also count towards the rate limit."""
        version = self._partitions.next_version
        self._partitions.merge(
            partitions.select(*PARTITION_KEY), version, lambda df: df.distinct()
        )
        make_folder(self._spark, self._files)

    def deliver(self, messages: DataFrame) -> None:
        writer = messages.select(*MESSAGE_COLUMNS).write.option(
            "maxRecordsPerFile", FILE_MESSAGES
        )
        writer.mode("append").parquet(self._files)

    def topics(self) -> tuple[str, ...]:
        return tuple(
            sorted(
                topic
                for (topic,) in self._partitions.read()
                .select("topic")
                .distinct()
                .collect()
            )
        )

    def intake_limit(self, config: JobConfig) -> int:
        """Return the maximum number of messages per batch for this job config."""
        num_partitions = (
            config.partitions
            or _filter_topics(self._partitions.read(), config.topics).count()
        )
        if not num_partitions:
            raise RuntimeError(
                f"the folder has no partitions for {', '.join(config.topics)}"
            )
        return replace(config, partitions=num_partitions).max_messages_per_batch

    def subscribe(self, config: JobConfig, job_folder: str) -> DataFrame:
        """Return a stream of messages from the configured topics.

        Unless the job starts at ``earliest``, messages that predate its first subscription are permanently skipped.
        """
        if config.starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                "a job on a folder starts at the earliest or the latest offsets"
            )
        starts = SnapshotTable(
            self._spark,
            f"{job_folder}/starts",
            "topic string, partition_id bigint, skipped bigint",
        )
        existing = self._spark.read.schema(MESSAGE_SCHEMA).parquet(self._files)
        skipped = existing.filter(lit(config.starting_offsets == "latest"))
        starts.replace(
            skipped.groupBy(*PARTITION_KEY).agg(F.max("msg_offset").alias("skipped")), 0
        )

        files_per_batch = max(1, self.intake_limit(config) // FILE_MESSAGES)
        stream = stream_files(self._spark, self._files, MESSAGE_SCHEMA, files_per_batch)
        joined = _filter_topics(stream, config.topics).join(
            broadcast_if_small(starts.read()), PARTITION_KEY, "left"
        )
        return joined.filter(
            isnull("skipped") | (col("msg_offset") > col("skipped"))
        ).select(*MESSAGE_COLUMNS)


def _filter_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    return df.filter(col("topic").isin(*topics))
