"""Topic migration to a new broker, with message offsets renumbered and consumer group offsets translated.

Offsets in a target partition are contiguous from 0, so a message's new offset is its rank in the source
partition. Ranks are computed from offset bitmaps, and no task sorts a whole partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, lit, when, xxhash64

from roadtally.functions.columns import coalesce_zero
from roadtally.operators.bounds import build_pushdown_filter
from roadtally.operators.joins import broadcast_if_small
from roadtally.operators.offsets import offset_block, ranked_offsets, with_rank
from roadtally.operators.ordered import with_preceding
from roadtally.plans.readers.restarts import current_positions
from roadtally.sinks.tables import SnapshotTable
from roadtally.sources.tables import (
    CAR_MESSAGES,
    MESSAGE_SCHEMA,
    OFFSET_COMMITS,
    PARTITION_KEY,
    POSITION_KEY,
)
from roadtally.storage import materialize, new_folder, temporary_steps

POSITIONS_SCHEMA = (
    "group_id string, topic string, partition_id bigint, old_offset bigint, new_offset bigint, unread bigint, "
    "next_ts timestamp"
)


class CopyMismatchError(RuntimeError):
    """Raised when a copied partition differs from its source, e.g. because senders were still writing to the source."""


class Migration:
    """Stores the migrated ``topics`` and the translated ``positions`` under ``folder``, each written once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.topics = SnapshotTable(spark, f"{folder}/topics", MESSAGE_SCHEMA)
        self.positions = SnapshotTable(spark, f"{folder}/positions", POSITIONS_SCHEMA)

    def run(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        """Copy the topics, validate the copy, then translate offsets. A rerun resumes an interrupted migration.

        A group whose committed offset has expired or precedes the earliest message starts at the end offset.
        ``unread`` is the group's lag, and ``next_ts`` is the timestamp of its first unread message.
        """
        self.topics.replace(_renumber_offsets(messages), 0)
        with temporary_steps():
            self._check_copy(messages)
            self.positions.replace(
                self._translate(current_positions(commits), messages), 0
            )
        return self.positions.read()

    def _check_copy(self, messages: DataFrame) -> None:
        """Compare per-partition checksums of content and order, ranking the source offsets independently of the copy."""
        content_hash = xxhash64(
            "msg_ts", "ts_type", isnull("msg_key"), "msg_key", "msg_value"
        ).alias("content")

        def checksum(df: DataFrame, order_col: str) -> DataFrame:
            return df.groupBy(*PARTITION_KEY).agg(
                count("*"), bit_xor(xxhash64(order_col, "content"))
            )

        source = (
            messages.select(*POSITION_KEY, content_hash)
            .distinct()
            .join(ranked_offsets(messages), POSITION_KEY)
        )
        combined = checksum(source, "rank").union(
            checksum(
                self.topics.read().select(*POSITION_KEY, content_hash), "msg_offset"
            )
        )
        if (
            mismatch := combined.groupBy(*combined.columns)
            .count()
            .filter(col("count") != 2)
            .first()
        ):
            raise CopyMismatchError(
                f"topic {mismatch.topic}, partition {mismatch.partition_id} differs from its copy"
            )

    def _translate(self, positions: DataFrame, messages: DataFrame) -> DataFrame:
        target = self.topics.read()
        start_offsets = messages.groupBy(*PARTITION_KEY).agg(
            F.min("msg_offset").alias("oldest")
        )
        ranked = with_rank(
            materialize(positions.withColumn("asked", coalesce_zero("next_offset"))),
            "asked",
            messages,
        )
        end_offset = coalesce_zero("count")
        new_offset = when(col("next_offset") >= col("oldest"), col("rank")).otherwise(
            end_offset
        )
        translated = materialize(
            ranked.join(
                start_offsets.join(
                    target.groupBy(*PARTITION_KEY).count(), PARTITION_KEY
                ),
                PARTITION_KEY,
                "left",
            ).select(
                "group_id",
                *PARTITION_KEY,
                col("next_offset").alias("old_offset"),
                new_offset.alias("msg_offset"),
                (end_offset - new_offset).alias("unread"),
            )
        )
        candidates = target.filter(
            build_pushdown_filter(
                translated,
                "msg_offset",
                PARTITION_KEY,
                low="msg_offset",
                high="msg_offset",
            )
        )
        next_messages = candidates.join(
            broadcast_if_small(translated), POSITION_KEY, "left_semi"
        )
        joined = translated.join(
            next_messages.select(*POSITION_KEY, col("msg_ts").alias("next_ts")),
            POSITION_KEY,
            "left",
        )
        return joined.withColumnRenamed("msg_offset", "new_offset")


def _renumber_offsets(messages: DataFrame) -> DataFrame:
    ranked = with_preceding(
        messages.dropDuplicates(POSITION_KEY),
        "earlier",
        F.sum,
        lit(1).cast("long"),
        keys=PARTITION_KEY,
        order=["msg_offset"],
        block=offset_block("msg_offset"),
    )
    return ranked.withColumn("msg_offset", coalesce_zero("earlier"))


def migrate_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topics with new offsets, and translate each consumer group's offsets so that it skips no messages."""
    migration = Migration(spark, new_folder(spark, "migration"))
    return migration.run(
        CAR_MESSAGES.read(spark, data_dir), OFFSET_COMMITS.read(spark, data_dir)
    )
