"""Resend undelivered messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from roadtally.functions.sends import CONFIRMED, FAILED, send_status
from roadtally.operators.records import MessageKey
from roadtally.sinks.tables import BatchTable
from roadtally.sinks.topics import FolderTopic, Topic
from roadtally.sources.tables import SEND_ACKS
from roadtally.storage import new_folder

MESSAGE_KEY = ["topic", "message_body"]


def find_undelivered(acks: DataFrame) -> DataFrame:
    """Return non-empty messages that failed and were never confirmed, with a summary of their attempts."""
    sends = acks.filter(col("message_body") != "").withColumn("answer", send_status())
    confirmed = sends.filter(col("answer") == CONFIRMED).select(*MESSAGE_KEY).distinct()
    failure = when(
        col("answer") == FAILED, struct("started_at", "send_id", "error_text")
    )
    return (
        sends.filter(col("answer") != CONFIRMED)
        .distinct()
        .groupBy(*MESSAGE_KEY)
        .agg(
            count("*").alias("attempts"),
            F.min("started_at").alias("first_started"),
            F.max(failure).alias("last_failure"),
        )
        .filter(col("last_failure").isNotNull())
        .join(confirmed, MESSAGE_KEY, "left_anti")
        .select(
            *MESSAGE_KEY,
            "attempts",
            "first_started",
            col("last_failure.error_text").alias("last_error"),
        )
    )


class Resender:
    """Publishes each undelivered message once, tracking its state under ``folder``.

    A run writes its messages to an outbox, publishes them, then writes a receipt. If a run fails before
    writing its receipt, the next run completes it.
    """

    def __init__(self, spark: SparkSession, folder: str, topics: Topic):
        schema = "topic string, message_body string, attempts bigint, first_started timestamp, last_error string"
        self._outbox = BatchTable(spark, f"{folder}/outbox", schema)
        self._receipts = BatchTable(spark, f"{folder}/receipts", "messages bigint")
        self._topics = topics

    def run(self, acks: DataFrame) -> DataFrame:
        """Resend and return the undelivered messages that no previous run has picked up."""
        previous_run_ids = self._outbox.batch_ids
        for incomplete_run_id in sorted(
            set(previous_run_ids) - set(self._receipts.batch_ids)
        ):
            self._publish(incomplete_run_id)
        run_id = max(previous_run_ids, default=-1) + 1
        self._outbox.append(
            find_undelivered(acks).join(self._outbox.read(), MESSAGE_KEY, "left_anti"),
            run_id,
        )
        self._publish(run_id)
        return self._outbox.read(run_id).drop("batch_id")

    def _publish(self, run_id: int) -> None:
        df = self._outbox.read(run_id)
        self._topics.publish(
            df.withColumns(
                {"key": MessageKey.NONE.column(), "value": col("message_body")}
            ),
            run_id,
        )
        self._receipts.append(df.agg(count("*").alias("messages")), run_id)


def resend_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry, once, every message that failed and was never confirmed."""
    folder = new_folder(spark, "resends")
    return Resender(spark, folder, FolderTopic(spark, f"{folder}/topics")).run(
        SEND_ACKS.read(spark, data_dir)
    )
