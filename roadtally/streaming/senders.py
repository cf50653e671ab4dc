"""Sessionization of sender activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from roadtally.functions.lines import has_name
from roadtally.functions.times import MINUTE, add_seconds, period_number, utc_day
from roadtally.operators.messages import filter_keyed
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import new_folder
from roadtally.streaming.merging import MergedStream

SESSION_GAP_SEC = 5 * MINUTE


def _unite(activity: DataFrame, *keys: str) -> DataFrame:
    return activity.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("messages").alias("messages"),
        F.sum("named").alias("named"),
    )


class SenderActivity(MergedStream):
    """Aggregates each sender's activity into time buckets to detect every gap longer than ``gap_sec``.

    Such a gap can't fit inside a bucket of ``gap_sec``, so only one row per sender and bucket is stored
    and sorted, regardless of message volume. A late row simply updates its bucket.
    """

    def __init__(
        self, messages: DataFrame, folder: str, gap_sec: int = SESSION_GAP_SEC
    ):
        self._gap_sec = gap_sec
        activity = filter_keyed(messages).select(
            utc_day("msg_ts").alias("day"),
            "sender",
            period_number("msg_ts", gap_sec).alias("slot"),
            col("msg_ts").alias("first_ts"),
            col("msg_ts").alias("last_ts"),
            lit(1).cast("long").alias("messages"),
            has_name("msg_value").cast("long").alias("named"),
        )
        super().__init__(activity, folder, "day")

    def combine(self, df: DataFrame) -> DataFrame:
        return _unite(df, "day", "sender", "slot")

    def sessions(self) -> DataFrame:
        """Return sessions with their total and named message counts. A sender's last session may still be open."""
        sender_window = Window.partitionBy("sender").orderBy("first_ts")
        is_new_session = add_seconds(
            lag("last_ts").over(sender_window), self._gap_sec
        ) < col("first_ts")
        sessionized = (
            self.table.read()
            .withColumn("after_pause", is_new_session)
            .withColumn("session", count_if("after_pause").over(sender_window))
        )
        return _unite(sessionized, "sender", "session").drop("session")


def sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sender's messages into sessions at inactivity gaps longer than five minutes."""
    with replay(
        spark,
        CAR_MESSAGES,
        data_dir,
        ["msg_ts", "msg_key", "msg_value"],
        DEFAULT_NUM_BATCHES,
    ) as messages:
        activity = SenderActivity(messages, new_folder(spark, "sender_activity"))
        activity.job.drain()
    return activity.sessions()
