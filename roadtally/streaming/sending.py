"""Forward message values to an output topic, and track send metrics and acknowledgements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from roadtally.functions.sends import (
    CONFIRMED,
    FAILED,
    PENDING,
    send_status,
    send_latency_ms,
)
from roadtally.functions.text import byte_length, decode_utf8
from roadtally.functions.times import utc_day
from roadtally.operators.records import MessageKey
from roadtally.sinks.tables import BatchTable, SnapshotTable
from roadtally.sinks.topics import FolderTopic, Topic
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES, SEND_ACKS
from roadtally.storage import new_folder
from roadtally.streaming.deliveries import DeliveryLog
from roadtally.streaming.job import StreamJob

ACK_STATUSES = (CONFIRMED, FAILED, PENDING)
LATENCY_QUANTILES = {"p50_ms": 0.5, "p99_ms": 0.99}
# KLL sketch size (k). This value gives a rank error of about 0.07%.
SKETCH_SIZE = 4096


def send_metrics(payloads: DataFrame) -> DataFrame:
    """Return the number of values sent, empty values dropped and bytes sent per input topic."""
    size = byte_length("value")
    return payloads.groupBy("topic").agg(
        count_if(size > 0).alias("sent"),
        count_if(size == 0).alias("dropped"),
        F.sum(size).alias("bytes_sent"),
    )


class Forwarder:
    """Publishes each message's decoded value to ``topic``, either keyed by send time or without a key.

    If ``metered``, it also records ``metrics`` for each batch, which requires reading the batch a second time.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        topic: Topic,
        keyed: bool,
        metered: bool = True,
    ):
        payloads = messages.select("topic", decode_utf8("msg_value").alias("value"))
        self._topic = topic
        self._key = MessageKey.SEND_TIME if keyed else MessageKey.NONE
        self._metered = metered
        self.metrics = BatchTable(
            messages.sparkSession, f"{folder}/metrics", send_metrics(payloads).schema
        )
        self.job = StreamJob.per_batch(
            payloads, self.process, folder, reads_once=not metered
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._topic.publish(
            batch_df.select(self._key.column().alias("key"), "value"), batch_id
        )
        if self._metered:
            self.metrics.append(send_metrics(batch_df), batch_id)


class SendHealth:
    """Maintains ack status counts and a sketch of confirmation latencies per topic and day."""

    def __init__(self, acks: DataFrame, folder: str):
        latency = when(send_status() == CONFIRMED, send_latency_ms())
        sends = acks.select(
            "send_id",
            "topic",
            "started_at",
            send_status().alias("answer"),
            latency.alias("ms"),
        )
        self._deliveries = DeliveryLog.of_sends(
            acks.sparkSession, f"{folder}/deliveries"
        )
        self._days = SnapshotTable(
            acks.sparkSession, f"{folder}/days", self._summarise(sends).schema
        )
        self.job = StreamJob.per_batch(sends, self.process, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sends = self._deliveries.first_deliveries(batch_df, batch_id)
        self._days.merge(self._summarise(new_sends), batch_id, self._combine)

    def report(self) -> DataFrame:
        """Return the status counts, approximate latency quantiles and maximum latency per topic and day."""
        quantiles = (
            when(
                col(CONFIRMED) > 0,
                kll_sketch_get_quantile_bigint("latencies", lit(rank)),
            ).alias(column)
            for column, rank in LATENCY_QUANTILES.items()
        )
        return self._days.read().select(
            "topic", "send_day", *ACK_STATUSES, *quantiles, "max_ms"
        )

    @staticmethod
    def _summarise(sends: DataFrame) -> DataFrame:
        return sends.groupBy("topic", utc_day("started_at").alias("send_day")).agg(
            *(
                count_if(col("answer") == status).alias(status)
                for status in ACK_STATUSES
            ),
            F.max("ms").alias("max_ms"),
            kll_sketch_agg_bigint("ms", SKETCH_SIZE).alias("latencies"),
        )

    @staticmethod
    def _combine(daily_stats: DataFrame) -> DataFrame:
        return daily_stats.groupBy("topic", "send_day").agg(
            *(F.sum(status).alias(status) for status in ACK_STATUSES),
            F.max("max_ms").alias("max_ms"),
            kll_merge_agg_bigint("latencies", SKETCH_SIZE).alias("latencies"),
        )


def send_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every non-empty value keyed by send time, and return the contents of the output topic."""
    folder = new_folder(spark, "forwarding")
    topic = FolderTopic(spark, f"{folder}/published", "forwarded")
    with replay(spark, CAR_MESSAGES, data_dir) as messages:
        Forwarder(messages, folder, topic, keyed=True, metered=False).job.drain()
    return topic.read().select(
        col("key").alias("key_text"), col("value").alias("value_text")
    )


def send_unkeyed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward every non-empty value without a key, and sum the batch metrics per input topic."""
    folder = new_folder(spark, "forwarding")
    topic = FolderTopic(spark, f"{folder}/published", "forwarded")
    with replay(
        spark, CAR_MESSAGES, data_dir, ["topic", "msg_value"], DEFAULT_NUM_BATCHES
    ) as messages:
        forwarder = Forwarder(messages, folder, topic, keyed=False)
        forwarder.job.drain()
    totals = (
        F.sum(metric).alias(metric) for metric in ("sent", "dropped", "bytes_sent")
    )
    return forwarder.metrics.read().groupBy("topic").agg(*totals)


def ack_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the send log and report ack status counts and confirmation latencies per topic and day."""
    with replay(spark, SEND_ACKS, data_dir, batches=DEFAULT_NUM_BATCHES) as acks:
        health = SendHealth(acks, new_folder(spark, "send_health"))
        health.job.drain()
    return health.report()
