"""The counting job: count names per batch, preview the top counts and publish all counts."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, when

from roadtally.config import BATCH_SECONDS
from roadtally.functions.columns import ColumnOrName
from roadtally.functions.lines import reject_reason
from roadtally.functions.times import floor_time
from roadtally.operators.counts import add_totals, count_or_quarantine, top_names
from roadtally.operators.messages import require_name, with_name
from roadtally.operators.records import (
    RECORD_FIELDS,
    MessageKey,
    to_messages,
    to_records,
)
from roadtally.sinks.console import PREVIEW_ROWS, format_preview, preview_line, show_now
from roadtally.sinks.tables import SplitTables
from roadtally.sinks.topics import FolderTopic, Topic
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES, MESSAGE_COLUMNS
from roadtally.storage import new_folder
from roadtally.streaming.job import BatchHandler, StreamJob

DATE_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: failing on purpose before the batch's progress is saved"
)


class NameCounter:
    """Counts the names in each batch of a message stream. Counts are not cumulative across batches.

    Each batch writes two outputs under ``folder``: ``counts``, grouped by name and any ``by`` columns, and
    ``rejects``, which holds each message without a name, its ``reason`` and its number of ``copies``.
    With ``strict``, such a message fails the job instead. Counts are published only if ``topic`` is set.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        topic: Topic | None = None,
        *,
        by: Sequence[ColumnOrName] = (),
        strict: bool = False,
        key: MessageKey = MessageKey.SEND_TIME,
        clock: Callable[[], datetime] = datetime.now,
        show: Callable[[str], None] = show_now,
    ):
        self._topic = topic
        self._key = key
        self._clock = clock
        self._show = show
        self._by = messages.select(*by).columns
        parsed_df = (require_name if strict else with_name)(messages).withColumns(
            dict(zip(self._by, by))
        )
        self._batches = SplitTables(
            messages.sparkSession,
            f"{folder}/batches",
            self._tally(parsed_df, "").schema,
        )
        self.counts = self._batches.output("counts", [*self._by, "name", "total"])
        self.rejects = self._batches.output(
            "rejects", [*MESSAGE_COLUMNS, "reason", "copies"]
        )
        self._records = self._batches.output("counts", RECORD_FIELDS)
        self._lines, self._folder = parsed_df, folder
        self.job = self.job_with(self.process)

    def job_with(self, handler: BatchHandler) -> StreamJob:
        """Create a job that uses ``handler`` in place of :meth:`process` and shares the same checkpoint."""
        return StreamJob.per_batch(self._lines, handler, self._folder, reads_once=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch. The input is read once; the preview and the topic use the stored counts.

        The timestamp is also stored, so a retried batch publishes identical records that consumers can deduplicate.
        """
        now = self._clock().strftime(DATE_TIME_FORMAT)
        self._batches.append(self._tally(batch_df, now), batch_id)
        counts = self._records.read(batch_id).drop("batch_id")
        if self._by:
            counts = add_totals(counts)
        self._show(format_preview(counts, f"batch {batch_id} at {now}"))
        if self._topic is not None:
            self._topic.publish(
                to_messages(to_records(counts, col("date_time")), self._key), batch_id
            )

    def _tally(self, parsed_df: DataFrame, date_time: str) -> DataFrame:
        has_name = col("name").isNotNull()
        return count_or_quarantine(
            parsed_df, has_name, [*self._by, "name"], MESSAGE_COLUMNS
        ).withColumns(
            {
                "date_time": lit(date_time),
                "reason": when(~has_name, reject_reason("msg_value")),
                "output": when(has_name, "counts").otherwise("rejects"),
            }
        )


def interval_previews(counts: DataFrame) -> DataFrame:
    """Return the preview rows for each ``interval_start``. ``has_more`` flags a truncated preview."""
    top_counts = top_names(counts, "interval_start", PREVIEW_ROWS + 1)
    has_more = F.max("place").over(Window.partitionBy("interval_start")) > PREVIEW_ROWS
    return top_counts.select(
        "interval_start",
        "place",
        "name",
        col("total").cast("int"),
        preview_line().alias("line"),
        has_more.alias("has_more"),
    ).filter(col("place") <= PREVIEW_ROWS)


def count_and_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job over the stored messages and aggregate the published counts by name."""
    folder = new_folder(spark, "counting")
    topic = FolderTopic(spark, f"{folder}/published", "counts")
    with replay(spark, CAR_MESSAGES, data_dir, batches=DEFAULT_NUM_BATCHES) as messages:
        NameCounter(messages, folder, topic).job.drain()
    records = (
        topic.read()
        .select(from_json("value", "name string, total int").alias("record"))
        .select("record.*")
    )
    return records.groupBy("name").agg(
        F.sum("total").alias("total"), count("*").alias("messages")
    )


def count_and_print_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting job without an output topic and return the top ten names per 30-second arrival window."""
    interval_start = floor_time("msg_ts", BATCH_SECONDS).alias("interval_start")
    with replay(spark, CAR_MESSAGES, data_dir) as messages:
        counter = NameCounter(
            messages, new_folder(spark, "counting"), by=[interval_start]
        )
        counter.job.drain()
    return interval_previews(add_totals(counter.counts.read().drop("batch_id")))


def count_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery: stop the counting job, inject a failure, restart it, and sum the stored counts."""
    with replay(spark, CAR_MESSAGES, data_dir, batches=DEFAULT_NUM_BATCHES) as messages:
        counter = NameCounter(messages, new_folder(spark, "counting"), by=["topic"])

        def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            counter.process(batch_df, batch_id)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

        counter.job.run_one_batch()
        try:
            counter.job_with(process_then_fail).drain()
        except StreamingQueryException as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
        counter.job.drain()
        # A further restart has no new input and must leave the table unchanged.
        counter.job.drain()
    return add_totals(counter.counts.read().drop("batch_id"))
