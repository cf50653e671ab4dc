"""The echo job: write each message as a line of text. It is stateless and needs no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from roadtally.functions.lines import echo_line
from roadtally.operators.messages import echo_lines
from roadtally.sinks.console import PREVIEW_ROWS
from roadtally.sinks.tables import BatchTable
from roadtally.sources.replay import DEFAULT_NUM_BATCHES, replay
from roadtally.sources.tables import CAR_MESSAGES, POSITION_KEY
from roadtally.sources.text import read_lines
from roadtally.storage import new_folder
from roadtally.streaming.deliveries import DeliveryLog
from roadtally.streaming.job import StreamJob

SAMPLE_RATE = 0.01


class Echo:
    """Writes each message, with the echo prefix, to text files under ``folder``.

    Spark's file sink logs the files of each committed batch, so no line is lost or duplicated.
    """

    def __init__(self, messages: DataFrame, folder: str):
        self._spark = messages.sparkSession
        self._path = f"{folder}/lines"
        writer = (
            echo_lines(messages).writeStream.format("text").option("path", self._path)
        )
        self.job = StreamJob(self._spark, writer, folder)

    def lines(self) -> DataFrame:
        return read_lines(self._spark, self._path)


def console_echo(messages: DataFrame, folder: str) -> StreamJob:
    """Create a job that only prints the first lines of each batch, for quickly inspecting a topic."""
    writer = (
        echo_lines(messages)
        .writeStream.format("console")
        .options(numRows=PREVIEW_ROWS, truncate=False)
    )
    return StreamJob(messages.sparkSession, writer, folder)


class SampledEcho:
    """Writes the echo lines of a deduplicated sample of messages to the ``sample`` table.

    Sampling is deterministic across runs: it depends only on a hash of the topic, partition and offset.
    """

    def __init__(self, messages: DataFrame, folder: str, rate: float = SAMPLE_RATE):
        score = shiftrightunsigned(xxhash64(*POSITION_KEY), 11) / 2**53
        sampled = messages.filter(score < rate).select(
            *POSITION_KEY, "msg_ts", echo_line("msg_value").alias("line")
        )
        self._deliveries = DeliveryLog.of_messages(
            messages.sparkSession, f"{folder}/deliveries"
        )
        self.sample = BatchTable(
            messages.sparkSession, f"{folder}/sample", sampled.drop("msg_ts").schema
        )
        self.job = StreamJob.per_batch(sampled, self.process, folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sample.append(
            self._deliveries.first_deliveries(batch_df, batch_id), batch_id
        )


def echo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Echo the stored messages to text files, restarting the job after the first batch, and read them back."""
    with replay(
        spark, CAR_MESSAGES, data_dir, ["msg_value"], DEFAULT_NUM_BATCHES
    ) as messages:
        echo = Echo(messages, new_folder(spark, "echo"))
        echo.job.run_one_batch()
        echo.job.drain()
    return echo.lines()


def echo_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Echo a deterministic 1% sample of messages, for topics with too much traffic to read in full."""
    with replay(
        spark,
        CAR_MESSAGES,
        data_dir,
        [*POSITION_KEY, "msg_ts", "msg_value"],
        DEFAULT_NUM_BATCHES,
    ) as messages:
        echo = SampledEcho(messages, new_folder(spark, "echo_sample"))
        echo.job.drain()
    return echo.sample.read().drop("batch_id")
