"""Resolve a job's input stream and checkpoint folder from its config, and run the counting job with metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadtally.config import JobConfig
from roadtally.operators.counts import add_totals
from roadtally.operators.offsets import count_messages
from roadtally.sources import kafka
from roadtally.sources.folder import FOLDER_PREFIX, TopicFolder
from roadtally.storage import persistent_folder
from roadtally.streaming.counting import NameCounter

COUNTING_JOB = "roadtally-count"
LAUNCH_REPORT_SCHEMA = (
    "name string, total bigint, intake_limit bigint, largest_batch bigint"
)


def checkpoint_folder(spark: SparkSession, job_name: str, config: JobConfig) -> str:
    """Return the checkpoint folder shared by runs with the same config. Raises if there is no persistent storage."""
    return persistent_folder(spark, f"{job_name}-{config.identity}")


def topic_folder(spark: SparkSession, config: JobConfig) -> TopicFolder | None:
    """Return the folder source if the config specifies one instead of brokers, otherwise None."""
    servers = config.broker.servers
    return (
        TopicFolder(spark, servers.removeprefix(FOLDER_PREFIX))
        if servers.startswith(FOLDER_PREFIX)
        else None
    )


def open_topic_stream(
    spark: SparkSession, config: JobConfig, job_folder: str
) -> tuple[DataFrame, int]:
    """Return a stream of the configured topics and the batch size limit, which depends on their partition count."""
    if folder_source := topic_folder(spark, config):
        return folder_source.subscribe(config, job_folder), folder_source.intake_limit(
            config
        )
    config = replace(
        config, partitions=config.partitions or kafka.count_partitions(spark, config)
    )
    return kafka.subscribe(spark, config), config.max_messages_per_batch


class MeteredLaunch:
    """Runs the counting job and reports its largest batch against the batch size limit.

    It shares a checkpoint with the command-line job that has the same config, and does not publish to a topic.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        if config.output_topic:
            raise ValueError(
                "a metered launch publishes nothing, so it can't take the place of a job that does"
            )
        folder = checkpoint_folder(spark, COUNTING_JOB, config)
        messages, self._intake_limit = open_topic_stream(spark, config, folder)
        self._counter = NameCounter(messages, folder)

    def run(self) -> DataFrame:
        """Count all available messages and stop. Return this run's ``total`` per name and largest batch size."""
        batch_sizes = {}

        def process_with_metrics(batch_df: DataFrame, batch_id: int) -> None:
            self._counter.process(batch_df, batch_id)
            batch_sizes[batch_id] = count_messages(batch_df).first()[0] or 0

        self._counter.job_with(process_with_metrics).drain()
        is_current_run = col("batch_id") >= lit(min(batch_sizes, default=None))
        metrics = {
            "intake_limit": self._intake_limit,
            "largest_batch": max(batch_sizes.values(), default=0),
        }
        totals = add_totals(
            self._counter.counts.read().filter(is_current_run).drop("batch_id")
        )
        return totals.withColumns(
            {name: lit(value).cast("long") for name, value in metrics.items()}
        )
