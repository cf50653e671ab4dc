"""Trial run of a deployment: runs the counting and echo jobs concurrently on their 30-second trigger interval.

The broker is configured in the Spark session config, under ``spark.roadtally.``: ``brokers``, ``topics``,
``username`` and ``password``, and optionally ``writeTopic``, ``partitions`` and ``trialSeconds``.
"""

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadtally.config import BATCH_SECONDS, BrokerConfig, JobConfig, parse_topics
from roadtally.sinks.topics import FolderTopic, KafkaTopic, Topic
from roadtally.sources.kafka import subscribe
from roadtally.sources.replay import replay
from roadtally.sources.tables import CAR_MESSAGES
from roadtally.storage import new_folder
from roadtally.streaming.counting import NameCounter
from roadtally.streaming.echo import Echo
from roadtally.streaming.job import run_live

SETTINGS_PREFIX = "spark.roadtally."
TRIAL_SECONDS = 4 * BATCH_SECONDS


class Deployment:
    """Runs the counting and echo jobs on the same input, with separate checkpoints under ``folder``."""

    def __init__(self, messages: DataFrame, folder: str, topic: Topic | None):
        self.counter = NameCounter(messages, f"{folder}/count", topic)
        self.echo = Echo(messages, f"{folder}/echo")
        self.jobs = [self.counter.job, self.echo.job]

    def run_for(self, seconds: float, interval_sec: int = BATCH_SECONDS) -> None:
        """Run until ``seconds`` have elapsed and each job has processed a batch, then stop gracefully."""
        deadline = time.monotonic() + seconds

        def should_stop() -> bool:
            return time.monotonic() >= deadline and all(
                job.has_progressed for job in self.jobs
            )

        run_live(self.jobs, interval_sec, until=should_stop)

    def report(self) -> DataFrame:
        """Return the ``total`` per ``job`` and ``measure``. Measures with a zero total are omitted."""
        counts = self.counter.counts.read()
        one = lit(1).cast("long")
        metric_dfs = {
            ("count", "messages_counted"): counts.select("total"),
            ("count", "messages_rejected"): self.counter.rejects.read().select(
                "copies"
            ),
            ("count", "count_records"): counts.select(one),
            ("echo", "lines_written"): self.echo.lines().select(one),
        }
        labelled_dfs = (
            df.select(lit(job), lit(measure), "*")
            for (job, measure), df in metric_dfs.items()
        )
        metrics = reduce(DataFrame.union, labelled_dfs).toDF("job", "measure", "total")
        return metrics.groupBy("job", "measure").agg(F.sum("total").alias("total"))


def load_job_config(spark: SparkSession) -> JobConfig | None:
    """Build the job config from the Spark session config, or return None if no broker is configured."""

    def get_setting(name: str) -> str | None:
        return spark.conf.get(SETTINGS_PREFIX + name, None)

    if get_setting("brokers") is None:
        return None
    missing = [
        SETTINGS_PREFIX + name
        for name in ("topics", "username", "password")
        if get_setting(name) is None
    ]
    if missing:
        raise ValueError(f"a broker is named, but not {', '.join(missing)}")
    return JobConfig(
        broker=BrokerConfig(
            get_setting("brokers"), get_setting("username"), get_setting("password")
        ),
        topics=parse_topics(get_setting("topics")),
        write_topic=get_setting("writeTopic"),
        partitions=(
            int(get_setting("partitions")) if get_setting("partitions") else None
        ),
    )


def run_trial_on_broker(
    spark: SparkSession, config: JobConfig, folder: str, seconds: float = TRIAL_SECONDS
) -> Deployment:
    """Authenticate, subscribe from the latest offsets, run both jobs for ``seconds``, and stop them gracefully."""
    topic = (
        KafkaTopic(config.broker, config.output_topic) if config.output_topic else None
    )
    deployment = Deployment(subscribe(spark, config), folder, topic)
    deployment.run_for(seconds, config.interval_sec)
    return deployment


def run_trial_on_stored_messages(
    spark: SparkSession, data_dir: str, folder: str
) -> Deployment:
    """Run one batch of both jobs in live mode, then restart them to drain the remaining stored messages."""
    with replay(spark, CAR_MESSAGES, data_dir) as messages:
        deployment = Deployment(
            messages, folder, FolderTopic(spark, f"{folder}/published", "counts")
        )
        deployment.run_for(seconds=0)
        for job in deployment.jobs:
            job.drain()
    return deployment


def live_broker_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial of the counting and echo jobs on the configured broker, or on stored messages if none is set."""
    folder = new_folder(spark, "trial")
    config = load_job_config(spark)
    if config is None:
        source = "stored_messages"
        deployment = run_trial_on_stored_messages(spark, data_dir, folder)
    else:
        seconds = float(
            spark.conf.get(f"{SETTINGS_PREFIX}trialSeconds", str(TRIAL_SECONDS))
        )
        source = "broker"
        deployment = run_trial_on_broker(spark, config, folder, seconds)
    return deployment.report().select(lit(source).alias("source"), "*")
