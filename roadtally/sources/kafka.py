"""Kafka streaming source. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtally.config import BrokerConfig, JobConfig
from roadtally.storage import OwnFolder, shared_root

CONNECTOR = "kafka"

# Authentication settings and the consumer session timeout.
SECURITY_PROTOCOL = "SASL_SSL"
SASL_MECHANISM = "SCRAM-SHA-256"
LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"
SESSION_TIMEOUT_MS = 30_000

# A partition with more messages than this in one batch is split across multiple tasks.
MAX_MESSAGES_PER_TASK = 500_000
# The connector's sentinel for "latest" in the starting offsets JSON.
LATEST_OFFSET = -1


def _quote(text: str) -> str:
    escapes = str.maketrans({"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"})
    return f'"{text.translate(escapes)}"'


def connection_options(broker: BrokerConfig) -> dict[str, str]:
    """Return the options shared by readers and writers. They contain the password, so do not log them."""
    credentials = (
        f"username={_quote(broker.username)} password={_quote(broker.password)}"
    )
    return {
        "kafka.bootstrap.servers": broker.servers,
        "kafka.security.protocol": SECURITY_PROTOCOL,
        "kafka.sasl.mechanism": SASL_MECHANISM,
        "kafka.sasl.jaas.config": f"{LOGIN_MODULE} required {credentials};",
    }


def subscription_options(config: JobConfig) -> dict[str, str]:
    """Return the reader options. Starting offsets apply to the first run; later runs resume from the checkpoint."""
    options = connection_options(config.broker) | {
        "subscribe": ",".join(config.topics),
        "startingOffsets": config.starting_offsets,
        "maxRecordsPerPartition": str(MAX_MESSAGES_PER_TASK),
        "kafka.session.timeout.ms": str(SESSION_TIMEOUT_MS),
    }
    if config.partitions:
        options["maxOffsetsPerTrigger"] = str(config.max_messages_per_batch)
    if config.group_id:
        options["kafka.group.id"] = config.group_id
    if config.skip_expired:
        options["failOnDataLoss"] = "false"
    return options


def starting_offsets(offsets: DataFrame) -> str:
    """Build the ``startingOffsets`` JSON from one ``next_offset`` row per partition. Null means latest."""
    by_topic: dict[str, dict[int, int]] = {}
    for topic, partition, offset in offsets.select(
        "topic", "partition_id", "next_offset"
    ).collect():
        by_topic.setdefault(topic, {})[partition] = (
            LATEST_OFFSET if offset is None else offset
        )
    return json.dumps(by_topic, sort_keys=True)


def count_partitions(spark: SparkSession, config: JobConfig) -> int:
    """Query the broker for the total number of partitions in the configured topics.

    A probe query starting at the latest offsets reads almost no data but reports an end offset per partition.
    """
    options = subscription_options(replace(config, starting_offsets="latest"))
    temp_folder = OwnFolder(spark, f"{shared_root(spark)}/partitions-")
    writer = (
        spark.readStream.format(CONNECTOR)
        .options(**options)
        .load()
        .writeStream.format("noop")
    )
    try:
        probe = (
            writer.option("checkpointLocation", temp_folder.path)
            .trigger(availableNow=True)
            .start()
        )
        probe.awaitTermination()
    finally:
        temp_folder.remove()
    offsets = (
        probe.lastProgress
        and json.loads(probe.lastProgress.json)["sources"][0]["endOffset"]
    )
    if not offsets:
        raise RuntimeError(
            f"the broker reports no partitions for {', '.join(config.topics)}"
        )
    return sum(map(len, offsets.values()))


def subscribe(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Stream the configured topics with the same schema as the stored message tables.

    The rate limit depends on the partition count, which is fetched from the broker if not configured.
    """
    config = replace(
        config, partitions=config.partitions or count_partitions(spark, config)
    )
    records = (
        spark.readStream.format(CONNECTOR)
        .options(**subscription_options(config))
        .load()
    )
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_ts"),
        col("timestampType").alias("ts_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
