"""Output topics backed by Kafka or by a Parquet folder."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.config import BrokerConfig
from roadtally.operators.messages import drop_empty
from roadtally.sinks.tables import BatchTable
from roadtally.sources import kafka


class PublishError(RuntimeError):
    """A batch could not be written to its topic."""


class Topic(ABC):
    """Sink for string ``key`` and ``value`` columns. If ``name`` is None, rows are routed by their ``topic`` column."""

    def __init__(self, name: str | None):
        self.name = name

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish all non-empty messages in parallel. A write error fails the batch, so it is retried on restart."""
        if self.name is not None:
            messages = messages.withColumn("topic", lit(self.name))
        try:
            self._write(drop_empty(messages).select("topic", "key", "value"), batch_id)
        except Exception as error:
            raise PublishError(
                f"batch {batch_id} did not reach {self.name or 'its topics'}"
            ) from error

    @abstractmethod
    def _write(self, messages: DataFrame, batch_id: int) -> None: ...


class KafkaTopic(Topic):
    """Kafka sink with at-least-once delivery: a batch retried after a crash is published again."""

    def __init__(self, broker: BrokerConfig, name: str | None = None):
        super().__init__(name)
        self._broker = broker

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        options = kafka.connection_options(self._broker)
        messages.write.format(kafka.CONNECTOR).options(**options).mode("append").save()


class FolderTopic(Topic):
    """Parquet sink that stores each batch of messages exactly once."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        super().__init__(name)
        self._table = BatchTable(spark, path, "topic string, key string, value string")

    def read(self) -> DataFrame:
        return self._table.read()

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        self._table.append(messages, batch_id)
