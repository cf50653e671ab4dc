"""Split a stream into valid and quarantined rows, so that a malformed message doesn't fail the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from roadtally.functions.lines import reject_reason
from roadtally.functions.records import parse_send_time
from roadtally.functions.text import decode_utf8
from roadtally.operators.messages import with_name
from roadtally.operators.records import OK, RECORD_FIELDS, parse_records
from roadtally.sinks.tables import SplitTables
from roadtally.sources.replay import replay
from roadtally.sources.tables import (
    CAR_MESSAGES,
    COUNT_MESSAGES,
    MESSAGE_COLUMNS,
    POSITION_KEY,
)
from roadtally.storage import new_folder
from roadtally.streaming.job import StreamJob


class LineValidator:
    """Routes each message to ``accepted`` with its parsed name, or to ``quarantine`` with a rejection reason."""

    def __init__(self, messages: DataFrame, folder: str):
        output = when(col("name").isNotNull(), "accepted").otherwise("quarantine")
        validated = with_name(messages).withColumns(
            {"reason": reject_reason("msg_value"), "output": output}
        )
        tables = SplitTables(
            messages.sparkSession, f"{folder}/batches", validated.schema
        )
        self.accepted = tables.output("accepted", [*MESSAGE_COLUMNS, "name"])
        self.quarantine = tables.output("quarantine", [*MESSAGE_COLUMNS, "reason"])
        self.job = StreamJob.per_batch(
            validated, tables.append, folder, reads_once=True
        )


class RecordReader:
    """Parses an output topic into typed ``records``, keeping the raw bytes of invalid messages in ``quarantine``."""

    def __init__(self, messages: DataFrame, folder: str):
        is_valid = col("status") == OK
        validated = (
            parse_records(messages)
            .withColumn("sent_at", parse_send_time("msg_key"))
            .withColumns(
                {
                    column: when(~is_valid, col(column))
                    for column in ("msg_key", "msg_value")
                }
            )
            .withColumn("output", when(is_valid, "records").otherwise("quarantine"))
        )
        self._tables = SplitTables(
            messages.sparkSession, f"{folder}/batches", validated.schema
        )
        self.records = self._tables.output(
            "records", [*POSITION_KEY, "msg_ts", *RECORD_FIELDS, "sent_at"]
        )
        self.quarantine = self._tables.output(
            "quarantine", [*MESSAGE_COLUMNS, "status"]
        )
        self.job = StreamJob.per_batch(
            validated, self._tables.append, folder, reads_once=True
        )

    def outcomes(self) -> DataFrame:
        """Return one row per message read, with its parse status and, if that is "ok", its record fields."""
        return self._tables.read().select(
            *POSITION_KEY, "status", *RECORD_FIELDS, "sent_at"
        )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages without a name, and return them with their rejection reasons."""
    with replay(spark, CAR_MESSAGES, data_dir) as messages:
        validator = LineValidator(messages, new_folder(spark, "sorted_lines"))
        validator.job.drain()
    return validator.quarantine.read().select(
        *POSITION_KEY, decode_utf8("msg_value").alias("value_text"), "reason"
    )


def read_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the output topics into typed records, quarantining malformed messages with their parse status."""
    with replay(spark, COUNT_MESSAGES, data_dir) as messages:
        reader = RecordReader(messages, new_folder(spark, "count_records"))
        reader.job.drain()
    return reader.outcomes()
