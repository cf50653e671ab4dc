"""A write-ahead log of the messages ingested into a table, which makes loads idempotent.

Messages are identified by position, never by timestamp, because a row can arrive days late. New rows are
written to the log first, then applied to the table with the entry number as the version. If a step fails
in between, the next step completes it.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from roadtally.functions.columns import coalesce_zero
from roadtally.functions.times import DAY, period_number, period_start
from roadtally.sinks.tables import BatchTable
from roadtally.sources.tables import MESSAGE_SCHEMA, POSITION_KEY
from roadtally.storage import read_folders


class IngestionLog:
    """A log whose entries list new messages with their number of ``copies`` and the given ``extra_columns``."""

    def __init__(
        self, spark: SparkSession, path: str, extra_columns: Mapping[str, Column]
    ):
        self._details = [column.alias(name) for name, column in extra_columns.items()]
        empty_df = read_folders(spark, path, [], MESSAGE_SCHEMA)
        self._entries = BatchTable(spark, path, self._tally(_with_day(empty_df)).schema)

    def record(self, messages: DataFrame, version: int) -> None:
        """Append the rows not yet logged. A message's total count is its highest count in any single input."""
        incoming = _with_day(messages)
        logged = self._entries.read()
        if self._entries.batch_ids:
            changed_days = _find_changed_days(incoming, logged)
            if not changed_days:
                return
            is_changed_day = col("day").isin(changed_days)
            incoming = incoming.filter(
                is_changed_day
                & (col("msg_ts") >= period_start(lit(min(changed_days)), DAY))
            )
            logged = logged.filter(is_changed_day)
        logged_counts = logged.groupBy(*POSITION_KEY).agg(
            F.sum("copies").alias("taken")
        )
        joined = self._tally(incoming).join(logged_counts, POSITION_KEY, "left")
        new_messages = joined.withColumn(
            "copies", col("copies") - coalesce_zero("taken")
        ).filter(col("copies") > 0)
        self._entries.append(new_messages, version)

    def entries_from(self, min_version: int) -> Iterator[tuple[int, DataFrame]]:
        return (
            (version, self._entries.read(version))
            for version in self._entries.batch_ids
            if version >= min_version
        )

    def _tally(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy("day", *POSITION_KEY, *self._details).agg(
            count("*").alias("copies")
        )


def _with_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn("day", period_number("msg_ts", DAY))


def _find_changed_days(incoming: DataFrame, logged: DataFrame) -> list[int]:
    """Find the days whose position checksums differ from the log, without reading payloads or shuffling messages."""

    def compute_checksums(df: DataFrame, copies: Column) -> DataFrame:
        return df.groupBy("day").agg(
            F.sum(xxhash64(*POSITION_KEY).cast("decimal(20, 0)") * copies)
        )

    mismatches = compute_checksums(incoming, lit(1).cast("long")).subtract(
        compute_checksums(logged, col("copies"))
    )
    return [row.day for row in mismatches.collect()]
