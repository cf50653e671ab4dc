"""Row-level transformations of raw messages, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from roadtally.functions.lines import (
    echo_line,
    event_time_of,
    has_name,
    name_of,
    reject_reason,
)
from roadtally.functions.text import decode_utf8
from roadtally.operators.costly import with_costly_column
from roadtally.sources.tables import MESSAGE_SCHEMA, POSITION_KEY

REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"


def with_name(messages: DataFrame) -> DataFrame:
    """Add a ``name`` column, which is null if the line has no name."""
    return messages.withColumn("name", name_of("msg_value"))


def filter_named(messages: DataFrame) -> DataFrame:
    """Keep messages that have a name, and add it as ``name``."""
    return with_name(messages.filter(has_name("msg_value")))


def require_name(messages: DataFrame) -> DataFrame:
    """Add a ``name`` column that fails the query when evaluated for a line with no name."""
    error_message = format_string(
        "malformed line in topic %s, partition %d, offset %d", *POSITION_KEY
    )
    return messages.withColumn(
        "name", coalesce(name_of("msg_value"), raise_error(error_message))
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Return messages that have no name, unchanged except for an added rejection ``reason``."""
    return messages.filter(~has_name("msg_value")).withColumn(
        "reason", reject_reason("msg_value")
    )


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add an ``event_time`` column, which is null if the line has no parseable timestamp."""
    return with_costly_column(messages, "event_time", event_time_of("msg_value"))


def filter_named_and_timed(messages: DataFrame) -> DataFrame:
    """Add ``name`` and ``event_time``, keeping only messages that have both."""
    return with_event_time(filter_named(messages)).filter(col("event_time").isNotNull())


def with_sender(messages: DataFrame) -> DataFrame:
    return messages.withColumn("sender", decode_utf8("msg_key"))


def filter_keyed(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null key, and add the decoded key as ``sender``."""
    return with_sender(messages.filter(col("msg_key").isNotNull()))


def echo_lines(messages: DataFrame) -> DataFrame:
    return messages.select(echo_line("msg_value").alias("line"))


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop outgoing rows whose ``value`` is null or empty."""
    return df.filter(col("value") != "")
