"""Serialize counts as records for publishing, and parse published records back into counts."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from roadtally.functions.columns import coalesce_zero
from roadtally.functions.records import (
    extract_canonical_fields,
    is_canonical_record,
    parse_with_sentinel,
    record_json,
    send_time_key,
    extract_single_object,
    extract_typed_fields,
)
from roadtally.functions.text import byte_length, decode_utf8
from roadtally.functions.times import parse_time
from roadtally.operators.costly import with_costly_column
from roadtally.sources.tables import PARTITION_KEY

RECORD_FIELDS = ["name", "total", "date_time"]
OK = "ok"


class MessageKey(Enum):
    """Key strategy for outgoing messages. Keying by name keeps each name in one partition."""

    SEND_TIME = "time"
    NAME = "name"
    NONE = "none"

    def column(self) -> Column:
        if self is MessageKey.SEND_TIME:
            return send_time_key()
        return col("name") if self is MessageKey.NAME else lit(None).cast("string")


def to_records(counts: DataFrame, date_time: Column) -> DataFrame:
    """Convert counts to typed records with a ``yyyy-MM-dd HH:mm:ss`` timestamp string."""
    return counts.select("name", col("total").cast("int"), date_time.alias("date_time"))


def to_messages(
    records: DataFrame, key: MessageKey = MessageKey.SEND_TIME
) -> DataFrame:
    """Serialize records into ``key`` and ``value`` columns for writing to a topic."""
    # Reading the clock disables codegen for a projection, so build the JSON in a separate one.
    return with_costly_column(records, "value", record_json(*RECORD_FIELDS)).select(
        key.column().alias("key"), "value"
    )


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse and validate each ``msg_value`` as a record.

    Adds ``status``, which is "ok" or the first validation error, and the typed ``name``, ``total`` and
    ``date_time``, which are null unless the status is "ok".
    """
    is_canonical = col("_as_written")
    record = col("_object")
    canonical_fields = extract_canonical_fields("_text")
    parsed_fields = extract_typed_fields(record)
    field_exprs = {
        field: when(is_canonical, canonical_fields[field]).otherwise(
            parsed_fields[field]
        )
        for field in RECORD_FIELDS
    }
    status = (
        when(byte_length("msg_value") == 0, "empty")
        .when(~is_canonical & record.isNull(), "not_object")
        .when(col("name").isNull(), "bad_name")
        .when(coalesce_zero("total") < 1, "bad_total")
        .when(col("date_time").isNull(), "bad_time")
        .otherwise(OK)
    )
    return (
        messages.withColumn("_text", decode_utf8("msg_value"))
        .withColumn("_as_written", is_canonical_record("_text"))
        .withColumn("_parsed", when(~is_canonical, parse_with_sentinel("_text")))
        .transform(
            with_costly_column, "_object", extract_single_object("_parsed", "_text")
        )
        .withColumns(field_exprs)
        .transform(with_costly_column, "date_time", parse_time("date_time"))
        .transform(with_costly_column, "status", status)
        .withColumns(
            {field: when(col("status") == OK, col(field)) for field in RECORD_FIELDS}
        )
        .drop("_text", "_as_written", "_parsed", "_object")
    )


def valid_records(messages: DataFrame) -> DataFrame:
    return parse_records(messages).filter(col("status") == OK).drop("status")


def deduplicate_records(messages: DataFrame) -> DataFrame:
    """Return deduplicated valid records, treating a repeated key and value within a partition as a resend."""
    distinct_messages = messages.select(
        *PARTITION_KEY, "msg_key", "msg_value"
    ).distinct()
    return valid_records(distinct_messages).select(*RECORD_FIELDS)
