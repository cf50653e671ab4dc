"""Jobs that decode raw messages to text or parse them into typed rows. Each is a single scan with no shuffle."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.lines import event_time_of, extra_fields_of, time_text_of
from roadtally.functions.text import decode_utf8, is_damaged
from roadtally.operators.messages import filter_named
from roadtally.sources.tables import CAR_MESSAGES, POSITION_KEY


def decoded(messages: DataFrame) -> DataFrame:
    """Decode each key and value as UTF-8; ``damaged`` flags rows where either has invalid bytes."""
    return messages.select(
        *POSITION_KEY,
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
        (is_damaged("msg_key") | is_damaged("msg_value")).alias("damaged"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the fields of each line that has a name. An unparseable timestamp yields a null ``event_time``."""
    return filter_named(messages).select(
        *POSITION_KEY,
        time_text_of("msg_value").alias("time_text"),
        event_time_of("msg_value").alias("event_time"),
        "name",
        extra_fields_of("msg_value").alias("extra_fields"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored message to text and flag those with invalid UTF-8."""
    return decoded(CAR_MESSAGES.read(spark, data_dir))


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored lines into typed rows with an event time and a name."""
    return parse_messages(CAR_MESSAGES.read(spark, data_dir))
