"""UTC timestamp helpers.

All functions use epoch arithmetic, so results are independent of the session time zone
and daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    octet_length,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

from roadtally.functions.columns import ColumnOrName, as_column, floor_div, floor_to

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The timestamp format of input lines and published records.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other input.

    Spark's cast validates the digits and date, but also accepts signs, padding, short fields and time zones.
    Checking the separators and both ends rejects those at a fraction of the cost of a regex.
    """
    text = as_column(text)

    def byte_at(position: int) -> Column:
        return substring(text.cast("binary"), position, 1)

    matches_format = (
        (octet_length(text) == len(TIME_FORMAT))
        & (text >= "0001")
        & byte_at(-1).between(b"0", b"9")
    )
    for position, symbol in enumerate(TIME_FORMAT, 1):
        if not symbol.isalpha():
            matches_format &= byte_at(position) == symbol.encode()
    return when(
        matches_format,
        timestamp_seconds(unix_timestamp(text.try_cast("timestamp_ntz"))),
    )


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``seconds``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds))


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` that contains ``timestamp``."""
    return floor_div(unix_seconds(timestamp), seconds)


def period_start(period_index: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return timestamp_seconds(as_column(period_index).cast("long") * seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def elapsed_ms(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down; negative if ``end`` is earlier."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)
