"""Parse input lines of the form ``yyyy-MM-dd HH:mm:ss,<name>``.

Fields are positional, with no quoting or trimming. Trailing commas are ignored,
so ``a,,b`` has an empty name and ``a,,`` has no name.

Each function accepts a binary or string column. A comma is never part of a multi-byte UTF-8
sequence, so a line can be split first and only the required field decoded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
    when,
)

from roadtally.functions.columns import ColumnOrName, as_column
from roadtally.functions.text import decode_utf8
from roadtally.functions.times import parse_time

# The echo job's message prefix and its placeholder for null values.
ECHO_PREFIX = "kafka: "
NULL_TEXT = "null"


def _as_text(line: ColumnOrName) -> Column:
    return as_column(line).cast("string")


def has_name(line: ColumnOrName) -> Column:
    """Check whether the line has a second field. Never returns null."""
    text = _as_text(line)
    # The regex alone would suffice; the cheaper checks short-circuit it for typical lines.
    return (
        text.isNotNull()
        & text.contains(",")
        & (~text.endswith(",") | text.rlike(",[^,]"))
    )


def name_of(line: ColumnOrName) -> Column:
    """Return the second field verbatim, or null if it is missing."""
    second_field = substring_index(substring_index(_as_text(line), ",", 2), ",", -1)
    return when(has_name(line), make_valid_utf8(second_field))


def time_text_of(line: ColumnOrName) -> Column:
    """Return the first field verbatim."""
    return make_valid_utf8(substring_index(_as_text(line), ",", 1))


def event_time_of(line: ColumnOrName) -> Column:
    """Return the event time, or null if the first field fails strict timestamp parsing."""
    return parse_time(substring_index(_as_text(line), ",", 1))


def extra_fields_of(line: ColumnOrName) -> Column:
    """Count the fields after the name, assuming the line has one."""
    text = _as_text(line)
    field_count = size(split(regexp_replace(text, r"(?<!,),++\z", ""), ","))
    return when(substring_index(text, ",", 2) == text, 0).otherwise(field_count - 2)


def reject_reason(line: ColumnOrName) -> Column:
    """Return the rejection reason for a line without a name, or null if it has one."""
    text = _as_text(line)
    return (
        when(text.isNull(), "null_value")
        .when(text == "", "empty_value")
        .when(~text.contains(","), "no_comma")
        .when(~has_name(line), "no_name")
    )


def repair_separator(line: ColumnOrName) -> Column:
    """Decode the line and replace its first semicolon, tab or pipe with a comma."""
    return regexp_replace(decode_utf8(line), r"\A([^;\t|]*+)[;\t|]", "$1,")


def echo_line(line: ColumnOrName) -> Column:
    return concat(lit(ECHO_PREFIX), coalesce(decode_utf8(line), lit(NULL_TEXT)))


def strip_echo_prefix(line: ColumnOrName) -> Column:
    """Remove the echo prefix, returning null if the line doesn't start with it."""
    line = as_column(line)
    return when(line.startswith(ECHO_PREFIX), substr(line, lit(len(ECHO_PREFIX) + 1)))
