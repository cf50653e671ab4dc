"""The record that the counting job publishes: ``{"name":"...","total":3,"date_time":"..."}``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    java_method,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    substr,
    substring,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)

from roadtally.functions.columns import ColumnOrName, as_column
from roadtally.functions.times import TIME_FORMAT

# JSON escape sequences for names. The backslash must stay first to avoid double escaping.
SHORT_ESCAPES = {
    "\\": r"\\",
    '"': r"\"",
    "\b": r"\b",
    "\t": r"\t",
    "\n": r"\n",
    "\f": r"\f",
    "\r": r"\r",
}
# These and the remaining control characters are escaped as \u plus four lowercase hex digits,
# which makes a record safe to embed in HTML and JavaScript.
MARKUP_CHARACTERS = "<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"

_CANONICAL_RECORD_PATTERN = (
    r'\A\{"name":"[^"\\\x00-\x1f]*+","total":[1-9]\d{0,8},"date_time":"[\d :-]{19}"\}\z'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RAW_FIELDS_SCHEMA = "struct<name: variant, total: variant, date_time: string>"


def _hex_escape(character: str) -> str:
    return f"\\u{ord(character):04x}"


_ESCAPES = SHORT_ESCAPES | {
    character: _hex_escape(character)
    for character in [*map(chr, range(0x20)), *MARKUP_CHARACTERS]
    if character not in SHORT_ESCAPES
}


def escape_json(text: ColumnOrName) -> Column:
    """Escape text for use inside a JSON string in a published record."""
    text = escaped = as_column(text)
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    needs_escape = text.rlike(f"[{''.join(map(_hex_escape, _ESCAPES))}]")
    return when(needs_escape, escaped).otherwise(text)


def record_json(
    name: ColumnOrName, total: ColumnOrName, date_time: ColumnOrName
) -> Column:
    """Serialize a record in the exact wire format. ``to_json`` output is equivalent but not byte-identical."""
    return concat(
        lit('{"name":"'),
        escape_json(name),
        lit('","total":'),
        as_column(total).cast("string"),
        lit(',"date_time":"'),
        date_time,
        lit('"}'),
    )


def is_canonical_record(text: ColumnOrName) -> Column:
    """Check whether the text matches the :func:`record_json` layout with no escapes, as most records do."""
    return as_column(text).rlike(_CANONICAL_RECORD_PATTERN)


def extract_canonical_fields(text: ColumnOrName) -> dict[str, Column]:
    """Extract fields from text that passes :func:`is_canonical_record`, several times faster than a JSON parser."""
    raw = as_column(text).cast("binary")
    suffix_length = len(f',"date_time":"{TIME_FORMAT}"}}')
    without_suffix = substring(raw, 1, octet_length(text) - suffix_length).cast(
        "string"
    )
    without_prefix = substr(raw, lit(len('{"name":"') + 1)).cast("string")
    return {
        "name": substring_index(without_prefix, '"', 1),
        "total": substring_index(without_suffix, ":", -1).cast("int"),
        "date_time": substring(raw, -len(f'{TIME_FORMAT}"}}'), len(TIME_FORMAT)).cast(
            "string"
        ),
    }


def parse_with_sentinel(text: ColumnOrName) -> Column:
    """Parse arbitrary text as strict JSON, for use with :func:`extract_single_object`.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is
    wrapped in an array and followed by a sentinel containing the text's own hash.
    """
    wrapped = concat(
        lit("["), text, lit(',{"date_time":"'), _sentinel(text), lit('"}]')
    )
    return from_json(wrapped, f"array<{_RAW_FIELDS_SCHEMA}>", _STRICT_JSON_OPTIONS)


def extract_single_object(parsed: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the parsed object if the sentinel directly follows it (no trailing content), otherwise null."""
    return when(get(parsed, 1)["date_time"] == _sentinel(text), get(parsed, 0))


def extract_typed_fields(record: Column) -> dict[str, Column]:
    """Extract typed fields from the result of :func:`extract_single_object`.

    ``name`` must be a string and ``total`` a 32-bit integer literal; other values become null.
    """
    name, total = record["name"], record["total"]
    return {
        "name": when(schema_of_variant(name) == "STRING", name.cast("string")),
        "total": when(schema_of_variant(total) == "BIGINT", total.try_cast("int")),
        "date_time": record["date_time"],
    }


def _sentinel(text: ColumnOrName) -> Column:
    return xxhash64(text).cast("string")


def send_time_key() -> Column:
    """Return the current time in epoch milliseconds as a string message key, evaluated per row.

    ``current_timestamp`` is constant within a batch, which would route the whole batch to one partition.
    """
    return java_method(lit("java.lang.System"), lit("currentTimeMillis"))


def parse_send_time(key: ColumnOrName) -> Column:
    """Parse a :func:`send_time_key` into a timestamp, returning null for any other key."""
    text = as_column(key).cast("string")
    return when(text.rlike(r"\A\d{1,13}\z"), timestamp_millis(text.cast("long")))
