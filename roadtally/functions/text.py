"""UTF-8 decoding and string helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
)

from roadtally.functions.columns import ColumnOrName, as_column, coalesce_zero

# Whitespace characters trimmed from both ends of a name.
PADDING = " \t\r\n"


def decode_utf8(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return make_valid_utf8(as_column(raw).cast("string"))


def is_damaged(raw: ColumnOrName) -> Column:
    """Check whether the bytes are invalid UTF-8. Returns false for null."""
    return coalesce(~is_valid_utf8(as_column(raw).cast("string")), lit(False))


def byte_length(raw: ColumnOrName) -> Column:
    """Return the length in bytes, or 0 for null."""
    return coalesce_zero(octet_length(raw))


def fold_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison, without Unicode normalisation."""
    return lower(btrim(text, lit(PADDING)))
