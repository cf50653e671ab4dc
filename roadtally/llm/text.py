"""Column expressions for document text. Null text is treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from roadtally.functions.columns import ColumnOrName


def coalesce_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes. Unlike ``str.split``, ``bytes.split`` splits only on ASCII whitespace."""
    return coalesce_empty(text).cast("binary")


def split_words(text: ColumnOrName) -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    return array_remove(
        split(regexp_replace(coalesce_empty(text), r"[\t-\r]", " "), " "), ""
    )


def word_count(text: ColumnOrName) -> Column:
    return size(split_words(text)).cast("long")


def first_words(text: ColumnOrName, count: Column) -> Column:
    """Truncate the text after its first ``count`` words, preserving the original whitespace."""
    words_with_whitespace = regexp_extract_all(
        coalesce_empty(text), lit(r"\G\s*+\S++"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, count.cast("int")), "")


def document_key(*extra_cols: ColumnOrName) -> Column:
    """Build a composite key that identifies a document even if ``doc_id`` is null or not unique. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        *extra_cols
    )


def uniform_hash(*cols: ColumnOrName) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / lit(float(1 << 53))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Referenced directly in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]
