"""Count and rank messages by topic, partition and offset, so that duplicates count once.

Offsets are packed into bitmasks on the map side, and only the masks are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    transform,
    when,
)

from roadtally.functions.bitmaps import (
    WORD_SIZE,
    bit_of,
    count_below,
    max_in_word,
    min_in_word,
    mask_below,
    mask_contains,
    value_at_bit,
    run_starts,
    word_index,
)
from roadtally.functions.columns import ColumnOrName, floor_div, coalesce_zero
from roadtally.operators.joins import materialize_lookup
from roadtally.operators.ordered import with_preceding
from roadtally.sources.tables import PARTITION_KEY, POSITION_KEY

# Each topic partition is sorted in blocks of 2 ** BLOCK_BITS consecutive offsets.
BLOCK_BITS = 18


def offset_block(offset: ColumnOrName) -> Column:
    return shiftright(offset, BLOCK_BITS)


def distinct_in_word() -> Column:
    """Return an aggregate that counts distinct offsets. Each group must fall within one bitmap word."""
    return bit_count(bit_or(bit_of("msg_offset")))


def count_messages(
    messages: DataFrame, *keys: str, alias: str = "messages"
) -> DataFrame:
    """Return the exact count of distinct messages per ``keys``."""
    return (
        messages.groupBy(
            *dict.fromkeys([*keys, *PARTITION_KEY]), word_index("msg_offset")
        )
        .agg(distinct_in_word().alias(alias))
        .groupBy(*keys)
        .agg(F.sum(alias).alias(alias))
    )


def ranked_offsets(messages: DataFrame) -> DataFrame:
    """Return each distinct offset with its 0-based ``rank`` within its topic partition."""
    positions = _explode_offsets(_with_count_before(_words(_bits(messages))), "_mask")
    return positions.select(*POSITION_KEY, _rank("msg_offset").alias("rank"))


def split_by_rank(messages: DataFrame, part_size: int) -> DataFrame:
    """Split each partition into consecutive parts of ``part_size`` messages, numbered from 0 as ``part``.

    Each output row is a segment of a part within one bitmap word, with its ``lowest`` and ``highest``
    offset and its ``size``. Only words that cross a part boundary are exploded into individual offsets.
    """
    preceding_count = coalesce_zero("_before")
    is_in_one_part = floor_div(preceding_count, part_size) == floor_div(
        preceding_count + bit_count("_mask") - 1, part_size
    )
    set_bits = F.filter(
        sequence(lit(0), lit(WORD_SIZE - 1)),
        lambda bit_index: mask_contains("_mask", bit_index),
    )
    masks = when(is_in_one_part, array("_mask")).otherwise(transform(set_bits, bit_of))
    return (
        _with_count_before(_words(_bits(messages)))
        .withColumn("_piece", explode(masks))
        .withColumns(
            {
                "lowest": min_in_word("_word", "_piece"),
                "highest": max_in_word("_word", "_piece"),
            }
        )
        .withColumns(
            {"part": floor_div(_rank("lowest"), part_size), "size": bit_count("_piece")}
        )
        .select(*PARTITION_KEY, "part", "lowest", "highest", "size")
    )


def with_rank(df: DataFrame, offset: str, messages: DataFrame) -> DataFrame:
    """Add ``rank``, the number of messages below ``offset`` in the row's partition. The offset need not exist."""
    df = df.withColumn("_word", word_index(offset))
    requested_words = df.select(
        *PARTITION_KEY, "_word", lit(0).cast("long").alias("_mask")
    )
    words = _words(
        _bits(messages).unionByName(requested_words),
        bool_or(col("_mask") == 0).alias("_asked"),
    )
    return (
        df.join(
            materialize_lookup(_with_count_before(words).filter("_asked")),
            [*PARTITION_KEY, "_word"],
        )
        .withColumn("rank", _rank(offset))
        .drop("_word", "_mask", "_asked", "_before")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ``lower`` and ``upper`` offsets of the messages on either side of each offset gap."""
    words = _with_preceding_words(
        _words(_bits(messages)), "_previous", F.max, max_in_word("_word", "_mask")
    )
    previous_offset = coalesce(
        max_in_word("_word", mask_below("_mask", "msg_offset")), "_previous"
    )
    return (
        _explode_offsets(words, run_starts("_mask"))
        .select(
            *PARTITION_KEY,
            previous_offset.alias("lower"),
            col("msg_offset").alias("upper")
        )
        .filter(col("lower") + 1 < col("upper"))
    )


def _bits(messages: DataFrame) -> DataFrame:
    return messages.select(
        *PARTITION_KEY,
        word_index("msg_offset").alias("_word"),
        bit_of("msg_offset").alias("_mask")
    )


def _words(bits: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return bits.groupBy(*PARTITION_KEY, "_word").agg(
        bit_or("_mask").alias("_mask"), *extra_aggregates
    )


def _with_preceding_words(
    words: DataFrame, alias: str, agg_func: Callable[[str], Column], value: Column
) -> DataFrame:
    block = offset_block(value_at_bit("_word", 0))
    return with_preceding(
        words, alias, agg_func, value, keys=PARTITION_KEY, order=["_word"], block=block
    )


def _with_count_before(words: DataFrame) -> DataFrame:
    return _with_preceding_words(words, "_before", F.sum, bit_count("_mask"))


def _explode_offsets(words: DataFrame, mask: ColumnOrName) -> DataFrame:
    """Explode the bitmask into one row per ``msg_offset``."""
    bit_positions = words.withColumn(
        "_place", explode(sequence(lit(0), lit(WORD_SIZE - 1)))
    )
    return bit_positions.filter(mask_contains(mask, "_place")).withColumn(
        "msg_offset", value_at_bit("_word", col("_place"))
    )


def _rank(offset: str) -> Column:
    return coalesce_zero("_before") + count_below("_mask", offset)
