"""Integer sets stored as bitmaps, with one 64-bit mask per word of 64 consecutive values.

Offsets are nearly consecutive, so aggregating their bits with ``bit_or`` deduplicates them and
compresses the set about 64-fold before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    length,
    lit,
    shiftleft,
    shiftright,
    substring_index,
    when,
)

from roadtally.functions.columns import ColumnOrName, as_column

WORD_BITS = 6
WORD_SIZE = 1 << WORD_BITS


def _shift_to_bit(mask: int, number: ColumnOrName) -> Column:
    bit_index = as_column(number).bitwiseAND(WORD_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(mask).cast("long"), bit_index)


def word_index(number: ColumnOrName) -> Column:
    return shiftright(number, WORD_BITS)


def bit_of(number: ColumnOrName) -> Column:
    """Return a mask with only the bit for ``number`` set."""
    return _shift_to_bit(1, number)


def mask_contains(mask: ColumnOrName, number: ColumnOrName) -> Column:
    """Check whether the bit for ``number`` is set in its word's mask."""
    return as_column(mask).bitwiseAND(bit_of(number)) != 0


def count_below(mask: ColumnOrName, number: ColumnOrName) -> Column:
    """Count the values below ``number`` in its word's mask."""
    return bit_count(mask_below(mask, number))


def mask_below(mask: ColumnOrName, number: ColumnOrName) -> Column:
    """Clear the bit for ``number`` and all higher bits."""
    return as_column(mask).bitwiseAND(bitwise_not(_shift_to_bit(-1, number)))


def run_starts(mask: ColumnOrName) -> Column:
    """Keep only the lowest bit of each run of consecutive set bits."""
    return as_column(mask).bitwiseAND(bitwise_not(shiftleft(mask, 1)))


def value_at_bit(word: ColumnOrName, bit_index: Column | int) -> Column:
    return shiftleft(word, WORD_BITS) + bit_index


def max_in_word(word: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the largest value in a word's mask, or null if the mask is empty."""
    return when(as_column(mask) != 0, value_at_bit(word, length(F.bin(mask)) - 1))


def min_in_word(word: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the smallest value in a word's mask, or null if the mask is empty."""
    trailing_zeros = length(substring_index(F.bin(mask), "1", -1))
    return when(as_column(mask) != 0, value_at_bit(word, trailing_zeros))
