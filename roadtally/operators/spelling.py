"""Exact edit-distance matching using equi-joins instead of an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    inline,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    when,
)

from roadtally.functions.columns import floor_div
from roadtally.operators.joins import materialize_lookup


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Return edges (``left``, ``right``) connecting distinct ``text`` values at edit distance 1.

    Each string is expanded into itself and its single-character deletion variants. Strings that share a
    variant and deletion position differ by a substitution; a variant equal to another input string
    indicates an insertion. Matching strings are linked to one representative instead of pairwise,
    which gives the same connected components with a linear number of edges.
    """
    text, deletion_pos = col("text"), col("cut")
    variant = when(deletion_pos == 0, text).otherwise(
        overlay(text, lit(""), deletion_pos, lit(1))
    )
    variant_window = Window.partitionBy("remainder").orderBy("cut", "text")
    deletion_match = first(when(deletion_pos == 0, text)).over(variant_window)
    substitution_match = F.min("text").over(Window.partitionBy("remainder", "cut"))
    return (
        texts.select("text", explode(sequence(lit(0), F.length(text))).alias("cut"))
        .withColumn("remainder", variant)
        .withColumn("whole_text", deletion_match)
        .select(
            text.alias("left"),
            coalesce("whole_text", substitution_match).alias("right"),
        )
        .filter(col("left") != col("right"))
    )


def fuzzy_join(
    df: DataFrame,
    text_column: str,
    entries: DataFrame,
    entry_column: str,
    max_edits: int,
) -> DataFrame:
    """Join each row to the entries within Levenshtein distance ``max_edits`` of its text, adding ``distance``.

    Each entry is split into ``max_edits + 1`` segments. At least one must appear unchanged in a matching
    text at nearly the same position (Li et al., "Pass-Join", 2011). Distance is computed only for pairs
    that share such a segment. Pairs that share multiple segments produce duplicate rows.
    """
    length = col("_length")
    segment_index = col("_piece_no")
    shift = col("_shift")
    segment_start = floor_div(length * segment_index, max_edits + 1).cast("int")
    segment_length = (
        floor_div(length * (segment_index + 1), max_edits + 1).cast("int")
        - segment_start
    )
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    segments = (
        entries.withColumn("_length", F.length(entry_column))
        .withColumn("_piece_no", segment_indices)
        .withColumn("_piece", substr(entry_column, segment_start + 1, segment_length))
    )
    probes = (
        df.select("*", inline(_probe_positions(max_edits)))
        .withColumn("_length", F.length(text_column) - col("_growth"))
        .filter((length >= 0) & (segment_start + shift >= 0))
        .withColumn(
            "_piece", substr(text_column, segment_start + shift + 1, segment_length)
        )
    )
    return (
        probes.join(materialize_lookup(segments), ["_length", "_piece_no", "_piece"])
        .withColumn("distance", levenshtein(text_column, entry_column, max_edits))
        .filter(col("distance") >= 0)
        .select(*df.columns, *entries.columns, "distance")
    )


def _probe_positions(max_edits: int) -> Column:
    """Enumerate the possible shifts of an unedited segment in a text ``_growth`` characters longer than the entry.

    There is always an unedited segment ``n`` with at most ``n`` edits before it and the rest after it.
    """
    deltas = range(-max_edits, max_edits + 1)
    return array(
        *(
            struct(
                lit(length_diff).alias("_growth"),
                lit(segment_index).alias("_piece_no"),
                lit(shift).alias("_shift"),
            )
            for length_diff in deltas
            for segment_index in range(max_edits + 1)
            for shift in deltas
            if abs(shift) <= segment_index
            and abs(length_diff - shift) <= max_edits - segment_index
        )
    )
