"""Rule-based quality filtering, with built-in functions only.

Menus, footers and licence notes give themselves away by standing in many documents of one host. Those
lines are removed, and a document that had little else in it is rejected. Two rules on the text as it
came, on its length and on repetition, reject more.

Only line hashes are shuffled for the counting, after being counted within each task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadtally.functions.columns import coalesce_zero, unique_column_name
from roadtally.llm.text import document_key, coalesce_empty, evaluate_once, split_words
from roadtally.operators.costly import with_costly_column
from roadtally.operators.joins import look_up
from roadtally.storage import materialize, stores_result

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """A line is boilerplate if it is above both ``line_documents`` and ``line_share`` of its host."""

    line_documents: int = 5
    line_share: float = 0.01
    min_words: int = 50
    max_repeated_percent: int = 50
    min_remaining_words: int = 30
    min_remaining_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Judge every document, and take its host's boilerplate out of it.

    Adds the columns of :func:`with_text_statistics` and of :func:`find_boilerplate`, and:

    - ``clean_text``: the text without the removed lines; null if the text is.
    - ``base_failed``: the text is too short, or repeats itself too much.
    - ``depleted``: removing lines left too few of its words.
    - ``kept``: neither of the two.

    A null or empty text has no words, and so fails. Repeated rows get the same result each.
    """
    judged = look_up(
        with_text_statistics(docs), _key(host), find_boilerplate(docs, host, limits)
    )
    judged = judged.withColumns(
        {
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
            "n_removed_words": coalesce_zero("n_removed_words"),
        }
    )
    total = col("n_words")
    remaining = col("n_words") - col("n_removed_words")
    repetitive = 100 * col("n_repeat_words") > limits.max_repeated_percent * total
    little_left = (remaining < limits.min_remaining_words) | (
        100 * remaining < limits.min_remaining_percent * total
    )
    judged = judged.withColumns(
        {
            "clean_text": _remove_lines(col("text"), col("removed_lines")),
            "base_failed": (total < limits.min_words) | repetitive,
            "depleted": (remaining < total) & little_left,
        }
    )
    return with_costly_column(judged, "kept", ~col("base_failed") & ~col("depleted"))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text, all 0 for a null one.

    - ``n_words``, and ``word_chars``: the code points in them.
    - ``n_symbols``: the characters among ``#*$%&|<>``.
    - ``n_dup_lines``: the lines with a word that equal an earlier line.
    - ``n_repeat_words``: the words in a run of three that the text has twice or more.
    """
    slot = unique_column_name(docs, "_words")
    text = coalesce_empty("text")
    its_words = col(slot)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size(its_words),
        "word_chars": length(concat_ws("", its_words)),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(its_words),
    }
    split = docs.withColumn(slot, split_words("text"))
    return split.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop(slot)


@stores_result
def find_boilerplate(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """For each document with boilerplate: its ``key``, ``removed_lines`` (from 0) and ``n_removed_words``.

    Lines are compared without regard to case, spacing and the value of numbers. Blank lines stay.
    Documents with the same text count as one, so that a text doesn't become boilerplate by being
    copied. Documents without a host form one host.
    """
    # Selected beside the lines, the key would hash the whole text again for each of them.
    keyed = docs.select(_key(host).alias("document"), "text")
    numbered = keyed.select(
        "document", posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    normalised = numbered.withColumn(
        "line", split_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    )
    lines = materialize(
        normalised.select(
            "document",
            "line_no",
            xxhash64("line").alias("line_hash"),
            size("line").alias("words"),
        )
    ).filter(col("words") > 0)

    host_line = struct("document.host", "line_hash")
    documents = count_distinct("document.text_hash")
    host_sizes = lines.groupBy(struct("document.host").alias("key")).agg(
        documents.alias("host_documents")
    )
    counts = lines.groupBy(host_line.alias("key")).agg(documents.alias("documents"))
    shared = materialize(counts.filter(col("documents") > limits.line_documents))
    frequent = look_up(shared, struct("key.host"), materialize(host_sizes)).filter(
        col("documents") > limits.line_share * col("host_documents")
    )
    return (
        look_up(lines, host_line, materialize(frequent), "inner")
        # Repeated rows bring the same lines again.
        .select(col("document").alias("key"), "line_no", "words")
        .distinct()
        .groupBy("key")
        .agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _key(host: str) -> Column:
    return document_key(col(host).alias("host"))


def _count_repeated_words(its_words: Column) -> Column:
    """Sorting a text's word triples brings equal ones together, at a cost of n log n for n words."""
    count = size(its_words) - 2
    members = ["first", "second", "third"]
    triples = arrays_zip(
        *(
            F.slice(its_words, start, count).alias(name)
            for start, name in enumerate(members, 1)
        ),
        sequence(lit(1), count).alias("start"),
    )

    def covered(ordered: Column) -> Column:
        def equals_previous(place: Column) -> Column:
            first, second, third = (
                ordered[place][name] == ordered[place - 1][name] for name in members
            )
            return third & second & first

        def positions(place: Column) -> Column:
            return sequence(ordered[place]["start"], ordered[place]["start"] + 2)

        repeats = F.filter(sequence(lit(1), size(ordered) - 1), equals_previous)
        both = transform(
            repeats, lambda place: concat(positions(place - 1), positions(place))
        )
        return size(array_distinct(flatten(both)))

    return when(count >= 2, evaluate_once(sort_array(triples), covered)).otherwise(0)


def _remove_lines(text: Column, removed: Column) -> Column:
    def rejoined(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(staying, lambda number: lines[number]), "\n")

    return when(
        size(removed) > 0, evaluate_once(F.split(text, "\n"), rejoined)
    ).otherwise(text)
