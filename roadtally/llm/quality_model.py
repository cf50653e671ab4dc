"""Interpretable quality scoring with an additive model over simple text features.

Feature extraction is the expensive step and runs on the executors without shuffling any text. The
model's lookup tables take a few kilobytes, and each shows how its feature contributes to the score.
"""

import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from roadtally.llm.additive import AdditiveModel, fit_additive
from roadtally.llm.text import utf8_bytes
from roadtally.operators.costly import with_costly_column

# Character classes to count, mapped to their Unicode category prefixes.
CHARACTER_CLASSES = {
    "capital": ("Lu", "Lt"),
    "letter": ("L", "M"),
    "digit": ("N",),
    "space": ("Z", "Cc"),
    "other": ("",),
}
SENTENCE_ENDS = (b".", b"!", b"?", b'"', "。".encode())


class TextFeatures(NamedTuple):
    """Model features. Field order defines the feature indices used by the model's terms."""

    words: float
    word_length: float
    words_per_line: float
    words_per_sentence: float
    letter_share: float
    capital_share: float
    digit_share: float
    symbol_share: float
    comma_rate: float
    distinct_word_share: float
    top_word_share: float
    repeated_triple_share: float
    repeated_line_share: float
    finished_line_share: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    seed: int = 0,
) -> AdditiveModel:
    """Train a model to predict ``label_col`` (0 or 1) from text, joining ``labels`` to ``docs`` on ``doc_id``.

    Training uses a random sample of at most ``max_rows`` labelled documents. Null ids and null labels are
    ignored, rows are deduplicated, and a document with both labels counts once per label. If there are no
    labels, every score is 0.5.
    """

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    def sample_distinct(df: DataFrame) -> DataFrame:
        return df.distinct().orderBy(xxhash64(lit(seed), *df.columns)).limit(max_rows)

    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    train_labels = sample_distinct(
        valid_labels.distinct().join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    examples = docs.select("doc_id", "text").join(broadcast(train_labels), "doc_id")
    # One doc_id can match many texts, so apply the row limit again after the join.
    train = sample_distinct(
        examples.select(
            "doc_id", "label", featurize(utf8_bytes("text")).alias("measures")
        )
    ).toArrow()
    features = (
        train["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextFeatures._fields))
    )
    return fit_additive(features, train["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, computed from the full ``text`` only.

    Null text is scored as empty text, whose features are all 0. Duplicate rows get the same score.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return with_costly_column(docs, "quality_score", score(utf8_bytes("text")))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of :class:`TextFeatures` per UTF-8 text."""
    return np.array([_extract_text_features(text.as_py()) for text in texts]).reshape(
        -1, len(TextFeatures._fields)
    )


def _build_char_class_table() -> np.ndarray:
    """Map each BMP code point to its character class index. The last entry covers all higher code points."""
    categories, inverse = np.unique(
        [unicodedata.category(chr(code)) for code in range(1 << 16)],
        return_inverse=True,
    )
    matches = [
        [category.startswith(prefixes) for prefixes in CHARACTER_CLASSES.values()]
        for category in categories
    ]
    return np.argmax(matches, axis=1).astype(np.uint8)[inverse]


_CHAR_CLASS_TABLE = _build_char_class_table()


def _extract_text_features(text: bytes) -> TextFeatures:
    words = text.split()
    if not words:
        return TextFeatures(*[0.0] * len(TextFeatures._fields))
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    class_counts = np.bincount(
        _CHAR_CLASS_TABLE.take(code_points, mode="clip"),
        minlength=len(CHARACTER_CLASSES),
    )
    num_capitals, num_other_letters, num_digits, num_spaces, num_other = (
        class_counts.tolist()
    )
    num_letters = num_capitals + num_other_letters
    num_non_space = max(1, len(code_points) - num_spaces)
    num_periods = text.count(b".")
    num_commas = text.count(b",")
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    word_counts = Counter(words)
    num_trigrams = max(0, len(words) - 2)
    return TextFeatures(
        words=len(words),
        word_length=num_non_space / len(words),
        words_per_line=len(words) / len(lines),
        words_per_sentence=len(words) / max(1, num_periods),
        letter_share=num_letters / num_non_space,
        capital_share=num_capitals / max(1, num_letters),
        digit_share=num_digits / num_non_space,
        symbol_share=(num_other - num_periods - num_commas) / num_non_space,
        comma_rate=num_commas / len(words),
        distinct_word_share=len(word_counts) / len(words),
        top_word_share=max(word_counts.values()) / len(words),
        repeated_triple_share=(
            num_trigrams - len(set(zip(words, words[1:], words[2:])))
        )
        / max(1, num_trigrams),
        repeated_line_share=1 - len(set(lines)) / len(lines),
        finished_line_share=sum(line.endswith(SENTENCE_ENDS) for line in lines)
        / len(lines),
    )
