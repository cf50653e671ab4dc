"""Language identification with string kernels.

The similarity of two texts is the normalised overlap of their character n-grams, of all lengths up to a
limit: the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, "String kernels for native
language identification" (2016). Kernel ridge regression learns a one-vs-rest function per language.
With the Nystroem approximation, each function is a weighted sum of kernels against a few *landmark*
passages, so fitting only requires solving one small linear system.

The kernel is a dot product of presence vectors, so the landmarks and their coefficients reduce to a
single weight matrix. Scoring a batch of texts takes one matrix multiplication and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    make_valid_utf8,
    row_number,
    substring,
    when,
)

from roadtally.llm.arrays import find_sorted, mix_bits, sorted_distinct
from roadtally.llm.text import uniform_hash
from roadtally.operators.costly import with_expensive_fields
from roadtally.storage import materialize, temporary_steps

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
LANDMARK_CHARACTERS = 1000
CHARACTERS_PER_STEP = 1 << 18
CELLS_PER_PRODUCT = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has one row per sorted landmark n-gram and one column per language."""

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    max_rows: int = 8000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on the ``text`` and ``lang`` columns.

    Training uses a random sample of at most ``max_rows`` distinct full texts and ``num_landmarks`` passages
    from them, both balanced across languages. The number of languages must not exceed ``num_landmarks``.
    Rows with a null language or no letters are ignored. If none remain, the model has no languages.
    """
    spark = labelled_df.sparkSession
    with temporary_steps():
        sample_df = _balanced_sample(labelled_df, max_rows, num_landmarks, seed)
        start = greatest(
            lit(1), ((F.length("text") - LANDMARK_CHARACTERS) / 2).cast("int")
        )
        passages_df = sample_df.select(
            "rank",
            "lang",
            substring("text", start, LANDMARK_CHARACTERS).alias("passage"),
        )
        landmark_ngrams = [
            hash_ngrams(row.passage)
            for row in passages_df.orderBy("rank", "lang")
            .limit(num_landmarks)
            .collect()
        ]
        if not landmark_ngrams:
            return LanguageModel(
                [], np.empty(0, np.uint64), np.empty((0, 0), np.float32)
            )
        index = _LandmarkIndex(landmark_ngrams)

        @arrow_udf("array<double>")
        def compute_kernels(texts: pa.Array) -> pa.Array:
            return pa.array(
                [index.kernels(hash_ngrams(text.as_py())) for text in texts],
                pa.list_(pa.float64()),
            )

        repartitioned_df = sample_df.repartition(
            spark.sparkContext.defaultParallelism, "lang", "rank"
        )
        kernel_table = repartitioned_df.select(
            "lang", "rank", compute_kernels("text").alias("kernels")
        ).toArrow()
    kernel_table = kernel_table.sort_by([("lang", "ascending"), ("rank", "ascending")])
    languages, labels = np.unique(kernel_table["lang"].to_numpy(), return_inverse=True)
    sample_kernels = (
        kernel_table["kernels"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(kernel_table.num_rows, -1)
    )
    landmark_kernels = np.array([index.kernels(ngrams) for ngrams in landmark_ngrams])
    coefficients = _fit_kernel_ridge(
        sample_kernels, landmark_kernels, np.eye(len(languages))[labels], ridge
    )
    return LanguageModel(
        languages.tolist(), index.ngrams, index.multiply_out(coefficients)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``lang_score`` in [0, 1], using the full ``text`` as the only input.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken by language sort order. Duplicate rows get identical results.
    """
    labels = [*model.languages, UNDETERMINED]
    # The broadcast size is bounded by the number and length of the landmarks.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ngrams, model.weights)
    )

    @arrow_udf("struct<lang_pred: string, lang_score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        if len(valid_idx) and len(labels) > 1:
            outputs = np.vstack(
                list(_predict_batches(texts.drop_null(), *broadcast_model.value))
            )
            label_idx[valid_idx], scores[valid_idx] = outputs.argmax(
                axis=1
            ), outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_idx), scores], ["lang_pred", "lang_score"]
        )

    return with_expensive_fields(docs, predict(_text_with_letters()))


def hash_ngrams(text: str) -> np.ndarray:
    """Return sorted, distinct 64-bit n-gram hashes of the text, lowercased with single spaces around words."""
    code_points = np.frombuffer(
        " ".join(["", *text.lower().split(), ""]).encode("utf-32-le"), np.uint32
    )
    distinct_hashes = np.empty(0, np.uint64)
    for start in range(0, len(code_points), CHARACTERS_PER_STEP):
        chunk = code_points[
            start : start + CHARACTERS_PER_STEP + MAX_NGRAM_LENGTH - 1
        ] + np.uint64(1)
        hashes = [mix_bits(chunk)]
        for length in range(1, MAX_NGRAM_LENGTH):
            hashes.append(mix_bits(hashes[-1][:-1] + chunk[length:]))
        distinct_hashes = sorted_distinct(np.concatenate([distinct_hashes, *hashes]))
    return distinct_hashes


class _LandmarkIndex:
    """A bitmap index from each n-gram to the landmarks that contain it."""

    def __init__(self, landmark_ngrams: Sequence[np.ndarray]):
        self.ngrams = sorted_distinct(np.concatenate(landmark_ngrams))
        self._norms = np.sqrt([len(ngrams) for ngrams in landmark_ngrams])
        self._bits = np.zeros(
            (len(self.ngrams), (len(landmark_ngrams) + 7) // 8), np.uint8
        )
        for landmark_idx, ngrams in enumerate(landmark_ngrams):
            self._bits[find_sorted(self.ngrams, ngrams), landmark_idx // 8] |= (
                0x80 >> landmark_idx % 8
            )

    def kernels(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the normalised kernel between a text's n-grams and each landmark."""
        overlap_counts = self._presence(find_sorted(self.ngrams, ngrams)).sum(
            axis=0, dtype=np.uint16
        )
        return overlap_counts / (self._norms * np.sqrt(len(ngrams)))

    def multiply_out(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to equivalent n-gram weights."""
        scaled = coefficients / self._norms[:, None]
        step = CELLS_PER_PRODUCT // len(self._norms)
        chunks = (
            self._presence(slice(start, start + step)) @ scaled
            for start in range(0, len(self.ngrams), step)
        )
        return np.vstack([chunk.astype(np.float32) for chunk in chunks])

    def _presence(self, ngram_idx: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[ngram_idx], axis=1, count=len(self._norms))


def _text_with_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))


def _balanced_sample(
    labelled_df: DataFrame, max_rows: int, max_languages: int, seed: int
) -> DataFrame:
    """Sample distinct texts up to an equal quota per language, with a random ``rank`` within each language."""
    valid_df = labelled_df.select(
        _text_with_letters().alias("text"), col("lang").cast("string")
    ).dropna()
    hashed_df = valid_df.withColumn("lot", uniform_hash(lit(seed), "text"))
    counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("lot"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > min(max_languages, max_rows):
        raise ValueError("every language needs a landmark and a row of the sample")
    quota = max_rows // max(1, len(counts))
    # Downsample to about twice the quota first, so the window doesn't send all of a large language to one task.
    fractions = create_map(
        *(
            lit(item)
            for lang, count in counts
            for item in (lang, 2 * (quota + 10) / count)
        )
    )
    sampled_df = hashed_df.filter(
        col("lot") < fractions.cast("map<string, double>")[col("lang")]
    ).distinct()
    ranked_df = sampled_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    return materialize(ranked_df.filter(col("rank") <= quota))


def _fit_kernel_ridge(
    sample_kernels: np.ndarray,
    landmark_kernels: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit ridge regression on the Nystroem features and return one coefficient per landmark and target."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernels)
    is_nonzero = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = sample_kernels @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )


def _predict_batches(
    texts: pa.Array, ngrams: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield per-language regression scores for the texts, using one matrix multiplication per batch."""
    for batch in batched(texts, max(1, CELLS_PER_PRODUCT // len(ngrams))):
        presence = np.zeros((len(batch), len(ngrams)), np.float32)
        for row, text in zip(presence, batch):
            text_ngrams = hash_ngrams(text.as_py())
            row[find_sorted(ngrams, text_ngrams)] = len(text_ngrams) ** -0.5
        yield presence @ weights
