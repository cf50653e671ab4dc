"""Queries that run each operator on a full stored table with production settings.

Each query returns a compact report, with counts and digests in place of the operator's output text and
token ids, so that runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    inline,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
)

from roadtally.llm.language import fit_language_model, identify_language
from roadtally.llm.mixing import MixConfig, plan_mix
from roadtally.llm.neighbours import nearest_neighbours
from roadtally.llm.packing import pack_documents
from roadtally.llm.quality_model import fit_quality_model, score_quality
from roadtally.llm.quality_rules import apply_quality_rules
from roadtally.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, scan_secrets
from roadtally.llm.simhash import near_duplicate_classes
from roadtally.llm.substrings import remove_repeats
from roadtally.llm.text import split_words
from roadtally.llm.tokens import ID_BYTES
from roadtally.llm.urls import ALLOW, BLOCK, filter_urls
from roadtally.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
PAGES = Table("pages", "page_id bigint, url string, html string")

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Each rule is (host, path prefix, action).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words and report each document's word counts and remaining-text digest."""
    deduped = remove_repeats(DOCUMENTS.read(spark, data_dir), min_words=20).withColumn(
        "kept", split_words("kept_text")
    )
    return deduped.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        size("repeats").alias("n_repeats"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, and their destination shards."""
    plan = plan_mix(DOCUMENTS.read(spark, data_dir), TRAINING_MIX)
    num_sampled = aggregate(
        "draws", lit(0).cast("long"), lambda acc, draw: acc + draw["taken"]
    )
    exploded = plan.withColumn("copy", explode(sequence(lit(1), "copies")))
    shards = col("draws.shard").alias("shards")
    return exploded.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        num_sampled.alias("taken"),
        "key.source",
        shards,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed sequences and a checksum of its token ids."""
    return explode_pieces(pack_for_training(DOCUMENTS.read(spark, data_dir))).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack 4,096-token sequences using the tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    Sequences whose length is a power of two can be batched directly and are not padded.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    powers = {2**exponent for exponent in range(SEQUENCE_TOKENS.bit_length())}
    return pack_documents(
        docs,
        path,
        end_id=END_OF_DOCUMENT_ID,
        capacity=SEQUENCE_TOKENS,
        unpadded_lengths=powers,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of ``ids`` and that slice's CRC-32."""

    def with_ids(piece: Column) -> Column:
        start, length = (
            (piece[name] * ID_BYTES).cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", start + 1, length))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_ids)))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, boilerplate counts and whether it passes the quality rules."""
    annotated = apply_quality_rules(DOCUMENTS.read(spark, data_dir))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    boilerplate_cols = [
        size("removed_lines").alias("n_removed_lines"),
        "n_removed_words",
    ]
    return annotated.select(
        "doc_id", *stat_cols, "base_failed", "kept", *boilerplate_cols, "depleted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score. One fifth of the documents are held out from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    scored = score_quality(
        docs, fit_quality_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    )
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which rule matched its URL or an alias."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "action")
    )
    verdicts = filter_urls(PAGES.read(spark, data_dir), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and a digest of the spans matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = near_duplicate_classes(
        DOCUMENTS.read(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "class_size"
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
