"""Turn raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. Results are materialized as Parquet under
``spark.checkpoint.dir``, so losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadtally.llm.mixing import mix_sources
from roadtally.llm.quality_rules import apply_quality_rules
from roadtally.llm.queries import (
    DOCUMENTS,
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    TRAINING_MIX,
    explode_pieces,
    pack_for_training,
)
from roadtally.llm.secret_scan import scan_secrets
from roadtally.llm.simhash import drop_near_duplicates
from roadtally.session import build_session
from roadtally.storage import materialize, stores_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest."""
    return _with_text(apply_quality_rules(docs).filter("kept"), "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest document id."""
    return _with_text(
        drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE), "text"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents."""
    return _with_text(scan_secrets(docs), "redacted_text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return _with_text(mix_sources(docs, TRAINING_MIX), "text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. Return the chunks, each with its token ids and position in a sequence."""
    return explode_pieces(pack_for_training(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_dedup", deduplicate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


@stores_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null and empty texts, and the second drops duplicate rows. A null id, language or
    source is passed through. Other columns are dropped, and an empty table gives an empty result.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def _with_text(docs: DataFrame, text_col: str) -> DataFrame:
    """Project to the documents schema, using ``text_col`` as the text and recomputing ``n_chars``."""
    length = F.length(text_col).cast("long")
    return docs.select(
        "doc_id", col(text_col).alias("text"), "lang", "source", length.alias("n_chars")
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
