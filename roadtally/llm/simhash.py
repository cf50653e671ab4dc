"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Documents are clustered by fingerprint alone. Fingerprints are deduplicated before the similarity search,
so any number of exact duplicates contributes a single entry.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, struct

from roadtally.functions.columns import ColumnOrName, unique_column_name
from roadtally.llm.popcount_grid import hamming_links
from roadtally.llm.text import document_key, utf8_bytes
from roadtally.operators.components import connected_components
from roadtally.operators.joins import look_up
from roadtally.storage import materialize, stores_result

HASH_SEED = 42
# The largest batch that cannot overflow the 16-bit counters.
SHINGLES_PER_STEP = 65_535


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter
    text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(content.as_py(), shingle_words) for content in texts],
            pa.int64(),
        )

    return compute_fingerprints(utf8_bytes(text))


@stores_result
def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the
    smallest ID in the class, or null if all its IDs are null), ``class_size`` and ``is_representative``.
    The representative is the document with that ID, with ties broken by the smallest text hash.
    Duplicate rows get identical results. Texts without words all have fingerprint 0 and so share a class.
    """
    fingerprints = materialize(
        docs.select(document_key(), fingerprint("text", shingle_words)).toDF(
            "document", "print"
        )
    )
    sort_key = struct(isnull("document.doc_id").alias("without_id"), "document")
    unique_fingerprints = materialize(
        fingerprints.groupBy("print").agg(
            F.min(sort_key).alias("first"), count("*").alias("class_size")
        )
    )
    edges = hamming_links(unique_fingerprints.select("print"), max_distance)
    components = connected_components(edges).toDF("key", "component")

    def with_class_key(df: DataFrame) -> DataFrame:
        return look_up(df, col("print"), components).withColumn(
            "key", coalesce("component", "print")
        )

    agg_exprs = F.min("first")["document"].alias("first"), F.sum("class_size").alias(
        "class_size"
    )
    classes = materialize(
        with_class_key(unique_fingerprints).groupBy("key").agg(*agg_exprs)
    )
    return look_up(with_class_key(fingerprints), col("key"), classes).select(
        "document.*",
        col("print").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "class_size",
        (col("document") == col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one representative row per class from :func:`near_duplicate_classes`, with the columns of ``docs``."""
    classes = near_duplicate_classes(docs, shingle_words, max_distance)
    count_col = unique_column_name(docs, "_copies")
    representatives = classes.filter("is_representative").groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    key_counts = materialize(representatives.agg(count("*").alias(count_col)))
    deduped = look_up(
        docs, document_key(), key_counts.filter(col(count_col) == 1), "inner"
    )
    duplicate_keys = key_counts.filter(col(count_col) > 1)
    if not duplicate_keys.isEmpty():
        # Only representatives with exact duplicates need the dropDuplicates shuffle.
        deduped = deduped.unionByName(
            look_up(docs, document_key(), duplicate_keys, "inner").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduped.drop(count_col)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
