"""Synthetic test documents and pure Python reference implementations of the library's text rules."""

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    *[None, "", " \t\n\x0b\f\r", "one", "a b c", "123 456", "?!"],
    *[
        "no\xa0break em space next\x85line unit\x1fend",
        "🚗 İstanbul ΟΔΟΣ STRAẞE é 東京",
        "\x00 nul",
    ],
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "_found",
    "_record",
    "_words",
    "_salt",
    "_copies",
    "bucket",
    "group",
    "print",
    "a.b",
]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random digit-free words, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubcdfg")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_document(doc_id, text, source="web", lang="en"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents(first_id=1000):
    """Build rows covering the edge-case texts, a very long text, duplicates, an ID conflict and nulls in each column."""
    rows = [make_document(first_id + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [make_document(first_id + 50, generate_text("long", 70_000))]
    rows += [make_document(first_id + 51, generate_text("repeated", 80))] * 3
    rows += [
        make_document(first_id + 52, generate_text(seed, 70))
        for seed in ("this", "that")
    ]
    return [
        *rows,
        make_document(None, generate_text("nameless", 90), None, None),
        (None,) * 5,
    ]


def create_df(spark, rows, partitions=3):
    table = pa.table(
        [[row[col_idx] for row in rows] for col_idx in range(len(SCHEMA))],
        schema=SCHEMA,
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df, *output_cols):
    """Add columns whose names collide with an operator's output and internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *output_cols))
    )


def records(df):
    return df.toArrow().to_pylist()


def assert_user_columns_preserved(result):
    assert {row[name] for row in result for name in INTERNAL_COLUMN_NAMES} == {"mine"}
