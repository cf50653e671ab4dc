"""Test each pipeline stage, and all queries on empty tables. The secret token in the test data is fake."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from roadtally.llm import queries
from roadtally.storage import store
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    records,
    split,
    with_conflicting_columns,
)

QUERIES = [
    *[
        queries.repeated_passages,
        queries.mixed_sources,
        queries.packed_pieces,
        queries.document_languages,
    ],
    *[
        queries.quality_verdicts,
        queries.quality_scores,
        queries.embedding_neighbours,
        queries.url_verdicts,
    ],
    *[queries.secret_findings, queries.near_duplicates],
]


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("no_corpus"))
    for table in (queries.DOCUMENTS, queries.LABELS, queries.EMBEDDINGS, queries.PAGES):
        spark.createDataFrame([], table.schema).write.parquet(table.path(corpus_dir))
    return corpus_dir


def test_each_stage_produces_expected_output(spark, tmp_path, either_join):
    rows = [
        make_document(
            n,
            f"{generate_text(n, 200)}\nAll rights reserved.",
            "web" if n < 12 else "books",
        )
        for n in range(15)
    ]
    rows += [
        make_document(20, generate_text(3, 200).upper()),
        make_document(21, f"{generate_text(21, 80)} token=made-up-1 end", "books"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + make_edge_case_documents()), "kept", "shard"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, "unused"), str(tmp_path / name))
        results.append(records(docs_df))
    filtered, deduplicated, redacted, mixed, packed = results

    def count_doc_ids(result):
        return Counter(row["doc_id"] for row in result)

    assert all(
        list(row) == SCHEMA.names and row["n_chars"] == len(row["text"])
        for result in results[:-1]
        for row in result
    )
    assert count_doc_ids(filtered) == Counter(
        [*range(15), 20, 21, 1050, *[1051] * 3, 1052, 1052, None]
    )
    assert {row["doc_id"] for row in filtered if "reserved" in row["text"]} == {
        12,
        13,
        14,
    }
    assert count_doc_ids(filtered) - count_doc_ids(deduplicated) == Counter(
        [20, 1051, 1051]
    )
    assert count_doc_ids(redacted) == count_doc_ids(deduplicated)
    assert [row["text"][-20:] for row in redacted if row not in deduplicated] == [
        "token=[REDACTED] end"
    ]
    word_counts = [
        sum(len(split(row["text"])) for row in result) for result in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert count_doc_ids(
        piece for piece in packed if piece["start"] == 0
    ) == count_doc_ids(mixed)


def test_run_cleans_up_intermediate_outputs(spark, no_corpus):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, no_corpus).collect() == []
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []
