"""Compare reports that can be expressed in SQL with their reference SQL."""

import duckdb
import pyarrow.parquet as pq
import pytest

from roadtally.crosscheck import get_reference_sql
from roadtally.llm.queries import DOCUMENTS, quality_verdicts, repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document, create_df, generate_text
from tests.sql import normalize_table


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd_corpus"))
    boilerplate = generate_text("menu", 40)
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        make_document(
            100 + n, f"{boilerplate}\nPage {n}\n{generate_text(n, 12 * n)}", None
        )
        for n in range(8)
    ]
    rows += [make_document(200, "once more\n" * 40)] * 2 + [
        make_document(None, f"{generate_text('nameless', 30)} {boilerplate}")
    ]
    create_df(spark, rows).write.parquet(DOCUMENTS.path(data_dir))
    return data_dir


@pytest.mark.parametrize("corpus", ["larger_sample_dir", "odd_corpus"])
@pytest.mark.parametrize("query", [repeated_passages, quality_verdicts])
def test_result_matches_reference_sql(spark, request, corpus, query):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as conn:
        conn.from_arrow(pq.read_table(DOCUMENTS.path(data_dir))).create(DOCUMENTS.name)
        expected = normalize_table(conn.sql(get_reference_sql(query)).to_arrow_table())
    actual = normalize_table(query(spark, data_dir).toArrow())
    assert actual.schema == expected.schema
    assert actual.to_pylist() == expected.to_pylist()
