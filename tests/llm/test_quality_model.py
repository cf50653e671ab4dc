"""Test the additive model on known functions, and quality scoring on held-out documents."""

import zlib

import numpy as np
import pyarrow.parquet as pq

from roadtally.llm.additive import fit_additive
from roadtally.llm.quality_model import fit_quality_model, score_quality
from roadtally.llm.queries import LABELS, quality_scores
from tests.llm.corpus import (
    assert_user_columns_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)


def test_predicts_labels_of_held_out_documents(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(LABELS.path(larger_sample_dir)).to_pylist()
    }
    result = quality_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in result
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_pairwise_interaction_outperforms_main_effects_only():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)) & (abs(features[:, 0]) < 0.8)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:])

    model = fit_additive(features[:2000], labels[:2000], pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert compute_accuracy(model) > 0.93
    assert compute_accuracy(fit_additive(features[:2000], labels[:2000], pairs=0)) < 0.7


def test_predicts_smoothed_base_rate_for_empty_or_single_class_training_data():
    features = np.zeros((4, 2))
    assert (
        fit_additive(features[:0], np.ones(0)).probabilities(features).tolist()
        == [0.5] * 4
    )
    assert np.allclose(fit_additive(features, np.ones(4)).probabilities(features), 0.9)


def test_handles_edge_case_rows_and_labels(spark):
    # The spam text is synthetic test data.
    rows = [
        make_document(
            n, generate_text(n, 60 + n) if n % 2 else "BUY!!! $$$ " * (30 + n)
        )
        for n in range(60)
    ] + make_edge_case_documents()
    labels = [(n, n % 2) for n in range(40)] * 2 + [
        (None, 1),
        (41, None),
        (1000, 0),
        (1000, 1),
        (1051, 1),
        (7777, 0),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "quality_score", "label", "quality"
    )
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int"), max_rows=35
    )
    result = records(score_quality(docs_df, model))
    assert len(result) == len(rows)
    assert_user_columns_preserved(result)
    scores = {row["doc_id"]: row["quality_score"] for row in result}
    assert (
        all(0 <= row["quality_score"] <= 1 for row in result)
        and scores[1000] == scores[1001]
    )
    assert [round(scores[n]) for n in range(40, 60)] == [0, 1] * 10
