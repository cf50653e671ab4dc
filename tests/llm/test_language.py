"""Test language identification on held-out documents and against exact kernel ridge regression on n-gram sets."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadtally.llm import language
from roadtally.llm.language import fit_language_model, identify_language, hash_ngrams
from roadtally.llm.queries import DOCUMENTS, document_languages
from tests.llm.corpus import (
    assert_user_columns_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)

SENTENCES = {
    "de": [
        "Der Hund schläft unter dem Tisch",
        "Wir gehen nicht mit den Kindern",
        "Das Wetter ist heute schön",
    ],
    "en": [
        "The dog sleeps under the table",
        "We are not going with the children",
        "The weather is fine today",
    ],
    "ja": ["犬は机の下で寝ています", "今日はいい天気です"],
}
LABELLED = [
    make_document(0, text, lang=lang)
    for lang, texts in SENTENCES.items()
    for text in texts
]


def ngrams(text):
    padded = f" {' '.join(text.lower().split())} "
    return {
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - n + 1)
    }


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(DOCUMENTS.path(larger_sample_dir)).to_pylist()
    }
    result = document_languages(spark, larger_sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    invalid_rows = [
        make_document(1, "123", lang="xx"),
        make_document(2, None, lang="xx"),
        make_document(3, "unknown", lang=None),
    ]
    model = fit_language_model(create_df(spark, LABELLED * 2 + invalid_rows), ridge=0.1)
    assert model.languages == list(SENTENCES)

    def compute_kernel_row(text):
        text_ngrams = ngrams(text)
        return [
            len(text_ngrams & ngrams(row[1]))
            / (len(text_ngrams) * len(ngrams(row[1]))) ** 0.5
            for row in LABELLED
        ]

    targets = [[row[2] == lang for lang in SENTENCES] for row in LABELLED]
    weights = np.linalg.solve(
        [compute_kernel_row(row[1]) for row in LABELLED] + 0.1 * np.eye(len(LABELLED)),
        targets,
    )
    rows = [
        make_document(1, "DIE KINDER SCHLAFEN"),
        make_document(2, "the children sleep"),
        make_document(3, "天気"),
        *make_edge_case_documents(),
    ]
    result = records(
        identify_language(
            with_conflicting_columns(create_df(spark, rows), "LANG_PRED"), model
        )
    )
    assert len(result) == len(rows)
    assert_user_columns_preserved(result)
    assert [row["lang_pred"] for row in result[:3]] == ["de", "en", "ja"]
    for row in result:
        expected = "und", 0
        if any(map(str.isalpha, row["text"] or "")):
            scores = compute_kernel_row(row["text"]) @ weights
            expected = model.languages[scores.argmax()], pytest.approx(
                scores.max().clip(0, 1), abs=1e-5
            )
        assert (row["lang_pred"], row["lang_score"]) == expected


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_df(spark, [make_document(1, "some text", lang=None)])
    assert identify_language(docs_df, fit_language_model(docs_df)).first()[-2:] == (
        "und",
        0,
    )


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", 7)
    assert len(hash_ngrams(generate_text(1, 200))) == len(ngrams(generate_text(1, 200)))
