"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re

import pytest

from roadtally.llm.queries import secret_findings
from roadtally.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
)
from roadtally.llm.secret_scan import benjamini_hochberg, scan_secrets
from tests.llm.corpus import (
    assert_user_columns_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    records,
    with_conflicting_columns,
)

NON_SECRET_STRINGS = [
    "internationalizationally",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/viewer",
    "how-to-bake-a-cake-in-30-minutes",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "z0z0z0z0z0z0z0z0z0z0z0z0",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_detects_known_secret_patterns(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "ſecret",
        "passwd",
        '"',
        " = ",
        ":",
        "=",
        " ",
        "🚗",
        "\n",
    ]
    fragments += [
        "abcde",
        "abcdef",
        "AKIA",
        "MADEUP00",
        "0123456789ab",
        "password=",
        "secret:'",
    ]
    rows = [
        make_document(doc_id, "".join(rng.choices(fragments, k=120)))
        for doc_id in range(200)
    ] + [make_document(200, None)]
    rows += [
        make_document(201, f"AKIA{'X' * 15} AKIA{'X' * 16} {'a' * 23} token={'a' * 24}")
    ]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for row, actual in zip(
        rows,
        secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect(),
        strict=True,
    ):
        spans = reference_spans(row[1] or "")
        assert (
            actual.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert actual[1:4] == tuple(
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in actual.spans.split(",")
            if span and not span.startswith("random")
        ] == spans


def test_redacts_random_tokens_and_preserves_non_secrets(spark):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(encoding.alphabet, k=length))
        for encoding in ENCODINGS
        for length in (22, 40, 90) * 8
    ]
    rows = [
        make_document(doc_id, f"é ({token}).")
        for doc_id, token in enumerate(keys + NON_SECRET_STRINGS)
    ]
    texts = [
        row["redacted_text"]
        for row in records(scan_secrets(create_df(spark, rows)).orderBy("doc_id"))
    ]
    assert texts[: len(keys)].count("é ([REDACTED]).") >= 0.97 * len(keys)
    assert texts[len(keys) :] == [f"é ({token})." for token in NON_SECRET_STRINGS]


def test_reports_full_assignment_but_redacts_only_value(spark):
    [row] = records(
        scan_secrets(
            create_df(
                spark, [make_document(1, f"🚗 Secret: '{'a' * 24}' passwd=made-up")]
            )
        )
    )
    assert [tuple(secret.values()) for secret in row["secrets"]] == [
        ("assign", 2, 35, 11),
        ("hex", 11, 35, 11),
        ("assign", 37, 51, 44),
    ]
    assert row["redacted_text"] == "🚗 Secret: '[REDACTED]' passwd=[REDACTED]"


def test_handles_edge_case_rows(spark):
    rows = [
        make_document(1, f'a token = "x{"0f" * 15}.y" b'),
        make_document(2, "z" * 200_000),
        *make_edge_case_documents(),
    ]
    result = records(
        scan_secrets(
            with_conflicting_columns(create_df(spark, rows), "Secrets", "redacted_text")
        )
    )
    assert len(result) == len(rows)
    assert_user_columns_preserved(result)
    assert [
        row["redacted_text"] for row in result if row["redacted_text"] != row["text"]
    ] == ['a token = "[REDACTED]" b']
    assert all(row["secrets"] == [] for row in result if row["doc_id"] != 1)


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_token_p_values_are_approximately_uniform(encoding):
    rng = random.Random(6)
    p_values = [
        randomness_p_value("".join(rng.choices(encoding.alphabet, k=40)), encoding)
        for _ in range(1000)
    ]
    assert sum(p_value < 0.01 for p_value in p_values) < 30
    assert 400 < sum(p_value < 0.5 for p_value in p_values) < 600
    assert infer_encoding(encoding.alphabet) == encoding


def test_chi_squared_tail_at_five_percent_critical_values():
    for degrees_of_freedom, critical_value in {
        1: 3.841,
        2: 5.991,
        9: 16.919,
        63: 82.529,
    }.items():
        assert chi_squared_tail(critical_value, degrees_of_freedom) == pytest.approx(
            0.05, abs=1e-4
        )


def test_benjamini_hochberg_threshold_depends_on_p_value_distribution():
    # Level 50 is a p-value of about 0.003: significant alongside many smaller p-values, but not alone among 100 tests.
    assert benjamini_hochberg({200: 90, 50: 1, 3: 9}, 0.01) == 50
    assert benjamini_hochberg({200: 1, 50: 1, 3: 98}, 0.01) == 200
    assert benjamini_hochberg({3: 5}, 0.01) == float("inf")
