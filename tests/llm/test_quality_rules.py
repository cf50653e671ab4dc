"""Test text statistics against a pure Python reference, and boilerplate removal on synthetic hosts."""

import time
from collections import Counter

from roadtally.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests import plain
from tests.llm.corpus import (
    assert_user_columns_preserved,
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    records,
    split,
    with_conflicting_columns,
)


def reference_statistics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_statistics_match_reference_for_typical_and_edge_case_rows(spark):
    repeated_text = generate_text("half", 25)
    texts = [
        "a a a a",
        "a b c a b c",
        "x\n \n \nx\nx \nx\r",
        "#*$%&|<>+",
        "spam " * 30_000,
        generate_text(1, 49),
        generate_text(2, 50),
    ]
    texts += [
        f"{repeated_text} {generate_text(3, num_words)} {repeated_text}"
        for num_words in (49, 50)
    ] + [generate_text(seed, 60, 5) for seed in range(5)]
    rows = [
        make_document(doc_id, text) for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()
    result_df = apply_quality_rules(
        with_conflicting_columns(
            create_df(spark, rows), "N_WORDS", "kept", "removed_lines"
        )
    )
    result = records(result_df)
    assert len(result) == len(rows)
    assert_user_columns_preserved(result)
    for row in result:
        assert reference_statistics(row["text"]).items() <= row.items()
        assert (row["kept"], row["clean_text"]) == (not row["base_failed"], row["text"])
    assert "Python" not in plain.get_physical_plan(result_df)


def test_runtime_is_not_quadratic_in_line_count(spark):
    docs_df = create_df(spark, [make_document(1, "a short line\n" * 500_000)])
    start_time = time.monotonic()
    assert records(apply_quality_rules(docs_df).select("n_dup_lines")) == [
        {"n_dup_lines": 499_999}
    ]
    assert time.monotonic() - start_time < 120


def test_removes_boilerplate_lines_and_rejects_documents_left_too_short(
    spark, either_join
):
    menu = generate_text("menu", 40)
    rows = [
        make_document(n, f"{generate_text(n, 60)}\n\n  PAGE {n}\tof 99 \n{menu}", None)
        for n in range(3)
    ]
    rows += [make_document(3, f"page 1 of 2\n{menu}\n{generate_text(3, 20)}", None)] * 2
    # The menu does not exceed the document count threshold in "small" or the document share threshold in "large".
    rows += [
        make_document(10 + n, f"{menu}\n{generate_text(10 + n, 20)}", "small")
        for n in range(2)
    ]
    rows += [
        make_document(20 + n, f"{menu * (n < 3)}\n{generate_text(20 + n, 60)}", "large")
        for n in range(15)
    ]
    rows += [
        make_document(40 + n, generate_text("copied", 60), "mirror") for n in range(9)
    ]
    result = records(
        apply_quality_rules(
            create_df(spark, rows),
            limits=QualityThresholds(line_documents=2, line_share=0.2),
        )
    )
    changed = [
        (r["doc_id"], r["clean_text"], r["n_removed_words"], r["kept"])
        for r in result
        if r["removed_lines"]
    ]
    assert (
        sorted(changed)
        == [(n, f"{generate_text(n, 60)}\n", 44, True) for n in range(3)]
        + [(3, generate_text(3, 20), 44, False)] * 2
    )
    assert sum(row["kept"] for row in result) == len(rows) - 2
