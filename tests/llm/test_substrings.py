"""Check substring deduplication against a reference that tracks every sliding window."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest

from roadtally.llm.queries import DOCUMENTS, repeated_passages
from roadtally.llm.substrings import remove_repeats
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


def reference_deduplicate_words(ordered_texts, window_size):
    seen, deduplicated = set(), []
    for text in ordered_texts:
        words, duplicate_indices = split(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


@pytest.mark.parametrize("length", [1, 7, 20])
def test_removes_duplicate_windows_and_keeps_first_occurrence(spark, length):
    rng = random.Random(length)
    texts = [generate_text(seed, 300, vocabulary=2) for seed in range(6)]
    texts += ["again " * 90, generate_text("copy", 45), generate_text("copy", 45)]
    # Passages of exactly the window length and one word shorter, at every block alignment of the two copies.
    for offset in range(22):
        for num_words in (length - 1, length):
            passage = generate_text(f"shared {offset} {num_words}", num_words)
            texts += [
                f"{generate_text(rng.random(), prefix_length)}\n{passage}\t{generate_text(rng.random(), 3)}"
                for prefix_length in (offset, 5)
            ]
    # Windows must not cross document boundaries.
    passage_words = split(generate_text("cut", 2 * length - 2))
    texts += [
        " ".join(passage_words[: length - 1]),
        " ".join(passage_words[length - 1 :]),
        " ".join(passage_words),
    ]
    rows = [make_document(doc_id - 9, text) for doc_id, text in enumerate(texts)]
    rng.shuffle(rows)

    result = records(
        remove_repeats(create_df(spark, rows), length, bucket_bytes=3000).orderBy(
            "doc_id"
        )
    )
    assert [split(row["kept_text"]) for row in result] == reference_deduplicate_words(
        texts, length
    )
    assert all(
        row["n_removed"] == len(split(row["text"])) - len(split(row["kept_text"]))
        for row in result
    )


def test_handles_edge_case_rows_and_reports_spans(spark, either_join):
    passage = generate_text("passage", 30)
    rows = [
        make_document(1, passage),
        make_document(2, f"é 🚗\n{passage}\nend"),
        make_document(None, passage),
        *make_edge_case_documents(),
    ]
    result = records(
        remove_repeats(
            with_conflicting_columns(create_df(spark, rows), "Repeats", "kept_text")
        )
    )
    assert len(result) == len(rows)
    assert_user_columns_preserved(result)
    changed = {row["doc_id"]: row for row in result if row["kept_text"] != row["text"]}
    assert {doc_id: row["kept_text"] for doc_id, row in changed.items()} == {
        2: "é 🚗\n\nend",
        None: "",
    }
    assert changed[2]["repeats"] == [
        {"start": 2, "words": 30, "start_byte": 8, "end_byte": 8 + len(passage)}
    ]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    docs = pq.read_table(DOCUMENTS.path(sample_dir)).sort_by("doc_id").to_pylist()
    expected = [
        (
            doc["doc_id"],
            len(split(doc["text"])),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc, retained_words in zip(
            docs, reference_deduplicate_words([doc["text"] for doc in docs], 20)
        )
    ]
    result = repeated_passages(spark, sample_dir).select(
        "doc_id", "n_words", "kept_sha256"
    )
    assert sorted(map(tuple, result.collect())) == expected
