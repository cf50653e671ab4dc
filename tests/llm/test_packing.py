"""Test sequence packing with exact round trips against the reference tokenizer."""

import os
import random
import string
import struct
import time
import timeit
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import islice, product
from pathlib import Path
from unittest.mock import Mock, call

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadtally.llm.packing import first_fit, pack_documents
from roadtally.llm.queries import (
    DOCUMENTS,
    TOKENIZER_FILE,
    pack_for_training,
    packed_pieces,
)
from roadtally.llm.tokens import pack_ids, text_encoder
from tests.llm.corpus import (
    make_document,
    create_df,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
)


def tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("roadtally.llm.tokens.CACHED_WORDS", 100)
    monkeypatch.setattr("roadtally.llm.tokens.TEXT_BYTES_PER_STEP", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encode = text_encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    fragments = [*"aZéÉßÿ×.,!' \n\xa0́Σİ7", "'s", "'ll", "the", "<|endoftext|>", "</w>"]
    fragment_strategy = (
        st.sampled_from(fragments)
        | st.sampled_from(string.punctuation)
        | st.text(max_size=2)
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.lists(fragment_strategy, max_size=20).map("".join), max_size=5))
    def assert_ids_match(texts):
        expected = [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert list(encode(pa.array(texts, pa.string()))) == expected

    assert_ids_match()


def test_encoding_short_text_uses_little_memory_with_large_cache(ids_of):
    encode = text_encoder(Path(tokenizer_path()).read_text("utf-8"))
    words = list(
        map("".join, islice(product(string.ascii_lowercase, repeat=4), 210_000))
    )
    list(encode(pa.array([" ".join(words)])))
    text = " ".join([*words[::5000], "unheard"])
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        encoded = list(encode(pa.array([text])))
    finally:
        # Release the encoder's buffers, which must not outlive their memory pool.
        del encode
        pa.set_memory_pool(default_pool)
    assert encoded == [pack_ids(ids_of(text)[:-1])]
    assert tracking_pool.max_memory() < 1 << 20


def test_encoding_short_text_stays_fast_with_large_cache():
    encode = text_encoder(Path(tokenizer_path()).read_text("utf-8"))
    texts = pa.array([generate_text(1, 100)])

    def measure_cpu_seconds():
        return min(
            timeit.repeat(
                lambda: list(encode(texts)), timer=time.thread_time, number=5, repeat=20
            )
        )

    baseline_seconds = measure_cpu_seconds()
    list(
        encode(
            pa.array(
                [" ".join(map("".join, product(string.ascii_lowercase, repeat=4)))]
            )
        )
    )
    assert measure_cpu_seconds() < 4 * baseline_seconds


def test_frequent_word_stays_cached_when_first_seen_late(ids_of, monkeypatch):
    monkeypatch.setattr("roadtally.llm.tokens.CACHED_WORDS", 1000)
    encode = text_encoder(Path(tokenizer_path()).read_text("utf-8"))
    split_word_spy = Mock(wraps=encode.__self__._split_word)
    monkeypatch.setattr(encode.__self__, "_split_word", split_word_spy)
    for i in range(40):
        text = generate_text(i, 100, vocabulary=10**9) + " latecomer" * (i >= 5)
        assert list(encode(pa.array([text]))) == [pack_ids(ids_of(text)[:-1])]
    assert split_word_spy.call_args_list.count(call("latecomer")) == 1


def test_no_cache_collisions_for_words_differing_only_in_middle_or_length(ids_of):
    encode = text_encoder(Path(tokenizer_path()).read_text("utf-8"))
    texts = [f"overland{letter}carriage" for letter in string.ascii_lowercase] + [
        "\0" * n + "a" for n in range(12)
    ]
    for _ in range(2):
        assert list(encode(pa.array(texts))) == [
            pack_ids(ids_of(text)[:-1]) for text in texts
        ]


def test_cache_memory_is_bounded_for_texts_without_spaces(ids_of, monkeypatch):
    monkeypatch.setattr("roadtally.llm.tokens.CACHED_BYTES", 100_000)
    encode = text_encoder(Path(tokenizer_path()).read_text("utf-8"))
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for i in range(200):
            text = f"{i}{'東京' * 500}"
            assert list(encode(pa.array([text]))) == [pack_ids(ids_of(text)[:-1])]
        assert (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
            < 1 << 20
        )
    finally:
        tracemalloc.stop()


def test_first_fit_matches_linear_scan():
    sizes = random.Random(1).choices(range(1, 101), k=512)
    remaining_capacity = [100] * len(sizes)
    expected = []
    for size in sizes:
        expected.append(
            next(
                bin_idx
                for bin_idx, free in enumerate(remaining_capacity)
                if free >= size
            )
        )
        remaining_capacity[expected[-1]] -= size
    assert first_fit(sizes, 100) == expected
    assert first_fit([], 100) == []


def test_packing_round_trip_preserves_all_documents(spark, ids_of):
    rows = [
        make_document(n, generate_text(n, n)) for n in range(150)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(create_df(spark, rows), "ids", "length")
    sequences = records(
        pack_documents(
            docs_df,
            tokenizer_path(),
            end_id=2,
            pad_id=7,
            capacity=256,
            group_bytes=100_000,
        )
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    pieces = defaultdict(dict)
    for sequence in sequences:
        ids, offset = struct.unpack("<256I", sequence["ids"]), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            assert piece["length"] == min(256, piece["doc_tokens"] - piece["start"])
            pieces[piece["doc_id"], piece["row_id"]][piece["start"]] = ids[
                offset : offset + piece["length"]
            ]
            offset += piece["length"]
        assert (sequence["n_tokens"], ids[offset:]) == (offset, (7,) * (256 - offset))
    reconstructed = [
        (key[0], *(token for _, ids in sorted(parts.items()) for token in ids))
        for key, parts in pieces.items()
    ]
    assert Counter(reconstructed) == Counter((row[0], *ids_of(row[1])) for row in rows)
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.98 * 256 * len(
        sequences
    )


@pytest.mark.parametrize(("tokens", "stored"), [(1, 1), (63, 4096), (64, 64)])
def test_training_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokens, stored
):
    [sequence] = records(
        pack_for_training(create_df(spark, [make_document(1, "the " * (tokens - 1))]))
    )
    assert (sequence["n_tokens"], len(sequence["ids"])) == (tokens, 4 * stored)


def test_packed_pieces_match_tokenized_sample_data(spark, sample_dir, ids_of):
    token_ids = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in pq.read_table(DOCUMENTS.path(sample_dir)).to_pylist()
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert all(
        p.ids_crc32
        == zlib.crc32(pack_ids(token_ids[p.doc_id][p.start : p.start + p.length]))
        for p in pieces
    )
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens // 4096 + 2
