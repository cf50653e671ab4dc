"""Check SimHash fingerprints against a bitwise reference, and the grid join against brute-force comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from roadtally.llm.popcount_grid import GridLayout, choose_num_parts, hamming_links
from roadtally.llm.queries import near_duplicates
from roadtally.llm.simhash import drop_near_duplicates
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


def reference_simhash(text):
    words = [word.encode().lower() for word in split(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes))
        or "0",
        2,
    )


def classes(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "layout"),
    [
        *[
            (4, {}),
            (4, {"tile_points": 16}),
            (4, {"parts": 2}),
            (4, {"parts": 7, "tile_points": 16}),
        ],
        *[
            (0, {}),
            (3, {"segments": 4, "parts": 1}),
            (6, {"segments": 16}),
            (4, {"parts": 10}),
        ],
    ],
)
def test_grid_join_components_match_brute_force(spark, settings, distance, layout):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1}
    dense_clusters = [(0, 20), (2**64 - 1, 20), (rng.getrandbits(64), 150)]
    for center, num_variants in dense_clusters + [
        (rng.getrandbits(64), 1) for _ in range(300)
    ]:
        bit_flips = (
            rng.sample(range(64), rng.choice([1, distance, distance, distance + 1]))
            for _ in range(num_variants)
        )
        fingerprints |= {
            center,
            *(center ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges_df = hamming_links(
        spark.createDataFrame([(value,) for value in signed], "bits long"),
        distance,
        **layout,
    )
    assert classes(signed, edges_df.collect()) == classes(
        signed, brute_force_pairs(signed, distance)
    )


@pytest.mark.parametrize("parts", [2, 3, 7, 9])
def test_expected_load_matches_measured_load(parts):
    fingerprints = np.random.default_rng(parts).integers(-(2**63), 2**63, 20_000)
    layout = GridLayout(32, parts, 4)
    assignments = pa.Table.from_batches(
        layout.place([pa.record_batch({"print": fingerprints})])
    )
    cells = assignments["cell"].to_numpy()
    is_home_cell = assignments["resides"].to_numpy()
    home_cells = np.sort(cells[is_home_cell])
    probe_cells = np.sort(cells[~is_home_cell])
    num_comparisons = (
        np.searchsorted(home_cells, probe_cells, "right")
        - np.searchsorted(home_cells, probe_cells)
    ).sum() - len(home_cells)
    assert (
        len(cells) / len(fingerprints),
        num_comparisons / len(fingerprints) ** 2,
    ) == pytest.approx(layout.expected_load(), rel=0.15)


def test_larger_inputs_use_finer_grids():
    layouts = [
        GridLayout(32, choose_num_parts(10**exponent, 32, 4), 4)
        for exponent in (5, 8, 11)
    ]
    coarse_pair_rate, medium_pair_rate, fine_pair_rate = (
        layout.expected_load()[1] for layout in layouts
    )
    assert (
        coarse_pair_rate > medium_pair_rate > fine_pair_rate
        and coarse_pair_rate > 100 * fine_pair_rate
    )


def test_fingerprints_and_clusters_match_reference(spark, tmp_path):
    text = generate_text("original", 900)
    texts = [
        text,
        text.upper(),
        text.replace(" ", "\n "),
        f"{text} more",
        f"first {text}",
        text[:2000],
        "É b",
        "é B",
    ]
    rows = [
        make_document(30 - i, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = classes(fingerprints, brute_force_pairs(set(fingerprints), 4))

    def get_min_doc_id(fingerprint):
        return min(
            (
                row[0]
                for row, other in zip(rows, fingerprints)
                if other in components[fingerprint] and row[0]
            ),
            default=None,
        )

    result = near_duplicates(spark, str(tmp_path)).collect()
    assert Counter(row[:3] for row in result) == Counter(
        (row[0], f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    )
    assert {row.class_size for row in result if row.doc_id == 30} == {5}


def test_keeps_one_row_per_cluster(spark):
    rows = [
        make_document(doc_id, generate_text("copied", 100))
        for doc_id in (None, 7, 5, 5, 6)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "fingerprint", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    result = records(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_user_columns_preserved(result)
    expected = [5, 1000, *range(1003, 1010), 1050, 1051, 1052, 1052, None]
    assert Counter(row["doc_id"] for row in result) == Counter(expected)
