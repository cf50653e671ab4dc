"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadtally.llm.neighbours import CollisionIndex, SearchSettings, nearest_neighbours
from roadtally.llm.queries import EMBEDDINGS, embedding_neighbours
from tests import plain
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_exact_distances_on_sample_data(spark, sample_dir):
    table = pq.read_table(EMBEDDINGS.path(sample_dir))
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    result = embedding_neighbours(spark, sample_dir).collect()
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in result
    )
    expected_pairs = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: math.dist(vectors[query_id], vectors[vec_id]),
        )[:10]
    }
    assert len(result) == len(expected_pairs)
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(expected_pairs)


@pytest.mark.parametrize("scale", [1e-20, 1, 1e20])
def test_index_achieves_high_recall_with_few_candidates(scale):
    vectors = scale * np.random.default_rng(2).standard_normal((4000, 16))
    ids = np.arange(len(vectors))
    distances = CollisionIndex(ids, vectors, SearchSettings()).verified_distances(
        ids[:40], vectors[:40], 10
    )
    true_neighbours = np.linalg.norm(vectors[:40, None] - vectors, axis=2).argsort(
        axis=1
    )[:, 1:11]
    assert (
        np.isfinite(np.take_along_axis(distances, true_neighbours, axis=1)).mean()
        >= 0.95
    )
    assert np.isfinite(distances).mean() < 0.1


def test_distance_limit_prunes_distant_candidates():
    vectors = np.random.default_rng(3).standard_normal((4000, 16))
    ids = np.arange(len(vectors))
    index = CollisionIndex(ids, vectors, SearchSettings())
    queries = vectors[:40] + 0.1
    unbounded, bounded = (
        np.isfinite(index.verified_distances(-1 - ids[:40], queries, 10, limit))
        for limit in (math.inf, 1.0)
    )
    assert bounded.diagonal().all() and 10 * bounded.sum() < unbounded.sum()


def test_maintains_recall_across_many_shards(spark, either_join):
    vectors = np.random.default_rng(4).standard_normal((3000, 12)).astype(np.float32)
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = SearchSettings(shard_vectors=100, block_queries=25)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 50"), settings=settings
    ).collect()
    true_neighbours = np.linalg.norm(vectors[:50, None] - vectors, axis=2).argsort(
        axis=1
    )[:, 1:11]
    assert len(result) == true_neighbours.size
    assert (
        sum(row.vec_id in true_neighbours[row.query_id] for row in result)
        >= 0.95 * true_neighbours.size
    )


def test_breaks_ties_between_duplicates_by_id_across_shards_and_blocks(spark):
    vectors_df = spark.createDataFrame(
        [(n, [1.0, float(n % 3)]) for n in range(90)], SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 6"),
        4,
        SearchSettings(shard_vectors=20, block_queries=2),
    )
    duplicate_ids = {
        query_id: [n for n in range(query_id % 3, 90, 3) if n != query_id]
        for query_id in range(6)
    }
    assert plain.collect_sorted(neighbours_df) == [
        (query_id, rank, duplicate_ids[query_id][rank - 1], 0)
        for query_id in range(6)
        for rank in range(1, 5)
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [3.0, 4e6]),
        (None, [3.0, 4.0]),
    ]
    rows += [(4, [1.0, 2.0, 3.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "rank", "length", "shard"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    assert plain.collect_sorted(neighbours_df) == [(1, 1, 2, 3.0), (1, 2, 3, 4e6 - 4)]
