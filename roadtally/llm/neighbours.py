"""Approximate nearest neighbour search using locality-sensitive hashing (LSH) with collision counting.

The index holds one sorted array per random projection. A vector *collides* with a query in a projection
if it falls in a window centred on the query, so nearby vectors collide more often than distant ones.
Windows are widened incrementally instead of rehashing, and exact distances are computed only for
vectors that reach a collision threshold (Huang et al., "Query-aware locality-sensitive hashing for
approximate nearest neighbor search", 2015).

Vectors are hash-partitioned by id into shards, and queries into blocks, so dense clusters and heavily
duplicated vectors don't cause skew. Each task searches one shard for one block of queries. A few *pilot*
shards are searched first. Their results bound each query's search radius in the remaining shards, which
return only vectors within that radius.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from roadtally.llm.groups import get_shuffle_partitions
from roadtally.operators.joins import look_up
from roadtally.storage import materialize, stores_result

# Window half-width as a multiple of the search radius.
WINDOW_RADIUS_FACTOR = 1.5
# Minimum and maximum radius growth factor per iteration.
RADIUS_GROWTH = 1.15, 8.0
QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class SearchSettings:
    """``recall`` is the minimum probability of finding each true neighbour. The other settings control cost."""

    recall: float = 0.95
    projections: int = 96
    shard_vectors: int = 8192
    block_queries: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.recall < 1
            or min(self.projections, self.shard_vectors, self.block_queries) < 1
        ):
            raise ValueError(
                "recall must lie between 0 and 1, and the sizes must be positive"
            )

    @property
    def threshold(self) -> int:
        """The highest collision count that a vector at the search radius reaches with probability >= ``recall``."""
        p = math.erf(WINDOW_RADIUS_FACTOR / math.sqrt(2))
        n = self.projections
        binomial_pmf = (
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n)
        )
        return sum(
            miss_prob <= 1 - self.recall for miss_prob in accumulate(binomial_pmf)
        )


@stores_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``distance``. Both inputs need ``vec_id``
    and ``embedding`` columns; other columns are ignored. Distances are exact Euclidean distances in double
    precision, with ties broken by the smaller id. A query never matches its own id or a vector of a
    different dimension. If it has at most ``k`` candidates, all of them are returned.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = materialize(_filter_valid_vectors(vectors)), materialize(
        _filter_valid_vectors(queries)
    )

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy(col("length").alias("key")).agg(
            ceil(F.count("*") / bucket_size).alias(output_col)
        )

    shards_df = count_buckets(vectors, settings.shard_vectors, "shards")
    blocks_df = count_buckets(queries, settings.block_queries, "blocks")
    layout_df = materialize(shards_df.join(blocks_df, "key"))
    vectors, queries = (
        look_up(df, col("length"), layout_df, "inner") for df in (vectors, queries)
    )

    # Sized so that the pilot shards return about as many vectors as all other shards combined.
    num_pilot_shards = ceil(sqrt("shards"))
    unbounded_df = queries.withColumn("limit", lit(math.inf))
    pilot_df = materialize(
        _search_shards(vectors, unbounded_df, lit(0), num_pilot_shards, k, settings)
    )
    limits_df = pilot_df.filter(col("rank") == k).select(
        col("query_id").alias("key"), col("distance").alias("limit")
    )
    bounded_df = look_up(queries, col("vec_id"), limits_df).fillna(math.inf, "limit")
    return _top_k_neighbours(
        pilot_df.union(
            _search_shards(
                vectors, bounded_df, num_pilot_shards, col("shards"), k, settings
            )
        ),
        k,
    )


class CollisionIndex:
    """An LSH index of sorted random projections. The vector ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._threshold = settings.threshold
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.standard_normal((settings.projections, vectors.shape[1]))
        projected = self._directions @ vectors.T
        self._members = np.argsort(projected, axis=1)
        self._values = np.take_along_axis(projected, self._members, axis=1)

    def verified_distances(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        max_radii: np.ndarray | float = math.inf,
    ) -> np.ndarray:
        """Return each query's distance to the vectors that reached the collision threshold, and NaN elsewhere.

        A query stops once it has verified ``k`` vectors within its radius, since the recall guarantee then
        covers any nearer vector. It also stops once its radius reaches its limit in ``max_radii``.
        """
        centres = self._directions @ queries.T
        low = self._places(centres, "left")
        high = low.copy()
        # Windows must cover the floating-point error in the projections of a query's exact duplicates.
        tolerance = 1e-9 * np.abs(centres).max(axis=0) + np.finfo(float).tiny
        max_radii = np.maximum(max_radii, tolerance)
        radii = np.clip(self._first_radii(low, k), tolerance, max_radii)
        collisions = np.zeros((len(queries), len(self._ids)), np.int32)
        distances = np.full(collisions.shape, np.nan)
        active = np.arange(len(queries))
        while len(active):
            half_width = WINDOW_RADIUS_FACTOR * radii[active]
            bounds = self._places(
                centres[:, active] - half_width, "left"
            ), self._places(centres[:, active] + half_width, "right")
            for query, new_low, new_high in zip(active, bounds[0].T, bounds[1].T):
                collisions[query] += self._count(new_low, low[:, query]) + self._count(
                    high[:, query], new_high
                )
                is_unverified = np.isnan(distances[query]) & (
                    self._ids != query_ids[query]
                )
                to_verify = is_unverified & (collisions[query] >= self._threshold)
                distances[query, to_verify] = np.sqrt(
                    np.square(self._vectors[to_verify] - queries[query]).sum(axis=1)
                )
            low[:, active], high[:, active] = bounds
            is_exhausted = (bounds[1] - bounds[0]).min(axis=0) == len(self._ids)
            kth_idx = min(k, len(self._ids)) - 1
            kth_distance = np.partition(distances[active], kth_idx, axis=1)[:, kth_idx]
            is_done = (
                is_exhausted
                | (kth_distance <= radii[active])
                | ~(radii[active] < max_radii[active])
            )
            # Collisions grow no faster than the radius, so this step brings only about k vectors to the threshold.
            kth_collisions = -np.partition(-collisions[active], kth_idx, axis=1)[
                :, kth_idx
            ]
            growth = np.clip(
                self._threshold / np.maximum(kth_collisions, 1), *RADIUS_GROWTH
            )
            radii[active] = np.minimum(
                radii[active] * growth, np.fmin(kth_distance, max_radii[active])
            )
            active = active[~is_done]
        return distances

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(array, targets, side)
                for array, targets in zip(self._values, values)
            ]
        )

    def _first_radii(self, positions: np.ndarray, k: int) -> np.ndarray:
        """Estimate initial radii whose windows hold a small multiple of ``k`` vectors, regardless of data scale."""
        low, high = (
            np.clip(positions + offset, 0, len(self._ids) - 1) for offset in (-k, k)
        )
        widths = np.take_along_axis(self._values, high, axis=1) - np.take_along_axis(
            self._values, low, axis=1
        )
        return np.median(widths, axis=0)

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given index ranges, one range per projection."""
        slices = [
            members[start:end]
            for members, start, end in zip(
                self._members, starts.tolist(), ends.tolist()
            )
        ]
        return np.bincount(np.concatenate(slices), minlength=len(self._ids))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduped_df.withColumn("length", size("embedding"))


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    start: Column,
    end: Column,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Search shards ``[start, end)`` for each query's ``k`` nearest neighbours within its distance ``limit``."""
    shard, block = (
        pmod(xxhash64("vec_id"), count_col) for count_col in ("shards", "blocks")
    )
    shard_vectors = vectors.filter((start <= shard) & (shard < end)).select(
        "vec_id",
        "embedding",
        "length",
        shard.alias("shard"),
        _explode_range(lit(0), col("blocks")).alias("block"),
    )
    block_queries = queries.filter(start < end).select(
        "vec_id",
        "embedding",
        "length",
        "limit",
        _explode_range(start, end).alias("shard"),
        block.alias("block"),
    )

    def search(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_shard(vector_table, query_table, k, settings)

    # An explicit partition count stops AQE from coalescing partitions because their input is small.
    keys = "length", "shard", "block"
    shard_vectors, block_queries = (
        df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
        for df in (shard_vectors, block_queries)
    )
    return _top_k_neighbours(
        shard_vectors.cogroup(block_queries).applyInArrow(
            search, "query_id long, vec_id long, distance double"
        ),
        k,
    )


def _explode_range(start: Column, end: Column) -> Column:
    return explode(sequence(start, end - 1))


def _top_k_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _search_shard(
    vector_table: pa.Table, query_table: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if vector_table.num_rows:
        ids, vectors = _as_arrays(vector_table.sort_by("vec_id"))
        index = CollisionIndex(ids, vectors, settings)
        for start in range(0, query_table.num_rows, QUERIES_PER_STEP):
            batch = query_table.slice(start, QUERIES_PER_STEP)
            (query_ids, queries), max_radii = (
                _as_arrays(batch),
                batch["limit"].to_numpy(),
            )
            distance_matrix = index.verified_distances(query_ids, queries, k, max_radii)
            for query_id, max_radius, distances in zip(
                query_ids, max_radii, distance_matrix
            ):
                candidate_idx = np.flatnonzero(distances <= max_radius)
                nearest_idx = candidate_idx[
                    np.argsort(distances[candidate_idx], kind="stable")[:k]
                ]
                matches.append(
                    (
                        np.full(len(nearest_idx), query_id),
                        ids[nearest_idx],
                        distances[nearest_idx],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        names=["query_id", "vec_id", "distance"],
    )
