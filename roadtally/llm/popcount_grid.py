"""Link 64-bit fingerprints within a Hamming distance, using a grid range join on per-segment popcounts.

Each fingerprint is embedded as the number of set bits in each of its segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance, and
the range join has no false negatives. Candidate pairs are then verified by exact Hamming distance.

A single grid over all axes would give each cell too many neighbours, so the axes and the distance budget
are split across several grids. Two points within distance 4 are within 1 in the first of three grids,
within 1 in the second, or in the same cell of the third. In each grid, a point is on the *build* side of
its own cell (``resides`` is true) and on the *probe* side of the cells in range. Skewed cells are split
into tiles of bounded size, and each task emits only a spanning forest of the edges it finds.

With fixed grids the cost would be quadratic in the number of points, so larger inputs use finer grids.
For example, with the axes split into ten parts, two points within distance 4 match in at least six, and
each combination of six parts forms a grid. All layouts find the same links.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from numpy.polynomial.polynomial import polypow
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from roadtally.llm.arrays import concat_ranges, run_starts, iter_runs
from roadtally.llm.groups import get_shuffle_partitions
from roadtally.operators.joins import look_up
from roadtally.storage import materialize

TILE_POINTS = 2048
PAIRS_PER_STEP = 1 << 20
# Approximate cost of counting, shuffling and sorting one row, measured in pair comparisons.
PAIRS_PER_ROW = 400
# With more parts, cell ids would not fit in 63 bits.
MAX_PARTS = 16


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 32,
    parts: int | None = None,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have one column of distinct, non-null longs. ``segments``,
    ``parts`` and ``tile_points`` affect only performance. By default, ``parts`` is chosen from the row count.
    """
    layout = GridLayout(
        segments,
        parts or choose_num_parts(fingerprints.count(), segments, max_distance),
        max_distance,
    )
    # An explicit partition count stops AQE from coalescing small partitions before their rows fan out.
    points = fingerprints.toDF("print").repartition(
        get_shuffle_partitions(fingerprints), "print"
    )
    assignments = points.mapInArrow(
        lambda batches: layout.place(batches), "cell long, resides boolean, print long"
    )

    def count_splits(side_filter: Column) -> Column:
        return greatest(ceil(count_if(side_filter) / tile_points), lit(1))

    is_build = col("resides")
    by_cell = assignments.groupBy(col("cell").alias("key"))
    split_counts = by_cell.agg(
        count_splits(is_build).alias("rows"), count_splits(~is_build).alias("columns")
    )
    skewed_cells = materialize(split_counts.filter(col("rows") * col("columns") > 1))
    num_rows = coalesce("rows", lit(1))
    num_columns = coalesce("columns", lit(1))
    row = pmod(xxhash64("print"), num_rows)
    column = pmod(xxhash64("print"), num_columns)
    # Replicate build points across a row of tiles and probe points down a column, so each pair shares exactly one.
    row_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    column_tiles = sequence(column, column + (num_rows - 1) * num_columns, num_columns)
    return (
        look_up(assignments, col("cell"), skewed_cells)
        .select(
            "cell",
            explode(when(is_build, row_tiles).otherwise(column_tiles)).alias("tile"),
            "resides",
            "print",
        )
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
        .mapInArrow(lambda batches: layout.link(batches), "left long, right long")
    )


def choose_num_parts(num_points: int, segments: int, max_distance: int) -> int:
    """Return the number of parts that minimizes the expected cost for ``num_points`` random fingerprints."""

    def estimate_cost(parts: int) -> float:
        rows_per_point, candidate_fraction = GridLayout(
            segments, parts, max_distance
        ).expected_load()
        return PAIRS_PER_ROW * rows_per_point + candidate_fraction * num_points

    return min(
        [
            min(3, segments, max_distance + 1),
            *range(max_distance + 2, min(segments, MAX_PARTS) + 1),
        ],
        key=estimate_cost,
    )


@dataclass(frozen=True)
class GridLayout:
    """Grid configuration and executor-side steps of the range join."""

    segments: int
    parts: int
    max_distance: int

    def __post_init__(self):
        if self.segments not in (2, 4, 8, 16, 32) or not 1 <= self.parts <= min(
            self.segments, MAX_PARTS
        ):
            raise ValueError(
                f"segments must be a power of two from 2 to 32, and fill from 1 to {MAX_PARTS} parts"
            )

    @property
    def width(self) -> int:
        return 64 // self.segments

    def counts(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Compute the embedding: the popcount of each segment."""
        mask = np.uint64((1 << self.width) - 1)
        return [
            np.bitwise_count(fingerprints >> np.uint64(shift) & mask)
            for shift in range(0, 64, self.width)
        ]

    def unary(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode the embedding in unary, so that Manhattan distance reduces to an XOR and a popcount."""
        one = np.uint64(1)
        shifts = np.arange(0, 64, self.width, dtype=np.uint64)
        return sum(
            ((one << count) - one) << shift
            for count, shift in zip(self.counts(fingerprints), shifts)
        )

    def grids(self) -> list[tuple[list[int], int]]:
        """Return each grid's axes and search radius. Any pair within ``max_distance`` is in range in some grid."""
        budget = self.max_distance + 1
        if self.parts > budget:
            parts = [
                range(part, self.segments, self.parts) for part in range(self.parts)
            ]
            return [
                (list(chain(*subset)), 0)
                for subset in combinations(parts, self.parts - self.max_distance)
            ]
        splits = [
            math.ceil(part * budget / self.parts) for part in range(self.parts + 1)
        ]
        # The last grid has the smallest radius, so it benefits most from an extra axis.
        bounds = [
            *(split * (self.segments - 1) // budget for split in splits[:-1]),
            self.segments,
        ]
        return [
            (list(range(bounds[n], bounds[n + 1])), splits[n + 1] - splits[n] - 1)
            for n in range(self.parts)
        ]

    def expected_load(self) -> tuple[float, float]:
        """Estimate the rows emitted per random fingerprint and the fraction of other points it is compared with."""
        counts = np.arange(self.width + 1)
        pmf = (
            np.array([math.comb(self.width, count) for count in counts]) / 2**self.width
        )
        distances = np.abs(counts[:, None] - counts).ravel()

        def estimate_probes(weights: np.ndarray, num_axes: int, radius: int) -> float:
            """Return the expected weight of a point's cell plus half its neighbours, given per-popcount weights."""
            by_distance = polypow(
                np.bincount(distances, np.outer(pmf, weights).ravel()), num_axes
            )
            return by_distance[0] + by_distance[1 : radius + 1].sum() / 2

        shapes = Counter((len(axes), radius) for axes, radius in self.grids())
        rows_per_point = sum(
            n * (1 + estimate_probes(np.ones(len(counts)), *shape))
            for shape, n in shapes.items()
        )
        return rows_per_point, sum(
            n * estimate_probes(pmf, *shape) for shape, n in shapes.items()
        )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = self.grids()
        for batch in batches:
            fingerprints = batch["print"].to_numpy()
            counts = np.column_stack(self.counts(fingerprints.view(np.uint64))).astype(
                np.int64
            )
            for grid_id, (axes, radius) in enumerate(grids):
                strides = (self.width + 1) ** np.arange(len(axes)) * len(grids)
                coords, zero_offset = counts[:, axes], (0,) * len(axes)
                # Distance is symmetric, so each pair of neighbouring cells is probed in one direction only.
                probes = [
                    (offset, False)
                    for offset in _neighbour_offsets(len(axes), radius)
                    if offset <= zero_offset
                ]
                for offset, is_build in [(zero_offset, True), *probes]:
                    cells = coords + np.array(offset, np.int64)
                    valid = ((cells >= 0) & (cells <= self.width)).all(axis=1)
                    columns = [
                        cells[valid] @ strides + grid_id,
                        np.full(valid.sum(), is_build),
                        fingerprints[valid],
                    ]
                    yield pa.record_batch(columns, names=["cell", "resides", "print"])

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, is_build, fingerprints in _rebatch_by_tile(batches):
            edges = [
                np.empty((2, 0), np.uint64),
                *map(
                    _spanning_forest, self._close_pairs(tiles, is_build, fingerprints)
                ),
            ]
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(edges)).view(np.int64)),
                names=["left", "right"],
            )

    def _close_pairs(
        self, tiles: np.ndarray, is_build: np.ndarray, fingerprints: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compare each tile's probe and build points in bounded chunks, yielding pairs within ``max_distance``."""
        embeddings = self.unary(fingerprints)
        build_rows = np.flatnonzero(is_build)
        probe_rows = np.flatnonzero(~is_build)
        build_fingerprints = fingerprints[build_rows]
        build_embeddings = embeddings[build_rows]
        starts, ends = (
            np.searchsorted(tiles[build_rows], tiles[probe_rows], side)
            for side in ("left", "right")
        )
        for _, chunk in iter_runs(np.cumsum(ends - starts) // PAIRS_PER_STEP):
            pair_counts = ends[chunk] - starts[chunk]
            probe_idx = np.repeat(probe_rows[chunk], pair_counts)
            build_idx = concat_ranges(starts[chunk], pair_counts)
            in_range = (
                np.bitwise_count(embeddings[probe_idx] ^ build_embeddings[build_idx])
                <= self.max_distance
            )
            pairs = np.stack(
                [
                    fingerprints[probe_idx[in_range]],
                    build_fingerprints[build_idx[in_range]],
                ]
            )
            distances = np.bitwise_count(pairs[0] ^ pairs[1])
            yield pairs[:, (distances > 0) & (distances <= self.max_distance)]


def _neighbour_offsets(num_axes: int, radius: int) -> Iterator[tuple[int, ...]]:
    """Yield all integer vectors with an L1 norm of at most ``radius``."""
    if not num_axes:
        yield ()
        return
    for offset in range(-radius, radius + 1):
        for rest in _neighbour_offsets(num_axes - 1, radius - abs(offset)):
            yield offset, *rest


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding tile indices, build-side flags and fingerprints."""
    pending = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if pending is not None:
            columns = [np.concatenate(parts) for parts in zip(pending, columns)]
        cells, tiles, is_build, fingerprints = columns
        tile_indices = np.cumsum(run_starts(cells, tiles))
        last_start = np.searchsorted(tile_indices, tile_indices[-1])
        yield tile_indices[:last_start], is_build[:last_start], fingerprints[
            :last_start
        ].view(np.uint64)
        pending = [column[last_start:] for column in columns]
    if pending is not None:
        _, tiles, is_build, fingerprints = pending
        yield tiles, is_build, fingerprints.view(np.uint64)


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges linking the smallest node of each component to its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes[roots], nodes])[:, roots != np.arange(len(nodes))].copy()
