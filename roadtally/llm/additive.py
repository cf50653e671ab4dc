"""A generalised additive model (GAM) with pairwise interactions for binary classification.

A row's log-odds are a sum of lookup table entries: one table per binned feature and one per selected
feature pair. Cyclic gradient boosting adds a shallow tree to each table in turn, with a learning rate
low enough that the order has little effect. Pairs are ranked by how well their best four-quadrant split
explains the residuals of the main effects (Lou, Caruana, Gehrke and Hooker, "Accurate intelligible
models with pairwise interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2
# L2 regularisation added to a leaf's Hessian sum, to shrink updates for leaves with few rows.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature in ``features``, binned at that feature's ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit_additive(
    samples: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 100,
    pairs: int = 6,
    learning_rate: float = 0.03,
) -> AdditiveModel:
    """Fit the model to 0/1 labels. With fewer than two classes, it always predicts the smoothed positive rate."""
    num_positives = labels.sum()
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, [])
    booster = _Booster(samples, labels, intercept)
    features = range(samples.shape[1])
    main_effects = [
        _zero_term((feature,), [_bin_edges(samples[:, feature], FEATURE_BINS)])
        for feature in features
    ]
    booster.boost(main_effects, num_rounds, learning_rate)
    pair_edges = [_bin_edges(samples[:, feature], PAIR_BINS) for feature in features]
    candidates = [
        _zero_term(pair, [pair_edges[feature] for feature in pair])
        for pair in combinations(features, 2)
    ]
    interactions = sorted(candidates, key=booster.interaction_strength, reverse=True)[
        :pairs
    ]
    booster.boost(interactions, num_rounds, learning_rate)
    return AdditiveModel(intercept, main_effects + interactions)


class _Booster:
    """Histogram-based Newton boosting with logistic loss."""

    def __init__(self, samples: np.ndarray, labels: np.ndarray, intercept: float):
        self._rows, self._labels = samples, labels
        self._log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term], num_rounds: int, learning_rate: float) -> None:
        binned_terms = [(term.table, term.cells(self._rows)) for term in terms]
        for table, cells in binned_terms * num_rounds:
            histogram = self._histogram(cells, table.shape)
            step = learning_rate * (
                _fit_tree(histogram, TREE_DEPTH)
                if table.ndim == 1
                else _fit_pair_tree(histogram)
            )
            table += step
            self._log_odds += step.take(cells)

    def interaction_strength(self, pair: Term) -> float:
        upper_gains, lower_gains = _quadrant_gains(
            self._histogram(pair.cells(self._rows), pair.table.shape)
        )
        return (upper_gains + lower_gains).max()

    def _histogram(self, cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Return the residual and Hessian sums per cell, stacked along the first axis."""
        probs = _sigmoid(self._log_odds)
        stats = self._labels - probs, probs * (1 - probs)
        return np.stack(
            [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats]
        )


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of the given maximum depth to one feature and return the leaf value for each bin."""
    left = histogram.cumsum(axis=1)
    total = left[:, -1:]
    split = (_gain(left) + _gain(total - left)).argmax() + 1
    if depth == 0 or split == histogram.shape[1]:
        return np.full(histogram.shape[1], total[0, 0] / (total[1, 0] + LEAF_PENALTY))
    return np.concatenate(
        [
            _fit_tree(histogram[:, :split], depth - 1),
            _fit_tree(histogram[:, split:], depth - 1),
        ]
    )


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits once on one feature, then once on the other in each branch."""

    def fit_by_row(sums: np.ndarray) -> tuple[float, np.ndarray]:
        gains = sum(side.max(axis=1) for side in _quadrant_gains(sums))
        sides = np.split(sums, [gains.argmax() + 1], axis=1)
        return gains.max(), np.vstack(
            [
                np.tile(_fit_tree(side.sum(axis=1), 1), (side.shape[1], 1))
                for side in sides
            ]
        )

    (row_gain, row_values), (col_gain, col_values) = fit_by_row(histogram), fit_by_row(
        histogram.swapaxes(1, 2)
    )
    return row_values if row_gain >= col_gain else col_values.T


def _quadrant_gains(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of the upper two and of the lower two quadrants for a split after each row and column."""
    corner = histogram.cumsum(axis=1).cumsum(axis=2)
    upper = corner[:, :, -1:]
    left = corner[:, -1:, :]
    total = corner[:, -1:, -1:]
    return _gain(corner) + _gain(upper - corner), _gain(left - corner) + _gain(
        total - upper - left + corner
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
        )
    )
    # A value frequent enough to span whole bins gets an edge on both sides.
    lower_idx = (
        np.union1d(lower_idx, lower_idx - 1)
        if len(lower_idx) < bins // 2
        else lower_idx
    )
    lower_idx = lower_idx[(lower_idx >= 0) & (lower_idx < len(distinct) - 1)]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _zero_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    return Term(
        features, tuple(edges), np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
