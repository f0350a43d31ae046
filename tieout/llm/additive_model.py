"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

A row's log-odds are a sum of lookups in tables indexed by bin: one table per feature and per selected feature pair.
Cyclic boosting updates each table in turn with a shallow tree fitted on only that table's features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 64, 16
CYCLES, PAIR_CYCLES = 60, 30
NUM_INTERACTIONS = 8
LEARNING_RATE = 0.05
# Added to the Hessian of every leaf to limit the influence of a few mislabelled rows.
L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, binned by that feature's ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        contributions = (term.table.take(term.cells(rows)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(rows), self.intercept)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    uniques = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    upper_idx = np.union1d(
        np.searchsorted(uniques, quantiles, "right"),
        np.searchsorted(uniques, quantiles[-1:]),
    )
    upper_idx = upper_idx[(upper_idx > 0) & (upper_idx < len(uniques))]
    return (uniques[upper_idx - 1] + uniques[upper_idx]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    cells: np.ndarray,
    shape: tuple[int, ...],
    derivatives: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Sum the gradients and Hessians per cell and stack them along the last axis."""
    return np.stack(
        [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ],
        axis=-1,
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + L2_REGULARIZATION)


def _fit_single_feature_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree of depth at most 2 on one feature and return the update for each bin."""

    def grow_tree(bins: np.ndarray, max_depth: int) -> np.ndarray:
        total = bins.sum(axis=0)
        left_sums = bins.cumsum(axis=0)[:-1]
        gains = _gain(left_sums) + _gain(total - left_sums) - _gain(total)
        if not max_depth or gains.max(initial=0) <= 0:
            return np.full(len(bins), total[0] / (total[1] + L2_REGULARIZATION))
        return np.concatenate(
            [
                grow_tree(child, max_depth - 1)
                for child in np.split(bins, [gains.argmax() + 1])
            ]
        )

    return grow_tree(histogram, 2)


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits once on each of two features. Return its gain and the update for each cell."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:, :]
    total = top_left[-1, -1]
    quadrants = np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left]
    )
    gains = _gain(quadrants).sum(axis=0) - _gain(total)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    gradient, hessian = quadrants[:, row, column].T
    rows, columns = np.indices(gains.shape)
    return (
        gains[row, column],
        (gradient / (hessian + L2_REGULARIZATION))[
            2 * (rows > row) + (columns > column)
        ],
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_cycles: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(num_cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(
                cells, term.table.shape, _derivatives(labels, log_odds)
            )
            update = LEARNING_RATE * (
                _fit_single_feature_tree(histogram)
                if len(term.features) == 1
                else _fit_interaction_tree(histogram)[1]
            )
            term.table[...] += update
            log_odds += update.take(cells)


def _select_top_interactions(
    rows: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, top_k: int
) -> list[Term]:
    """Return zero-initialised terms for the feature pairs that best explain the residuals of the main effects."""
    edges = [_quantile_bin_edges(values, PAIR_BINS) for values in rows.T]
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, rows.T)
    ]
    derivatives = _derivatives(labels, log_odds)

    def interaction_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return _fit_interaction_tree(_histogram(cells, term.table.shape, derivatives))[
            0
        ]

    candidates = (
        _init_term(pair, edges) for pair in combinations(range(len(edges)), 2)
    )
    return sorted(candidates, key=interaction_gain, reverse=True)[:top_k]


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, num_interactions: int = NUM_INTERACTIONS
) -> AdditiveModel:
    """Fit a binary classifier on finite features and 0/1 labels. With no training rows, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    edges = [_quantile_bin_edges(values, BINS) for values in rows.T]
    main_effects = [_init_term((feature,), edges) for feature in range(len(edges))]
    _boost(main_effects, rows, labels, log_odds, CYCLES)
    interactions = _select_top_interactions(rows, labels, log_odds, num_interactions)
    _boost(interactions, rows, labels, log_odds, PAIR_CYCLES)
    return AdditiveModel(intercept, (*main_effects, *interactions))
