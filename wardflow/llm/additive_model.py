"""A generalised additive model with pairwise interactions for binary classification (Lou et al., 2013).

The log-odds are a sum of lookups: one table per feature, and one for each of a few feature pairs. The tables are
learned by cyclic gradient boosting of shallow trees, one term at a time, so that no feature absorbs the effect of
another. Interaction terms are added afterwards for the pairs that best explain the main effects' residuals.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each of the `n_cycles` adds one depth-two tree to every term."""

    n_bins: int = 64
    n_pair_bins: int = 16
    n_pairs: int = 6
    n_cycles: int = 60
    learning_rate: float = 0.1


class Term(NamedTuple):
    """A log-odds lookup table with one axis per feature. A value's bin is the number of `edges` at or below it."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(values[:, feature], "right")
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model whose log-odds are the intercept plus one lookup per term."""

    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        contributions = (term.table.take(term.cells(values)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(values), self.intercept)))


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to 0/1 labels. Unless both classes occur, it predicts the smoothed base rate (0.5 with no rows)."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not 0 < labels.sum() < len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    main_effects = [
        _init_term((feature,), [_compute_bin_edges(column, settings.n_bins)])
        for feature, column in enumerate(values.T)
    ]
    _boost(main_effects, values, labels, log_odds, settings)
    interactions = _select_interaction_terms(values, labels, log_odds, settings)
    _boost(interactions, values, labels, log_odds, settings)
    return AdditiveModel(intercept, main_effects + interactions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoint bin edges at quantiles of the column and, to cover rare values, of its distinct values."""
    distinct = np.unique(column)
    levels = np.linspace(0, 1, n_bins // 2, endpoint=False)
    quantiles = np.concatenate(
        [np.quantile(sample, levels, method="lower") for sample in (column, distinct)]
    )
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles[quantiles < distinct[-1]])
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    return Term(
        features,
        tuple(edges),
        np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histograms(
    cells: np.ndarray, shape: tuple[int, ...], derivatives: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, derivative, np.prod(shape)).reshape(shape)
        for derivative in derivatives
    ]


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(settings.n_cycles):
        for term, cells in zip(terms, cells_by_term):
            gradients, hessians = _histograms(
                cells, term.table.shape, _derivatives(labels, log_odds)
            )
            step = settings.learning_rate * _fit_tree(gradients, hessians, depth=2)
            term.table[...] += step
            log_odds += step.take(cells)


def _fit_tree(gradients: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to gradient and Hessian histograms and return the Newton step for each cell."""
    best_gain = _gain(gradients.sum(), hessians.sum())
    best_split = None
    for axis in range(gradients.ndim if depth else 0):
        histograms = (
            np.moveaxis(table, axis, 0).reshape(table.shape[axis], -1)
            for table in (gradients, hessians)
        )
        quadrant_gains = _gain(*map(_quadrant_sums, histograms))
        # An interaction takes two splits to detect, so score the first by the best follow-up splits on the other axis.
        cross_splits = slice(None) if depth > 1 else slice(-1, None)
        gains = (
            (quadrant_gains[::2] + quadrant_gains[1::2])[:, :-1, cross_splits]
            .max(axis=2)
            .sum(axis=0)
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + _L2_PENALTY)
        )
    children = zip(np.split(gradients, *best_split), np.split(hessians, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + _L2_PENALTY)


def _select_interaction_terms(
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> list[Term]:
    """Select the top feature pairs, ranked by the gain of their best split into four quadrants."""
    edges = [_compute_bin_edges(column, settings.n_pair_bins) for column in values.T]
    bins = [
        np.searchsorted(feature_edges, column, "right")
        for feature_edges, column in zip(edges, values.T)
    ]
    derivatives = _derivatives(labels, log_odds)

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return (
            _gain(
                *map(_quadrant_sums, _histograms(cells, term.table.shape, derivatives))
            )
            .sum(axis=0)
            .max()
        )

    candidates = [
        _init_term(pair, [edges[feature] for feature in pair])
        for pair in combinations(range(len(edges)), 2)
    ]
    return sorted(candidates, key=score_interaction, reverse=True)[: settings.n_pairs]


def _quadrant_sums(table: np.ndarray) -> np.ndarray:
    top_left = table.cumsum(axis=0).cumsum(axis=1)
    top, left = top_left[:, -1:], top_left[-1:, :]
    return np.stack(
        [
            top_left,
            top - top_left,
            left - top_left,
            top_left[-1, -1] - top - left + top_left,
        ]
    )
