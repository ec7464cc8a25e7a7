"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
The tables are fitted by cyclic boosting of shallow trees (Lou, Caruana, Gehrke and Hooker, 2013). Each tree needs
only the per-bin gradient sums and is merged into its table immediately.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for binning and boosting."""

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 40
    pair_cycles: int = 20
    learning_rate: float = 0.05
    # L2 penalty that shrinks the values of leaves with few rows.
    ridge: float = 2.0


class Term(NamedTuple):
    """A lookup table of log-odds contributions, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a term with an all-zero table, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, rows[:, feature])
            for feature, bin_edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model's intercept and lookup tables, a few kilobytes in total."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            distinct, np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
    )
    lower_indices = (
        np.unique(np.minimum(lower_indices, len(distinct) - 2))
        if len(distinct) > 1
        else lower_indices[:0]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _grow_tree(histograms: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Grow a greedy tree and return each bin's leaf value. ``histograms`` stacks per-bin residual and Hessian sums."""
    total = histograms.reshape(2, -1).sum(axis=1)
    best_gain = total[0] ** 2 / (total[1] + ridge)
    best_split = None
    for axis in range(1, histograms.ndim) if depth else ():
        left = np.cumsum(
            np.moveaxis(histograms, axis, 1)
            .reshape(2, histograms.shape[axis], -1)
            .sum(axis=2),
            axis=1,
        )[:, :-1]
        right = total[:, None] - left
        gains = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(histograms.shape[1:], total[0] / (total[1] + ridge))
    axis, split_index = best_split
    return np.concatenate(
        [
            _grow_tree(child, depth - 1, ridge)
            for child in np.split(histograms, [split_index], axis)
        ],
        axis - 1,
    )


def _fit_next_tree(
    term: Term,
    cell_indices: np.ndarray,
    labels: np.ndarray,
    probabilities: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit a greedy depth-two tree for a term and return its per-bin values and gain."""
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    histograms = np.stack(
        [
            np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
            for values in derivatives
        ]
    )
    tree = _grow_tree(histograms, 2, ridge)
    return tree, float((tree * histograms[0]).sum())


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    settings: BoostingSettings,
) -> None:
    """Add one tree to each term per boosting cycle. Updates the tables and ``log_odds`` in place."""
    indexed_terms = [(term, term.cells(rows)) for term in terms]
    for term, cell_indices in indexed_terms * cycles:
        step = (
            settings.learning_rate
            * _fit_next_tree(
                term, cell_indices, labels, _sigmoid(log_odds), settings.ridge
            )[0]
        )
        term.table[...] += step
        log_odds += step.take(cell_indices)


def _select_interaction_terms(
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> list[Term]:
    """Select the feature pairs with the highest single-tree gain on the main-effect residuals."""
    edges = [_compute_bin_edges(column, settings.pair_bins) for column in rows.T]
    bins = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, rows.T, strict=True)
    ]
    probabilities = _sigmoid(log_odds)

    def compute_gain(term: Term) -> float:
        cell_indices = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        return _fit_next_tree(
            term, cell_indices, labels, probabilities, settings.ridge
        )[1]

    candidates = (
        Term.blank(pair, edges) for pair in combinations(range(rows.shape[1]), 2)
    )
    return sorted(candidates, key=compute_gain, reverse=True)[: settings.pairs]


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> AdditiveModel:
    """Fit a model to rows of finite features and 0/1 labels. With no training rows, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(rows):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(rows), intercept)
    edges = [_compute_bin_edges(column, settings.bins) for column in rows.T]
    main_effects = [Term.blank((feature,), edges) for feature in range(rows.shape[1])]
    _boost(main_effects, rows, labels, log_odds, settings.cycles, settings)
    interactions = _select_interaction_terms(rows, labels, log_odds, settings)
    _boost(interactions, rows, labels, log_odds, settings.pair_cycles, settings)
    return AdditiveModel(intercept, (*main_effects, *interactions))
