"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair.
Boosting cycles through the tables and adds a shallow tree to each, with a low learning rate so that
effects are shared among correlated features (Lou, Caruana, Gehrke and Hooker, "Accurate
intelligible models with pairwise interactions", 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from varloom.llm.linear import sigmoid

FEATURE_BINS = 64
PAIR_BINS = 16
LEARNING_RATE = 0.1

# L2 penalty added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        bins = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return sigmoid(log_odds)


def fit_additive(
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rounds: int,
    n_pairs: int,
) -> AdditiveModel:
    """Fit a main effect per column of ``values``, then the top ``n_pairs`` residual interactions.

    ``labels`` must be 0 or 1. With a single class, the model predicts the smoothed positive rate;
    with no rows, it predicts 0.5.
    """
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    booster = _Booster(values, labels, weights, intercept)
    features = range(values.shape[1])

    edges = [_edges(column, FEATURE_BINS) for column in values.T]
    main_effects = [Term.blank((feature,), edges) for feature in features]
    booster.boost(main_effects, rounds)

    edges = [_edges(column, PAIR_BINS) for column in values.T]
    interactions = [Term.blank(pair, edges) for pair in combinations(features, 2)]
    interactions = booster.most_promising(interactions, n_pairs)
    booster.boost(interactions, rounds)
    return AdditiveModel(intercept, main_effects + interactions)


class _Booster:
    """Gradient boosting state: the training rows and their current log-odds."""

    def __init__(
        self, values: np.ndarray, labels: np.ndarray, weights: np.ndarray, start: float
    ):
        self._values = np.asfortranarray(values)
        self._labels = labels
        self._weights = weights
        self._odds = np.full(len(labels), start)

    def boost(self, terms: Sequence[Term], rounds: int) -> None:
        term_cells = [(term, term.cells(self._values)) for term in terms]
        for _ in range(rounds):
            for term, cells in term_cells:
                step = (
                    LEARNING_RATE
                    * _fit_best_tree(
                        _gradient_histogram(term, cells, self._derivatives())
                    )[1]
                )
                term.table[...] += step
                self._odds += step.take(cells)

    def most_promising(self, terms: Sequence[Term], count: int) -> list[Term]:
        derivatives = self._derivatives()

        def compute_gain(term: Term) -> float:
            return _fit_best_tree(
                _gradient_histogram(term, term.cells(self._values), derivatives)
            )[0]

        return sorted(terms, key=compute_gain, reverse=True)[:count]

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(self._odds)
        return self._weights * (self._labels - probs), self._weights * probs * (
            1 - probs
        )


def _edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at uniform quantiles and the widest gaps."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(n_bins) / n_bins, method="lower")
    widest_gap_idx = np.argsort(np.diff(distinct), kind="stable")[-(n_bins // 4) :]
    lower_idx = np.union1d(np.searchsorted(distinct, quantiles), widest_gap_idx)
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _gradient_histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the negative gradients and the Hessians of the loss in each cell of the term's table."""
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_best_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree to a gradient histogram, and return its gain and cell values.

    For a feature pair, the root splits on one feature and each child splits on the other. Root and
    child splits are searched jointly, since a pure interaction has no marginal effect.
    """
    if hist.ndim == 2:
        children = np.split(hist, [_split_gains(hist).argmax() + 1], axis=1)
        children = [child for child in children if child.size]
        gain = sum(_split_gains(child).max() for child in children)
        return gain, np.concatenate([_fit_stump(child) for child in children])
    (gain, values), (swapped_gain, swapped_values) = _fit_quadrant_tree(
        hist
    ), _fit_quadrant_tree(hist.swapaxes(1, 2))
    return (gain, values) if gain >= swapped_gain else (swapped_gain, swapped_values.T)


def _fit_quadrant_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    left = hist.cumsum(axis=1)
    right = left[:, -1:] - left
    gains = _split_gains(left).max(axis=-1) + _split_gains(right).max(axis=-1)
    split = gains.argmax()
    is_left = np.arange(hist.shape[1])[:, None] <= split
    return gains[split], np.where(
        is_left, _fit_stump(left[:, split]), _fit_stump(right[:, split])
    )


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin of the last axis."""
    left = hist.cumsum(axis=-1)
    return sum(child[0] * _leaf_value(child) for child in (left, left[..., -1:] - left))


def _fit_stump(hist: np.ndarray) -> np.ndarray:
    is_left = np.arange(hist.shape[1]) <= _split_gains(hist).argmax()
    return np.where(is_left, _leaf_value(hist @ is_left), _leaf_value(hist @ ~is_left))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_PENALTY)
