"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, one per binned feature and one per selected feature pair. Cyclic
boosting adds a shallow tree to each table in turn, so the model remains a set of interpretable lookup tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from terrace.llm.training import balanced_sample_weights, sigmoid

Term = tuple[int, ...]

# Number of bins per feature that are merged into one cell of an interaction table.
_PAIR_COARSENING = 8


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: ``cycles`` rounds over main effects, then ``pair_cycles`` over the top ``pairs``."""

    bins: int = 256
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 40
    rate: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and a lookup table per term (a feature or feature pair)."""

    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        bins = _bin_features(features, self.edges)
        return sigmoid(
            sum(
                table[_get_cell_indices(bins, term)]
                for term, table in self.tables.items()
            )
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit log odds to 0/1 labels with balanced class weights. With no training rows, every prediction is 0.5."""
    edges = [_compute_bin_edges(column, config.bins) for column in features.T]
    booster = _Booster(
        _bin_features(features, edges),
        np.array([len(bin_edges) for bin_edges in edges]),
        labels,
        config,
    )
    main_effects = [(feature,) for feature in range(len(edges))]
    booster.cycle(main_effects, config.cycles, depth=2)
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2), key=booster.strength, reverse=True
    )
    booster.cycle(ranked_pairs[: config.pairs], config.pair_cycles, depth=1)
    return AdditiveModel(edges, booster.tables)


class _Booster:
    """Boosting state: the current lookup tables and their predicted log odds for the training rows."""

    def __init__(
        self,
        bins: np.ndarray,
        max_bin_indices: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ):
        self._bins = bins
        self._last_bins = max_bin_indices
        self._labels = labels
        self._boosting = config
        self._weights = balanced_sample_weights(labels)
        self._log_odds = np.zeros(len(labels))
        self.tables: dict[Term, np.ndarray] = {}

    def cycle(self, terms: list[Term], num_rounds: int, depth: int) -> None:
        """Run ``num_rounds`` boosting rounds, each adding one tree per term."""
        for term in terms * num_rounds:
            step = self._boosting.rate * _fit_tree(
                self._histogram(term), depth, self._boosting.ridge
            )
            self.tables[term] = self.tables.get(term, 0) + step
            self._log_odds += step[_get_cell_indices(self._bins, term)]

    def strength(self, pair: Term) -> float:
        """Return a pair's interaction strength: the loss reduction from one split on each feature."""
        return _find_best_splits(self._histogram(pair), self._boosting.ridge)[0]

    def _histogram(self, term: Term) -> np.ndarray:
        """Sum the weighted negative gradients and Hessians of the loss in each cell of a term."""
        probs = sigmoid(self._log_odds)
        shape = tuple(
            int(max_index) + 1 for max_index in _get_cell_indices(self._last_bins, term)
        )
        cell_indices = np.ravel_multi_index(_get_cell_indices(self._bins, term), shape)
        neg_gradients = self._labels - probs
        hessians = probs - probs**2
        sums = [
            np.bincount(cell_indices, self._weights * stat, np.prod(shape))
            for stat in (neg_gradients, hessians)
        ]
        return np.reshape(sums, (2, *shape))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges at the midpoint between each quantile and the next larger distinct value."""
    sorted_values = np.sort(values)
    unique_values = np.unique(values)
    upper_indices = np.unique(
        np.searchsorted(
            unique_values, sorted_values[:: len(sorted_values) // bins + 1], "right"
        )
    )
    upper_indices = upper_indices[upper_indices < len(unique_values)]
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(edges, features.T)
        ]
    )


def _get_cell_indices(bins: np.ndarray, term: Term) -> tuple[np.ndarray, ...]:
    return (
        (bins[term[0]],)
        if len(term) == 1
        else tuple(bins[feature] // _PAIR_COARSENING for feature in term)
    )


def _fit_tree(histogram: np.ndarray, depth: int, l2_penalty: float) -> np.ndarray:
    """Fit a tree that splits every axis once per level, and return the Newton step for each cell."""
    neg_gradient, hessian = histogram.reshape(2, -1).sum(axis=1)
    steps = np.full(histogram.shape[1:], neg_gradient / (hessian + l2_penalty))
    if depth and steps.size > 1:
        _, splits = _find_best_splits(histogram, l2_penalty)
        for region in product(
            *((slice(split), slice(split, None)) for split in splits)
        ):
            steps[region] = _fit_tree(histogram[:, *region], depth - 1, l2_penalty)
    return steps


def _find_best_splits(
    histogram: np.ndarray, l2_penalty: float
) -> tuple[float, list[int]]:
    """Return the gain of the best joint split across all axes, and the number of cells to its left on each axis."""
    region_sums = [histogram]
    for axis in range(1, histogram.ndim):
        left_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = [
            *left_sums,
            *(sums.take([-1], axis) - sums for sums in left_sums),
        ]
    gains = sum(
        neg_gradient**2 / (hessian + l2_penalty)
        for neg_gradient, hessian in region_sums
    )
    best_split = np.unravel_index(gains.argmax(), gains.shape)
    return gains[best_split] - gains.flat[-1], [index + 1 for index in best_split]
