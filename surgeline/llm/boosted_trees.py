"""A small gradient-boosted classifier with per-feature monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` and ``min_gain`` apply to sample weights normalized to mean 1."""

    trees: int = 120
    depth: int = 3
    rate: float = 0.15
    bins: int = 128
    ridge: float = 1.0
    min_gain: float = 0.05


@dataclass
class NodeArrays:
    """Trees stored as flat arrays, so that a batch traverses all of them in ``depth`` steps.

    A row moves to the left child, ``lefts[node]``, or to ``lefts[node] + 1`` if its feature value
    exceeds the node's threshold. Leaves have an infinite threshold and point to themselves.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    values: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row. Feature values must be finite."""
        nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(rows, self.features[nodes], axis=1)
            nodes = self.lefts[nodes] + (feature_values > self.thresholds[nodes])
        return sigmoid(self.values[nodes].sum(axis=1))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_monotone_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> NodeArrays:
    """Fit trees by histogram-based Newton boosting on logistic loss. Empty input yields no trees.

    Args:
        constraints: Monotonic constraint per feature: 1 if the probability must be non-decreasing
            in the feature, -1 if it must be non-increasing, and 0 if it is unconstrained.
    """
    nodes, roots = [], []
    if len(rows):
        grower = _TreeGrower(rows, np.array(constraints), settings)
        weights = weights / weights.mean()
        margins = np.zeros(len(rows))
        for _ in range(settings.trees):
            probs = sigmoid(margins)
            roots.append(len(nodes))
            grad_hess = np.array([labels - probs, probs * (1 - probs)]) * weights
            margins += grower.grow(grad_hess, nodes)
    features, thresholds, left_children, values = np.reshape(nodes, (-1, 4)).T
    index_arrays = (
        np.array(column, np.intp) for column in (roots, features, left_children)
    )
    roots, features, left_children = index_arrays
    return NodeArrays(
        roots, features, thresholds, left_children, values, settings.depth
    )


class _TreeGrower:
    """Grows trees on binned rows.

    Each node has bounds on its value. A split on a constrained feature must order its child values
    accordingly, and their midpoint then bounds both subtrees, so monotonicity holds at every depth.
    """

    def __init__(
        self, rows: np.ndarray, constraints: np.ndarray, settings: BoostingParams
    ):
        self.directions = constraints
        self.settings = settings
        self.borders = [_compute_bin_edges(column, settings.bins) for column in rows.T]
        self.bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.borders, rows.T)]
        )

    def grow(self, grad_hess: np.ndarray, nodes: list) -> np.ndarray:
        """Append a tree to ``nodes`` and return each row's leaf value.

        ``grad_hess`` holds the per-row negative gradients and Hessians.
        """
        leaf_values = np.empty(grad_hess.shape[1])
        stack = [
            (
                len(nodes),
                np.arange(len(leaf_values)),
                (-np.inf, np.inf),
                self.settings.depth,
            )
        ]
        nodes.append(None)
        while stack:
            node, row_ids, bounds, depth = stack.pop()
            split = (
                self._best_split(row_ids, grad_hess[:, row_ids], bounds)
                if depth
                else None
            )
            if split is None:
                value = (
                    self.settings.rate
                    * self._fit(grad_hess[:, row_ids].sum(axis=1), bounds)[0]
                )
                nodes[node], leaf_values[row_ids] = (0, np.inf, node, value), value
                continue
            feature, bin_idx, midpoint = split
            nodes[node] = (feature, self.borders[feature][bin_idx], len(nodes), 0.0)
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
            goes_left = self.bins[feature, row_ids] <= bin_idx
            for mask, limits in zip(
                (goes_left, ~goes_left), child_bounds[self.directions[feature]]
            ):
                stack.append((len(nodes), row_ids[mask], limits, depth - 1))
                nodes.append(None)
        return leaf_values

    def _best_split(
        self, row_ids: np.ndarray, grad_hess: np.ndarray, bounds: tuple
    ) -> tuple | None:
        bins = self.bins[:, row_ids]
        n_bins = self.settings.bins
        left = np.array(
            [[np.bincount(b, stat, n_bins) for b in bins] for stat in grad_hess]
        ).cumsum(2)
        left_value, left_gain = self._fit(left, bounds)
        right_value, right_gain = self._fit(left[:, :, -1:] - left, bounds)
        gains = left_gain + right_gain - left_gain[:, -1:]
        gains[self.directions[:, None] * (right_value - left_value) < 0] = 0
        feature, bin_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[feature, bin_idx] <= self.settings.min_gain:
            return None
        return (
            feature,
            bin_idx,
            (left_value[feature, bin_idx] + right_value[feature, bin_idx]) / 2,
        )

    def _fit(self, sums: np.ndarray, bounds: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Return the best bounded leaf value and its gain from negative gradient and Hessian sums."""
        neg_gradient = sums[0]
        hessian = sums[1] + self.settings.ridge
        value = np.clip(neg_gradient / hessian, *bounds)
        return value, value * (neg_gradient - hessian * value / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return up to ``n_bins - 1`` edges near the quantiles, each midway between observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
