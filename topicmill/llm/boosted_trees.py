"""Gradient-boosted binary classifier with monotonic constraints, stored as flat NumPy arrays.

Trees use histogram-based splits with second-order gains, as in Chen and Guestrin, "XGBoost: A
Scalable Tree Boosting System" (2016). For a split on a constrained feature, the two child values
must satisfy the constraint, and their midpoint then bounds all descendant leaves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from topicmill.llm.linear import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble as flat node arrays. A row goes right if its feature exceeds the threshold.

    A leaf points to itself as both children, so traversal vectorizes over exactly ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values > self.threshold[nodes], self.right[nodes], self.left[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams,
) -> Forest:
    """Fit an ensemble by minimizing logistic loss. With no training rows, it always predicts 0.5.

    Predictions are non-decreasing in features with constraint 1 and non-increasing for -1.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, labels, np.array(constraints), params, bias)
    roots = np.array(
        [builder.grow(np.arange(len(labels))) for _ in range(params.trees)]
    )
    return Forest(*map(np.array, zip(*builder.nodes)), roots, params.depth, bias)


class _TreeBuilder:
    """Builds trees in a shared node list and tracks the predicted log-odds of each training row."""

    def __init__(
        self, features, labels, constraints, params: BoostingParams, bias: float
    ):
        self.labels = labels
        self.directions = constraints
        self.settings = params
        self.edges = [_bin_edges(column, params.bins) for column in features.T]
        self.binned = np.stack(
            list(map(np.searchsorted, self.edges, features.T)), axis=1
        )
        self.log_odds = np.full(len(labels), bias)
        self.nodes = []

    def grow(self, rows: np.ndarray, depth: int = 0, low=-np.inf, high=np.inf) -> int:
        """Grow a subtree on ``rows`` with leaf values in ``[low, high]``; return its root index."""
        probs = sigmoid(self.log_odds[rows])
        gradients = probs - self.labels[rows]
        hessians = probs * (1 - probs)
        value, loss = self._best_value(gradients.sum(), hessians.sum(), low, high)
        node_id = len(self.nodes)
        leaf_value = self.settings.learning_rate * value
        self.nodes.append((0, 0.0, node_id, node_id, leaf_value))

        can_split = depth < self.settings.depth
        split = (
            self._best_split(rows, gradients, hessians, low, high, loss)
            if can_split
            else None
        )
        if split is None:
            self.log_odds[rows] += leaf_value
            return node_id
        feature, split_bin, midpoint = split
        child_bounds = {
            0: [(low, high), (low, high)],
            1: [(low, midpoint), (midpoint, high)],
            -1: [(midpoint, high), (low, midpoint)],
        }[self.directions[feature]]
        right_mask = self.binned[rows, feature] > split_bin
        left = self.grow(rows[~right_mask], depth + 1, *child_bounds[0])
        right = self.grow(rows[right_mask], depth + 1, *child_bounds[1])
        self.nodes[node_id] = (
            feature,
            self.edges[feature][split_bin],
            left,
            right,
            0.0,
        )
        return node_id

    def _best_value(self, gradient, hessian, low: float, high: float):
        """Return the Newton step clipped to the bounds and its second-order loss estimate."""
        value = np.clip(-gradient / (hessian + self.settings.l2), low, high)
        return value, gradient * value + (hessian + self.settings.l2) * value**2 / 2

    def _best_split(
        self, rows, gradients, hessians, low, high, parent_loss
    ) -> tuple | None:
        """Return the best valid split as ``(feature, bin, midpoint)``, or None if none has gain."""
        n_cols = self.binned.shape[1]
        n_bins = self.settings.bins
        bin_ids = (self.binned[rows] + np.arange(n_cols) * n_bins).ravel()
        histograms = [
            np.bincount(bin_ids, np.repeat(values, n_cols), n_cols * n_bins).reshape(
                n_cols, n_bins
            )
            for values in (gradients, hessians, np.ones(len(rows)))
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_loss = self._best_value(left_sums[0], left_sums[1], low, high)
        right_value, right_loss = self._best_value(
            right_sums[0], right_sums[1], low, high
        )
        is_valid = np.minimum(left_sums[2], right_sums[2]) >= max(
            1, self.settings.min_leaf_rows
        )
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return up to ``n_bins - 1`` equal-frequency bin edges, each midway between two values."""
    values, counts = np.unique(column, return_counts=True)
    quantiles = np.cumsum(counts)[:-1] * (n_bins - 1) // max(1, len(column))
    lower_indices = np.unique(quantiles, return_index=True)[1]
    return (values[lower_indices] + values[lower_indices + 1]) / 2
