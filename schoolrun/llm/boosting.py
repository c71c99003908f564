"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


@dataclass(frozen=True)
class GradientBoostedTrees:
    """A tree ensemble stored as flat node arrays to vectorize traversal across rows and trees.

    A row goes to ``children[node, 1]`` if its feature exceeds the node's threshold. A leaf's child
    indices point to itself.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int
    intercept: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(samples, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.children[nodes, go_right.astype(np.intp)]
        return _sigmoid(self.intercept + self.values[nodes].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> GradientBoostedTrees:
    """Fit the ensemble using Newton steps on the logistic loss and histogram-based splits.

    ``constraints`` sets each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), intercept)
    nodes: list[tuple[int, float, tuple[int, int], float]] = []

    def grow_tree(
        indices: np.ndarray, remaining_depth: int, low: float, high: float
    ) -> int:
        probs = _sigmoid(margins[indices])
        grad_hess = np.stack([probs - labels[indices], probs * (1 - probs)])
        split = (
            _find_best_split(binned[indices], grad_hess, constraints, low, high)
            if remaining_depth
            else None
        )
        if split is None:
            value = learning_rate * float(
                _newton_step(*grad_hess.sum(axis=1), low, high)[0]
            )
            margins[indices] += value
            nodes.append((0, 0.0, (len(nodes), len(nodes)), value))
        else:
            feature, split_bin, midpoint = split
            # Bound both subtrees of a constrained split at the midpoint to preserve monotonicity.
            child_bounds = {
                1: [(low, midpoint), (midpoint, high)],
                -1: [(midpoint, high), (low, midpoint)],
                0: [(low, high), (low, high)],
            }[constraints[feature]]
            go_right = binned[indices, feature] > split_bin
            left = grow_tree(indices[~go_right], remaining_depth - 1, *child_bounds[0])
            right = grow_tree(indices[go_right], remaining_depth - 1, *child_bounds[1])
            nodes.append((feature, bin_edges[feature][split_bin], (left, right), 0.0))
        return len(nodes) - 1

    roots = [
        grow_tree(np.arange(len(labels)), max_depth, -np.inf, np.inf)
        for _ in range(n_trees)
    ]
    return GradientBoostedTrees(
        np.array(roots), *map(np.array, zip(*nodes)), max_depth, intercept
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place edges between adjacent values: half at evenly spaced ranks, half in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    by_rank = np.linspace(0, len(midpoints) - 1, _BINS // 2).astype(int)
    by_gap = np.argsort(np.diff(distinct))[1 - _BINS // 2 :]
    return midpoints[np.union1d(by_rank, by_gap)]


def _find_best_split(
    binned: np.ndarray,
    grad_hess: np.ndarray,
    constraints: Sequence[int],
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Find the highest-gain split that satisfies the constraints.

    Return its feature, bin and mean child value, or None if the gain is below the minimum.
    """
    histograms = [
        [np.bincount(bins, weights, _BINS) for bins in binned.T]
        for weights in grad_hess
    ]
    left_sums = np.cumsum(histograms, axis=2)
    total = left_sums[:, :, -1:]
    left, left_gain = _newton_step(*left_sums, low, high)
    right, right_gain = _newton_step(*(total - left_sums), low, high)
    gains = left_gain + right_gain - _newton_step(*total, low, high)[1]
    gains[np.array(constraints)[:, None] * (right - left) < 0] = 0
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, split_bin] < _MIN_SPLIT_GAIN:
        return None
    return (
        int(feature),
        int(split_bin),
        float(left[feature, split_bin] + right[feature, split_bin]) / 2,
    )


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), low, high)
    return value, -value * (gradient + (hessian + _L2_PENALTY) * value / 2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
