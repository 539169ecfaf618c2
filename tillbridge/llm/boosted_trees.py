"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and has the same depth, with the children of node ``i`` at ``2i + 1`` and ``2i + 2``. This lets
prediction be vectorized across all rows and trees, with one step per tree level.
"""

from dataclasses import dataclass

import numpy as np

from tillbridge.settings import require


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularizes leaf values; ``min_gain`` is the loss reduction needed to split."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    l2: float = 2.0
    min_gain: float = 2.0

    def __post_init__(self):
        require(
            self.trees >= 1 and self.depth >= 1 and self.bins >= 2,
            "boosting needs trees, a depth and two bins",
        )
        require(
            self.learning_rate > 0 and self.l2 > 0,
            "the learning rate and the penalty must be positive",
        )


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one array row per tree. Samples go right when ``feature`` exceeds ``threshold``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        trees = np.arange(len(self.leaf))
        num_internal_nodes = self.feature.shape[1]
        node = np.zeros((len(features), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return sigmoid(
            self.base + self.leaf[trees, node - num_internal_nodes].sum(axis=1)
        )


def _bin_edges(features: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins. The last edge is infinity."""
    quantiles = np.quantile(
        features, np.arange(1, num_bins) / num_bins, axis=0, method="midpoint"
    ).T
    return np.column_stack([quantiles, np.full(len(quantiles), np.inf)])


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the left child's last bin for each node in a level.

    If no gain exceeds ``min_gain``, all bins go left. Ties are broken by lowest feature index, then lowest bin.
    """
    histogram_indices = [node * params.bins + column for column in binned]

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(indices, weights, num_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(histogram_indices), num_nodes, params.bins)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    def score_leaf(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + params.l2) / 2

    g = cumulative_histograms(gradient)
    h = cumulative_histograms(hessian)
    gain = (
        score_leaf(g, h)
        + score_leaf(g[..., -1:] - g, h[..., -1:] - h)
        - score_leaf(g[..., -1:], h[..., -1:])
    )
    gain = gain.reshape(num_nodes, -1)
    best_split = np.where(
        gain.max(axis=1) > params.min_gain, gain.argmax(axis=1), params.bins - 1
    )
    return np.divmod(best_split, params.bins)


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit an ensemble by minimizing logistic loss, one Newton step per tree. With no training rows it predicts 0.5."""
    num_leaves = 2**params.depth
    num_trees = params.trees if len(labels) else 0
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    split_shape = (num_trees, num_leaves - 1)
    forest = Forest(
        base_margin,
        np.zeros(split_shape, np.intp),
        np.zeros(split_shape),
        np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return forest

    edges = _bin_edges(features, params.bins)
    binned = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
    )
    rows = np.arange(len(labels))
    margins = np.full(len(labels), base_margin)
    for tree in range(num_trees):
        predicted = sigmoid(margins)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, 2**level, gradient, hessian, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.feature[tree, level_nodes], forest.threshold[tree, level_nodes] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
        newton_steps = -np.bincount(node, gradient, num_leaves) / (
            np.bincount(node, hessian, num_leaves) + params.l2
        )
        forest.leaf[tree] = params.learning_rate * newton_steps
        margins += forest.leaf[tree, node]
    return forest
