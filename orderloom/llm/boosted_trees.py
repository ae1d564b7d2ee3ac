"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 64
    min_leaf_rows: int = 5
    shrinkage: float = 2.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes to the right child if its value for ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    Nodes without a positive-gain split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Traversal is vectorized over rows and trees, level by level."""
        tree_indices = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(inputs), len(tree_indices)), int)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                inputs, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.bias
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    inputs: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps. With no training rows, it always predicts 0.5."""
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    num_internal_nodes = 2**params.depth - 1
    num_trees = params.trees if len(labels) else 0
    forest = Forest(
        bias,
        np.zeros((num_trees, num_internal_nodes), int),
        np.zeros((num_trees, num_internal_nodes)),
        np.zeros((num_trees, num_internal_nodes + 1)),
    )
    if not num_trees:
        return forest

    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in inputs.T]
    )
    binned = np.array(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(bin_edges, inputs.T)
        ]
    )
    row_indices = np.arange(len(labels))
    margins = np.full(len(labels), bias)
    for tree in range(num_trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        node_indices = np.zeros(len(labels), int)
        for level in range(params.depth):
            split_features, split_bins = _find_best_splits(
                binned, node_indices, 2**level, gradients, hessians, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes], forest.thresholds[tree, level_nodes] = (
                split_features,
                bin_edges[split_features, split_bins],
            )
            node_indices = 2 * node_indices + (
                binned[split_features[node_indices], row_indices]
                > split_bins[node_indices]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_indices, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.shrinkage)
        )
        margins += forest.leaves[tree, node_indices]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edge of each quantile bin, halfway to the next distinct value. The last edge is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, num_bins + 1)[1:], method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the best split feature and the last bin assigned to the left child."""
    histogram_indices = binned + node_indices * params.bins
    histogram_size = num_nodes * params.bins
    histograms = [
        [np.bincount(indices, weights, histogram_size) for indices in histogram_indices]
        for weights in (gradients, hessians, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), num_nodes, params.bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.shrinkage)

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(num_nodes, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(gains.max(axis=1) > 0, split_bins, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
