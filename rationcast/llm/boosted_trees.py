"""Histogram-based gradient boosting for binary classification, with all trees flattened into three arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble size and regularisation hyperparameters. Each feature is discretised into `bins` quantile bins."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class FlatTrees:
    """Perfect binary trees of equal depth, stored one per array row in heap order.

    The children of node `n` are `2n + 1` and `2n + 2`. A sample goes right if its feature value exceeds the
    threshold. Nodes that do not split have an infinite threshold.
    """

    base_score: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Traversal is vectorised over samples and trees, by level."""
        n_trees, n_internal_nodes = self.features.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.base_score
            + self.leaves[tree_ids, nodes - n_internal_nodes].sum(axis=1)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper bin edges, each midway between a quantile and the next larger value. Unused bins get infinity."""
    distinct = np.append(np.unique(values).astype(np.float64), np.inf)
    quantiles = (
        np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        if len(values)
        else []
    )
    indices = np.unique(np.searchsorted(distinct, quantiles))
    return np.pad(
        (distinct[indices] + distinct[indices + 1]) / 2,
        (0, n_bins - len(indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    histograms: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and split bin (the last bin that goes left).

    `histograms` holds sums indexed by statistic (gradient, hessian, count), node, feature and bin. A node with no
    positive gain gets the last bin, which sends all its samples left.
    """
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left
    gains = sum(
        sign * sums[0] ** 2 / (sums[1] + settings.l2)
        for sign, sums in ((1, left), (1, right), (-1, parent))
    )
    gains[np.minimum(left[2], right[2]) < settings.min_leaf_rows] = 0
    gains = gains.reshape(len(gains), -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return split_features, np.where(
        gains.max(axis=1) > 1e-9, split_bins, settings.bins - 1
    )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()
) -> FlatTrees:
    """Fit trees level-wise using Newton steps on the log loss. With no training samples, the model predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in samples.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    base_score = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_leaves = 1 << settings.depth
    model = FlatTrees(
        base_score,
        features=np.zeros((settings.trees, n_leaves - 1), np.int64),
        thresholds=np.zeros((settings.trees, n_leaves - 1)),
        leaves=np.zeros((settings.trees, n_leaves)),
    )

    logits = np.full(len(samples), base_score)
    for tree in range(settings.trees):
        probabilities = _sigmoid(logits)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in (1 << level for level in range(settings.depth)):
            histograms = np.zeros((3, n_nodes, len(binned), settings.bins))
            for feature, bin_ids in enumerate(binned + nodes * settings.bins):
                for stat, weights in enumerate((gradients, hessians, None)):
                    histograms[stat, :, feature] = np.bincount(
                        bin_ids, weights, n_nodes * settings.bins
                    ).reshape(n_nodes, -1)
            split_features, split_bins = _find_best_splits(histograms, settings)
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], np.arange(len(samples))]
                > split_bins[nodes]
            )

        steps = -np.bincount(nodes, gradients, n_leaves) / (
            np.bincount(nodes, hessians, n_leaves) + settings.l2
        )
        model.leaves[tree] = settings.learning_rate * steps
        logits += model.leaves[tree, nodes]
    return model
