"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        bins: the number of quantile bins per feature; splits fall on bin edges.
        l2: the L2 regularization strength for leaf values.
    """

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0

    def __post_init__(self) -> None:
        if min(self.trees, self.depth, self.learning_rate, self.bins - 1, self.l2) <= 0:
            raise ValueError(f"these settings leave nothing to learn with: {self}")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row of each array; node n has children 2n + 1 and 2n + 2.

    Attributes:
        features, thresholds: each node's split. A row goes right if its feature value exceeds the
            threshold. Nodes with no useful split have an infinite threshold.
        leaves: each leaf's contribution to the log-odds, which start at ``bias``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1, vectorized over all rows and trees."""
        tree_count, internal_node_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(matrix), tree_count), np.int64)
        for _ in range(internal_node_count.bit_length()):
            values = np.take_along_axis(matrix, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - internal_node_count].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return edges midway between each quantile and the next larger value; the last is infinite."""
    if not len(values):
        return np.full(bins, np.inf)
    quantiles = np.quantile(values, np.arange(1, bins + 1) / bins, method="lower")
    distinct = np.append(np.unique(values), np.inf)
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    derivatives: list,
    settings: BoostSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-side bin for each of a level's ``width`` nodes."""
    hist_indices = nodes * settings.bins + binned
    histograms = [
        [np.bincount(row, weights, width * settings.bins) for row in hist_indices]
        for weights in (*derivatives, None)
    ]
    left = np.reshape(histograms, (3, len(binned), width, settings.bins)).cumsum(
        axis=-1
    )
    parent = left[..., -1:]
    right = parent - left
    left_score, right_score, parent_score = (
        gradient**2 / (hessian + settings.l2)
        for gradient, hessian, _ in (left, right, parent)
    )
    is_valid = np.minimum(left[2], right[2]) >= settings.min_leaf_rows
    gains = (
        (is_valid * (left_score + right_score - parent_score))
        .swapaxes(0, 1)
        .reshape(width, -1)
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, settings.bins - 1)


def fit_forest(
    matrix: np.ndarray, labels: np.ndarray, settings: BoostSettings
) -> Forest:
    """Fit boosted trees to 0/1 labels using Newton steps on the logistic loss.

    Each tree samples a random half of the features, so the ensemble does not overfit to one that
    happens to separate a small sample. With no training rows, the model always predicts 0.5.
    """
    edges = np.array(
        [_bin_edges(values, settings.bins) for values in matrix.T.astype(float)]
    )
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, matrix.T)])
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(0)
    features = np.zeros((settings.trees, 2**settings.depth - 1), np.int64)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((settings.trees, 2**settings.depth))
    for tree in range(settings.trees):
        probabilities = _sigmoid(margins)
        derivatives = [probabilities - labels, probabilities * (1 - probabilities)]
        sampled_features = rng.permutation(len(binned))[: (len(binned) + 1) // 2]
        nodes = np.zeros(len(labels), np.int64)
        for width in (2**level for level in range(settings.depth)):
            split_features, split_bins = _find_best_splits(
                binned[sampled_features], nodes, width, derivatives, settings
            )
            split_features, level = sampled_features[split_features], slice(
                width - 1, 2 * width - 1
            )
            features[tree, level], thresholds[tree, level] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[split_features[nodes], rows] > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, weights, leaves.shape[1]) for weights in derivatives
        )
        leaves[tree] = -settings.learning_rate * gradient / (hessian + settings.l2)
        margins += leaves[tree, nodes]
    return Forest(features, thresholds, leaves, bias)
