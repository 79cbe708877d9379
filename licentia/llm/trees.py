"""Histogram-based decision trees, stored as flat arrays for vectorized prediction with NumPy."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 128


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row.

    Node i has children 2i + 1 and 2i + 2 (for values above its threshold). Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return ``base`` plus the sum of each row's leaf values, traversing all trees together level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.base + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    prior: float,
    trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> Forest:
    """Fit gradient-boosted trees that predict the log-odds of label 1.

    ``prior`` smooths the base rate as one pseudo-observation. The minimum split gain exceeds the gain
    from a single mislabeled row, which prevents overfitting on small, noisy samples.
    """
    positive_rate = (labels.sum() + prior) / (len(labels) + 1)
    base = float(np.log(positive_rate / (1 - positive_rate)))
    binned = _BinnedDataset(rows)
    margins = np.full(len(labels), base)
    fitted_trees = []
    for _ in range(trees):
        probs = logistic(margins)
        features, thresholds, leaves, leaf_ids = binned.grow(
            labels - probs,
            probs * (1 - probs),
            depth,
            damping=1.0,
            min_gain=3.0,
            min_rows=2,
        )
        margins += learning_rate * leaves[leaf_ids]
        fitted_trees.append((features, thresholds, learning_rate * leaves))
    return Forest(base, *map(np.array, zip(*fitted_trees, strict=True)))


def fit_decision_tree(
    rows: np.ndarray, labels: np.ndarray, depth: int = 10, min_rows: int = 5
) -> Forest:
    """Fit one tree by minimizing Gini impurity. Each leaf predicts its fraction of label 1, or 0.5 if empty."""
    *tree, _ = _BinnedDataset(rows).grow(
        labels - 0.5,
        np.ones(len(labels)),
        depth,
        damping=1e-9,
        min_gain=0.25,
        min_rows=min_rows,
    )
    return Forest(0.5, *(array[None] for array in tree))


class _BinnedDataset:
    """Training rows with each feature value replaced by its quantile bin index."""

    def __init__(self, rows: np.ndarray):
        self.edges = np.array([_bin_edges(values) for values in rows.T])
        self.bins = np.column_stack(list(map(np.searchsorted, self.edges, rows.T)))

    def grow(
        self,
        residuals: np.ndarray,
        weights: np.ndarray,
        depth: int,
        damping: float,
        min_gain: float,
        min_rows: int,
    ) -> tuple[np.ndarray, ...]:
        """Fit one tree and return its split features, thresholds, leaf values and each row's leaf index.

        A leaf's value is ``sum(residuals) / (sum(weights) + damping)`` over its rows.
        """
        num_rows, num_features = self.bins.shape
        nodes = np.zeros(num_rows, np.int64)
        features = []
        thresholds = []
        stats = (
            np.repeat(residuals, num_features),
            np.repeat(weights, num_features),
            None,
        )
        for level in range(depth):
            bin_ids = (
                (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS
                + self.bins
            ).ravel()
            histograms = np.array(
                [
                    np.bincount(bin_ids, stat, (num_features * _NUM_BINS) << level)
                    for stat in stats
                ]
            )
            left = histograms.reshape(3, -1, num_features, _NUM_BINS).cumsum(axis=3)
            parent = left[..., -1:]
            right = parent - left
            left_score, right_score, parent_score = (
                s[0] ** 2 / (s[1] + damping) for s in (left, right, parent)
            )
            gains = np.where(
                np.minimum(left[2], right[2]) >= min_rows,
                left_score + right_score - parent_score,
                0.0,
            )
            gains = gains.reshape(1 << level, -1)

            feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
            split_bin[gains.max(axis=1) <= min_gain] = _NUM_BINS - 1
            features.append(feature)
            thresholds.append(self.edges[feature, split_bin])
            nodes = 2 * nodes + (
                self.bins[np.arange(num_rows), feature[nodes]] > split_bin[nodes]
            )
        leaves = np.bincount(nodes, residuals, 1 << depth) / (
            np.bincount(nodes, weights, 1 << depth) + damping
        )
        return np.concatenate(features), np.concatenate(thresholds), leaves, nodes


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, at midpoints between values. Unused bins are padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= _NUM_BINS:
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, _NUM_BINS) * len(values) / _NUM_BINS
        )
        edges = edges[np.unique(np.minimum(quantile_indices, len(edges) - 1))]
    return np.concatenate([edges, np.full(_NUM_BINS - len(edges), np.inf)])
