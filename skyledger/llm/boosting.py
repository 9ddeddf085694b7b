"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each sample."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    num_features = samples.shape[1]
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    global_bins = bins + np.arange(num_features) * _MAX_BINS
    margins = np.zeros(len(samples))
    features, thresholds, leaves = [], [], []
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        hist_weights = [
            np.repeat(residuals, num_features),
            np.repeat(hessians, num_features),
        ]
        nodes = np.zeros(len(samples), np.intp)
        for level in range(depth):
            hist_indices = (
                nodes[:, None] * num_features * _MAX_BINS + global_bins
            ).ravel()
            histograms = [
                np.bincount(hist_indices, values, 2**level * num_features * _MAX_BINS)
                for values in hist_weights
            ]
            left = np.reshape(
                histograms, (2, 2**level, num_features, _MAX_BINS)
            ).cumsum(axis=3)
            right = left[..., -1:] - left
            gains = left[0] ** 2 / (left[1] + _L2_REGULARIZATION) + right[0] ** 2 / (
                right[1] + _L2_REGULARIZATION
            )
            feature, split_bin = np.divmod(
                gains.reshape(2**level, -1).argmax(axis=1), _MAX_BINS
            )
            features += feature.tolist()
            thresholds += bin_edges[feature, split_bin].tolist()
            nodes = 2 * nodes + (
                bins[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        leaves.append(
            learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
        )
        margins += leaves[-1][nodes]
    return BoostedTrees(
        *(np.reshape(part, (num_trees, -1)) for part in (features, thresholds, leaves))
    )


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic calibration on held-out margins and return its knots for ``np.interp``."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for margin, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), counts
    ):
        min_margin = margin
        while pools and pools[-1][2] / pools[-1][3] >= positives / count:
            min_margin, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_margin, margin, positives, count))
    pools = np.array(pools)
    return pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2)


def find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the decision threshold that minimizes misclassification cost on held-out data.

    A false negative costs ``miss_cost`` times as much as a false positive. Ties go to the threshold
    closest to the optimum for a perfectly calibrated model.
    """
    bayes_threshold = 1 / (1 + miss_cost)
    thresholds = np.array(
        sorted(
            [bayes_threshold, *np.linspace(0.05, 0.95, 19)],
            key=lambda t: abs(t - bayes_threshold),
        )
    )
    predictions = probs >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + miss_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(thresholds[costs.argmin()])


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values, evenly subsampled if too many."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) >= _MAX_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _MAX_BINS - 1).astype(int)
        ]
    return np.append(midpoints, np.full(_MAX_BINS - len(midpoints), np.inf))
