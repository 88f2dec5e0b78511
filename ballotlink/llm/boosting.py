"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Leaf indices therefore take
only a few vectorized column comparisons, which makes it cheap to score every node of every page.
"""

from dataclasses import dataclass

import numpy as np

from ballotlink.llm.fitting import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 3.0
_FEATURE_SAMPLE_RATE = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble storing each tree's per-level split features and thresholds and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, columns: np.ndarray) -> np.ndarray:
        """Return positive-class log odds per row. ``columns`` has shape (n_features, n_rows)."""
        logits = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            logits += leaf_values.take(_get_leaf_indices(columns, features, thresholds))
        return logits


def _get_leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(columns.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (columns[feature] > threshold)
    return leaf_indices


def _find_best_split(
    bins: np.ndarray,
    leaf_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the feature (row of ``bins``) and last left bin that maximize gain over all leaves."""
    hist_size = (leaf_indices.max(initial=0) + 1) * _NUM_BINS
    leaf_offsets = leaf_indices * _NUM_BINS
    histograms = [
        [np.bincount(leaf_offsets + row, weights, hist_size) for row in bins]
        for weights in (gradients, hessians)
    ]
    left_sums = np.reshape(histograms, (2, len(bins), -1, _NUM_BINS)).cumsum(axis=-1)
    child_sums = left_sums, left_sums[..., -1:] - left_sums
    gains = sum(
        grad_sum**2 / (hess_sum + _LEAF_L2_PENALTY) for grad_sum, hess_sum in child_sums
    ).sum(axis=1)
    return np.unravel_index(gains[:, :-1].argmax(), (len(bins), _NUM_BINS - 1))


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    rows_per_tree: int = 8000,
) -> BoostedTrees:
    """Fit trees by histogram-based Newton boosting of the logistic loss. Deterministic.

    Each tree's splits are chosen on about ``rows_per_tree`` rows, sampled in proportion to gradient
    magnitude and weighted by inverse sampling probability. Leaf values are fitted on all rows.
    """
    rng = np.random.default_rng(0)
    edges = np.array([_compute_bin_edges(column) for column in columns])
    bins = np.array(
        [e.searchsorted(column) for e, column in zip(edges, columns)], np.uint8
    )
    logits, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = sigmoid(logits)
        gradients, hessians = probs - labels, probs * (1 - probs)
        sample_probs = np.minimum(
            1, rows_per_tree * abs(gradients) / abs(gradients).sum()
        )
        sampled_rows = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
        weighted_stats = (
            gradients[sampled_rows] / sample_probs[sampled_rows],
            hessians[sampled_rows] / sample_probs[sampled_rows],
        )
        sampled_features = rng.permutation(len(columns))[
            : max(1, round(_FEATURE_SAMPLE_RATE * len(columns)))
        ]
        sampled_bins, leaf_indices, splits = (
            bins[np.ix_(sampled_features, sampled_rows)],
            np.zeros(len(sampled_rows), np.intp),
            [],
        )
        for _ in range(depth):
            feature_index, split_bin = _find_best_split(
                sampled_bins, leaf_indices, *weighted_stats
            )
            leaf_indices += leaf_indices + (sampled_bins[feature_index] > split_bin)
            splits.append(
                (
                    sampled_features[feature_index],
                    edges[sampled_features[feature_index], split_bin],
                )
            )
        features, thresholds = zip(*splits)
        leaf_indices = _get_leaf_indices(columns, features, thresholds)
        grad_sum, hess_sum = (
            np.bincount(leaf_indices, weights, 2**depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -learning_rate * grad_sum / (hess_sum + _LEAF_L2_PENALTY)
        logits += leaf_values[leaf_indices]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper edges for all but the last bin: distinct values if few, otherwise quantiles."""
    values = np.unique(column)
    if len(values) >= _NUM_BINS:
        values = np.unique(
            np.quantile(
                column, np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1), method="lower"
            )
        )
    return np.pad(values, (0, _NUM_BINS - 1 - len(values)), constant_values=np.inf)
