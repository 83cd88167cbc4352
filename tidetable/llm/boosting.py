"""Gradient-boosted trees and probability calibration for a dense, in-memory feature matrix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row, whose leaf values sum to log-odds.

    Node ``n`` routes a sample to ``2n + 2`` if its feature exceeds the threshold, else ``2n + 1``.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        num_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> BoostedTrees:
        """Fit trees sequentially, each to the negative gradient of the current logistic loss."""
        edges = np.quantile(x, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=0).T
        bins = np.stack(
            [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, x.T)]
        )
        bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        margins = np.full(len(y), bias)
        trees = []
        for _ in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians = y - probs, probs * (1 - probs)
            features, split_bins, leaf_ids = _grow_tree(
                bins, residuals, hessians, depth
            )
            leaf_sums = [
                np.bincount(leaf_ids, w, 2**depth) for w in (residuals, hessians)
            ]
            leaves = learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_REGULARIZATION)
            margins += leaves[leaf_ids]
            trees.append((features, split_bins, leaves))
        features, split_bins, leaves = map(np.stack, zip(*trees))
        return cls(
            bias,
            features,
            _compute_split_thresholds(edges, x)[features, split_bins],
            leaves,
        )

    @classmethod
    def average(cls, models: Sequence[BoostedTrees]) -> BoostedTrees:
        """Combine models of the same depth into one that predicts their mean log-odds."""
        return cls(
            float(np.mean([model.bias for model in models])),
            np.concatenate([model.features for model in models]),
            np.concatenate([model.thresholds for model in models]),
            np.concatenate([model.leaves for model in models]) / len(models),
        )

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of ``x``."""
        rows, trees = np.ogrid[: len(x), : len(self.leaves)]
        nodes = np.zeros((len(x), len(self.leaves)), np.intp)
        num_internal_nodes = self.features.shape[1]
        for _ in range(num_internal_nodes.bit_length()):
            is_above = (
                x[rows, self.features[trees, nodes]] > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + is_above
        return self.bias + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins and each row's leaf index.

    Splits are in level order. A split bin is the highest bin routed to the left child.
    """
    node_ids = np.zeros(bins.shape[1], np.intp)
    splits = []
    for level in range(depth):
        hist_indices = node_ids * _NUM_BINS + bins
        hists = [
            [
                np.bincount(indices, weights, 2**level * _NUM_BINS)
                for indices in hist_indices
            ]
            for weights in (residuals, hessians, None)
        ]
        left = (
            np.reshape(hists, (3, len(bins), 2**level, _NUM_BINS))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        right = left[..., -1:] - left
        gains = sum(
            side[0] ** 2 / (side[1] + _L2_REGULARIZATION) for side in (left, right)
        )
        # The last bin routes every row left, so leaving a node unsplit is always an option.
        gains[..., :-1][
            np.minimum(left[2], right[2])[..., :-1] < _MIN_LEAF_ROWS
        ] = -np.inf
        features, split_bins = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        is_right = (
            bins[features[node_ids], np.arange(len(node_ids))] > split_bins[node_ids]
        )
        node_ids = 2 * node_ids + is_right
        splits.append((features, split_bins))
    return *map(np.concatenate, zip(*splits)), node_ids


def _compute_split_thresholds(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the midpoint between each bin edge and the next observed value, per feature."""
    thresholds = np.full((len(edges), _NUM_BINS), np.inf)
    for feature, col_edges in enumerate(edges):
        values = np.append(np.unique(x[:, feature]), np.inf)
        thresholds[feature, :-1] = (
            col_edges + values[np.searchsorted(values, col_edges, "right")]
        ) / 2
    return thresholds


@dataclass(frozen=True)
class Calibration:
    """A monotonically increasing, piecewise linear mapping from model margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, y: np.ndarray) -> Calibration:
        """Fit an isotonic regression using the pool adjacent violators algorithm."""
        values, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[np.ndarray] = []
        for pool in np.column_stack([counts, np.bincount(inverse, y), values * counts]):
            while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
                pool = pool + pools.pop()
            pools.append(pool)
        pool_sizes, positive_counts, margin_sums = np.transpose(pools)
        return cls(margin_sums / pool_sizes, positive_counts / pool_sizes)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
