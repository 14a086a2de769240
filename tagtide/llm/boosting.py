"""Gradient-boosted trees that are fitted on a bounded sample and applied as one SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class GradientBoosting:
    """Second-order boosting of the logistic loss, with splits chosen from histograms of quantile bins."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.3
    bins: int = 32
    ridge: float = 1.0
    min_gain: float = 2.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, feature_names: Sequence[str]
    ) -> str:
        """Fit with balanced class weights and return SQL for the log odds of label 1 over the named columns."""
        if labels.all() or not labels.any():
            return "0D"
        quantiles = np.linspace(0, 1, self.bins, endpoint=False)
        bin_edges = np.quantile(features, quantiles, axis=0, method="lower").T
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        log_odds = np.zeros(len(labels))

        def build_tree(
            rows: np.ndarray, depth: int, gradients: np.ndarray, hessians: np.ndarray
        ) -> str:
            """Fit a subtree on `rows`, add its leaf values to `log_odds`, and return its SQL expression."""
            split = (
                self._best_split(binned[rows], gradients[rows], hessians[rows])
                if depth
                else None
            )
            if split is None:
                leaf_value = float(
                    -self.learning_rate
                    * gradients[rows].sum()
                    / (hessians[rows].sum() + self.ridge)
                )
                log_odds[rows] += leaf_value
                return f"{leaf_value!r}D"
            column, last_bin = split
            is_left = binned[rows, column] <= last_bin
            values = features[rows, column]
            threshold = float(values[is_left].max() + values[~is_left].min()) / 2
            left, right = (
                build_tree(rows[mask], depth - 1, gradients, hessians)
                for mask in (is_left, ~is_left)
            )
            return f"if({feature_names[column]} <= {threshold!r}D, {left}, {right})"

        tree_exprs = []
        for _ in range(self.trees):
            probabilities = (1 + np.tanh(log_odds / 2)) / 2
            derivatives = weights * (
                probabilities - labels
            ), weights * probabilities * (1 - probabilities)
            tree_exprs.append(
                build_tree(np.arange(len(labels)), self.depth, *derivatives)
            )
        return " + ".join(tree_exprs)

    def _best_split(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[int, int] | None:
        """Return (feature index, last left bin) for the highest-gain split, or None if the gain is too small."""
        left_gradient, left_hessian = (
            np.cumsum(
                [np.bincount(column, values, self.bins + 1) for column in binned.T],
                axis=1,
            )
            for values in (gradients, hessians)
        )
        total_gradient = gradients.sum()
        total_hessian = hessians.sum()
        gains = (
            left_gradient**2 / (left_hessian + self.ridge)
            + (total_gradient - left_gradient) ** 2
            / (total_hessian - left_hessian + self.ridge)
            - total_gradient**2 / (total_hessian + self.ridge)
        ) / 2
        column, last_bin = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (int(column), int(last_bin))
            if gains[column, last_bin] > max(self.min_gain, 1e-6)
            else None
        )
