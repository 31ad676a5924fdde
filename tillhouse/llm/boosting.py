"""Gradient-boosted trees over small integer features, compiled to a Spark SQL expression.

Trees are fitted to the logistic loss with Newton steps (Friedman, 2001; Chen and Guestrin, 2016), and the ensemble is
calibrated on held-out examples (Platt, 1999). Inference requires only the SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.logistic import fit_logistic, sigmoid

# Larger feature values are clipped to the last histogram bin.
_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that routes to `low` if the feature is at most the threshold, else to `high`. Leaves are floats."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble that predicts log-odds as `intercept` plus `slope` times the sum of the tree outputs."""

    trees: tuple[Split | float, ...]
    intercept: float = 0.0
    slope: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit the ensemble to a feature matrix with one boolean label per row."""
        features = features.clip(0, _NUM_BINS - 1)
        margins = np.zeros(len(labels))
        trees = []
        for _ in range(rounds):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy of the model calibrated on held-out examples with Platt scaling."""
        design = np.column_stack([np.ones(len(labels)), self._sums(features)])
        return BoostedTrees(
            self.trees,
            *fit_logistic(design, labels, prior=np.array([0.0, 1.0])).tolist(),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(self.intercept + self.slope * self._sums(features))

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the SQL equivalent of `probabilities`, given one SQL expression per feature."""
        margin_sql = " + ".join(
            _tree_to_sql(tree, feature_exprs) for tree in self.trees
        )
        return (
            f"1 / (1 + exp(-({self.intercept!r}D + {self.slope!r}D * ({margin_sql}))))"
        )

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


def find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, fn_cost: float
) -> float:
    """Find the minimum-cost decision threshold, where a false negative costs as much as `fn_cost` false positives.

    Ties on these examples are broken by distance to the theoretical optimum.
    """
    bayes_threshold = 1 / (1 + fn_cost)
    levels = np.unique(np.concatenate([[0.0, 1.0], probabilities]))
    candidates = np.append((levels[:-1] + levels[1:]) / 2, bayes_threshold)
    fn_counts, tn_counts = (
        np.sort(probabilities[mask]).searchsorted(candidates)
        for mask in (labels, ~labels)
    )
    return float(
        candidates[
            np.lexsort(
                [abs(candidates - bayes_threshold), fn_cost * fn_counts - tn_counts]
            )[0]
        ]
    )


def _grow_tree(
    features: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray, depth: int, lr: float
) -> Split | float:
    g_sum, h_sum = neg_grad.sum(), hess.sum()
    if depth:
        bin_ids = features + _NUM_BINS * np.arange(n_cols := features.shape[1])
        g_low, h_low = (
            np.bincount(bin_ids.ravel(), values.repeat(n_cols), n_cols * _NUM_BINS)
            .reshape(n_cols, -1)
            .cumsum(axis=1)
            for values in (neg_grad, hess)
        )
        gains = g_low**2 / (h_low + _L2_PENALTY) + (g_sum - g_low) ** 2 / (
            h_sum - h_low + _L2_PENALTY
        )
        if gains.max() - g_sum**2 / (h_sum + _L2_PENALTY) > _MIN_GAIN:
            feature, threshold = divmod(int(gains.argmax()), _NUM_BINS)
            low = features[:, feature] <= threshold
            children = (
                _grow_tree(features[mask], neg_grad[mask], hess[mask], depth - 1, lr)
                for mask in (low, ~low)
            )
            return Split(feature, threshold, *children)
    return round(float(lr * g_sum / (h_sum + _L2_PENALTY)), 4)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    low = features[:, tree.feature] <= tree.threshold
    return np.where(
        low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF({features[tree.feature]} <= {tree.threshold}, {_tree_to_sql(tree.low, features)}, {_tree_to_sql(tree.high, features)})"
