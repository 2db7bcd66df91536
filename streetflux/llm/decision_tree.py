"""A binary classification tree (CART with Gini impurity), trained on a small table and applied inside tasks."""

from dataclasses import dataclass

import numpy as np


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize impurity (the first on ties), or None if no split is valid."""
    order = np.argsort(features, axis=0, kind="stable")
    sorted_values = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, len(labels))[:, None]
    true_left = np.cumsum(labels[order], axis=0)[:-1]
    n_right = len(labels) - n_left
    true_right = labels.sum() - true_left
    impurity = true_left * (1 - true_left / n_left) + true_right * (
        1 - true_right / n_right
    )
    is_valid = (sorted_values[:-1] < sorted_values[1:]) & (
        np.minimum(n_left, n_right) >= min_leaf
    )
    if not is_valid.any():
        return None
    feature, row = divmod(
        int(np.where(is_valid, impurity, np.inf).T.argmin()), len(labels) - 1
    )
    return feature, float(sorted_values[row : row + 2, feature].mean())


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts ``majority``, or a split that routes values up to ``threshold`` to the ``low`` subtree.

    ``cost`` is the number of misclassified training rows plus a penalty for each split.
    """

    majority: bool
    cost: int
    feature: int | None = None
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> "Tree":
        """Fit a tree to features and boolean labels, pruning splits that correct at most ``min_leaf`` rows each.

        A tree fitted on empty input predicts True.
        """
        n_true = int(labels.sum())
        n_false = int((~labels).sum())
        leaf = cls(n_true >= n_false, min(n_true, n_false))
        if not (
            max_depth
            and leaf.cost
            and (split := _find_best_split(features, labels, min_leaf))
        ):
            return leaf
        is_low = features[:, split[0]] <= split[1]
        low, high = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_leaf)
            for mask in (is_low, ~is_low)
        )
        cost = low.cost + high.cost + min_leaf
        return cls(leaf.majority, cost, *split, low, high) if cost < leaf.cost else leaf

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted label for each row."""
        predictions = np.full(len(features), self.majority)
        if self.feature is not None and len(features):
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low], predictions[~is_low] = self.low.predict(
                features[is_low]
            ), self.high.predict(features[~is_low])
        return predictions
