"""A binary decision tree (CART with Gini impurity) for small datasets, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A binary classifier whose node ``n`` has children ``lower[n]`` and ``lower[n] + 1``.

    Samples above the node's threshold go to the second child. Leaves point to themselves.
    ``shares`` holds each node's fraction of samples with label 1.
    """

    features: np.ndarray
    thresholds: np.ndarray
    lower: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, min_leaf_size: int
    ) -> "DecisionTree":
        """Split until every leaf is pure or can't be improved. With no rows, always predict 1."""
        indices_by_node = [np.arange(len(rows))]
        nodes = []
        while len(nodes) < len(indices_by_node):
            idx = indices_by_node[len(nodes)]
            pos_rate = labels[idx].mean() if len(idx) else 1.0
            if 0 < pos_rate < 1 and (
                split := _best_split(rows[idx], labels[idx], min_leaf_size)
            ):
                nodes.append((*split, len(indices_by_node), pos_rate))
                is_above = rows[idx, split[0]] > split[1]
                indices_by_node += [idx[~is_above], idx[is_above]]
            else:
                nodes.append((0, np.inf, len(nodes), pos_rate))
        return cls(*map(np.array, zip(*nodes)))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return True for each row whose leaf has a positive rate of at least 0.5."""
        nodes = np.zeros(len(rows), dtype=np.int64)
        prev_nodes = None
        while not np.array_equal(nodes, prev_nodes):
            values = rows[np.arange(len(rows)), self.features[nodes]]
            nodes, prev_nodes = (
                self.lower[nodes] + (values > self.thresholds[nodes]),
                nodes,
            )
        return self.shares[nodes] >= 0.5


def _best_split(
    rows: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    num_left = np.arange(1, len(rows))[:, None]
    pos_left = labels[order].cumsum(axis=0)[:-1]
    num_right = len(rows) - num_left
    pos_right = labels.sum() - pos_left
    impurity = pos_left * (1 - pos_left / num_left) + pos_right * (
        1 - pos_right / num_right
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(num_left, num_right) < min_leaf_size)
    ] = np.inf
    split_idx, feature = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[split_idx, feature] >= labels.sum() * (1 - labels.mean()) - 1e-9:
        return None
    return int(feature), float(values[split_idx : split_idx + 2, feature].mean())
