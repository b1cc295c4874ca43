"""Union-find for merging edges within a task, so it emits one edge per node instead of per pair."""

import numpy as np


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)``."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair's sets. Afterwards ``roots`` maps each element to its set's minimum."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
