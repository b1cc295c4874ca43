"""Cover trees over unit vectors (Beygelzimer et al., 2006), with dual-tree traversal.

A node consists of a centre point and the points it covers. Its children cover those points within
half its level's radius and are separated by more than that distance. The first child shares its
parent's centre, so the levels are nested. Levels without a split are skipped. Distances are
Euclidean, which ranks pairs of unit vectors the same way as cosine similarity but also satisfies
the triangle inequality.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from quoteladder.llm.batches import run_starts

# Nodes up to this size have their points as direct children, since more levels would save no work.
LEAF_SIZE = 16
NODE_BATCH_SIZE = 128

# Exceeds the rounding error of a distance. Pairs this close to a bound are checked individually.
TOLERANCE = 1e-6

Nodes = np.ndarray


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as flat arrays, with node 0 as the root.

    Node ``n`` covers the points in ``starts[n]:ends[n]`` and is centred on the first. Its children
    are the nodes in ``first_child[n]:first_child[n + 1]``. Each point has an id and a copy count.
    """

    points: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, copies: np.ndarray
    ) -> "CoverTree":
        """Build the tree breadth-first, splitting nodes until each leaf covers one point."""
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        first_child = []
        while len(radii) < len(spans):
            start, end = spans[len(radii)]
            first_child.append(len(spans))
            if end - start == 1:
                radii.append(0.0)
                continue
            radius, centres = _assign_covering_points(points[order[start:end]])
            radii.append(radius)
            child_order = np.argsort(centres, kind="stable")
            order[start:end] = order[start:end][child_order]
            child_starts = (start + run_starts(centres[child_order])).tolist()
            spans += zip(child_starts, [*child_starts[1:], end])
        node_arrays = (
            *np.array(spans).T,
            np.array(radii),
            np.array([*first_child, len(spans)]),
        )
        return cls(points[order], ids[order], copies[order], *node_arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def children(self, node: int) -> Nodes:
        """Return the node's direct children."""
        return np.arange(self.first_child[node], self.first_child[node + 1])

    def ranges(self, nodes: Nodes) -> np.ndarray:
        """Return the nodes' start and end offsets as a two-row array."""
        return np.stack([self.starts[nodes], self.ends[nodes]])

    def is_leaf(self, nodes: Nodes) -> np.ndarray:
        """Return whether each node covers exactly one point."""
        return self.ends[nodes] - self.starts[nodes] == 1


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, cosine: float
) -> Iterator[tuple[Nodes, Nodes]]:
    """Yield batches of node pairs whose point pairs all meet the cosine threshold.

    Each matching point pair belongs to exactly one node pair. A node pair is pruned or emitted
    whole when the bounds from its covering radii are conclusive; otherwise the node with the
    larger radius is expanded.
    """
    max_distance = cosine_to_distance(cosine)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > NODE_BATCH_SIZE:
            stack += ((half, right_nodes) for half in np.array_split(left_nodes, 2))
            continue
        cosines = (
            left.points[left.starts[left_nodes]]
            @ right.points[right.starts[right_nodes]].T
        )
        lower_bounds = (
            cosine_to_distance(cosines)
            - left.radii[left_nodes, None]
            - right.radii[right_nodes]
        )
        rows, columns = np.nonzero(lower_bounds <= max_distance + TOLERANCE)
        a = left_nodes[rows]
        b = right_nodes[columns]
        cosines = cosines[rows, columns]

        both_leaves = left.is_leaf(a) & right.is_leaf(b)
        upper_bounds = cosine_to_distance(cosines) + left.radii[a] + right.radii[b]
        matched = np.where(
            both_leaves, cosines >= cosine, upper_bounds <= max_distance - TOLERANCE
        )
        if matched.any():
            yield a[matched], b[matched]

        undecided = ~matched & ~both_leaves
        expand_left = right.is_leaf(b) | ~left.is_leaf(a) & (
            left.radii[a] >= right.radii[b]
        )
        for node, candidates in _group_by_first(a, b, undecided & expand_left):
            stack.append((left.children(node), candidates))
        for node, candidates in _group_by_first(b, a, undecided & ~expand_left):
            stack.append((candidates, right.children(node)))


def _assign_covering_points(points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the covering radius around the first point and each point's child centre index."""
    radius = float(cosine_to_distance(points @ points[0]).max())
    if len(points) <= LEAF_SIZE or radius < TOLERANCE:
        return radius, np.arange(len(points))
    child_radius = 2.0 ** (math.ceil(math.log2(radius)) - 1)
    centres = np.full(len(points), -1)
    for point in range(len(points)):
        if centres[point] < 0:
            is_covered = (
                cosine_to_distance(points[point:] @ points[point]) <= child_radius
            )
            centres[point:][is_covered & (centres[point:] < 0)] = centres[point] = point
    return radius, centres


def _group_by_first(
    keys: Nodes, values: Nodes, mask: np.ndarray
) -> Iterator[tuple[int, Nodes]]:
    order = np.flatnonzero(mask)[np.argsort(keys[mask], kind="stable")]
    starts = run_starts(keys[order])
    return zip(keys[order[starts]], np.split(values[order], starts[1:]))
