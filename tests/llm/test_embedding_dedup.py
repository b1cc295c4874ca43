"""Tests for cover trees and embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from quoteladder.llm.cover_tree import (
    LEAF_SIZE,
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from quoteladder.llm.embedding_dedup import find_duplicate_vectors, find_similar_pairs
from quoteladder.llm.vectors import normalize_rows
from tests import plain
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import EMBEDDINGS_SCHEMA, with_conflicting_columns


def generate_clustered_vectors(seed, dimensions, count):
    """Generate unit vectors in three clusters: tight, about as wide as the threshold, and diffuse."""
    rng = np.random.default_rng(seed)
    centres = normalize_rows(np.random.default_rng(0).normal(size=(3, dimensions)))
    centres = centres.repeat(count // 3, axis=0)
    noise_scales = np.repeat([0.002, 0.3, 30], count // 3)[:, None] / math.sqrt(
        dimensions
    )
    return normalize_rows(
        rng.permutation(centres + noise_scales * rng.normal(size=centres.shape))
    )


def build_cover_tree(points):
    return CoverTree.build(
        points, np.arange(len(points)), np.ones(len(points), dtype=int)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.from_bytes(
        build_cover_tree(generate_clustered_vectors(1, 3, 600)).to_bytes()
    )
    assert sorted(tree.ids) == list(range(600))
    for node in np.flatnonzero(tree.ends - tree.starts > LEAF_SIZE):
        node_points = tree.points[tree.starts[node] : tree.ends[node]]
        children = tree.children(node)
        child_radius = 2.0 ** math.ceil(math.log2(tree.radii[node])) / 2
        centres = tree.points[tree.starts[children]]
        assert tree.radii[node] == pytest.approx(
            cosine_to_distance(node_points @ node_points[0]).max()
        )
        assert [*tree.starts[children], tree.ends[node]] == [
            tree.starts[node],
            *tree.ends[children],
        ]
        assert tree.radii[children].max() <= child_radius
        assert (
            cosine_to_distance(centres @ centres.T)[
                np.triu_indices(len(centres), 1)
            ].min()
            > child_radius
        )


@pytest.mark.parametrize("dimensions", [2, 4, 64])
@pytest.mark.parametrize("cosine", [-0.2, 0.93, 0.999995])
def test_traversal_yields_each_similar_pair_exactly_once(dimensions, cosine):
    left = build_cover_tree(generate_clustered_vectors(1, dimensions, 450))
    right = build_cover_tree(generate_clustered_vectors(2, dimensions, 300))
    pair_counts = np.zeros((450, 300), dtype=int)
    num_node_pairs = 0
    for a, b in (
        pair
        for nodes in find_similar_node_pairs(left, right, cosine)
        for pair in zip(*nodes)
    ):
        pair_counts[left.starts[a] : left.ends[a], right.starts[b] : right.ends[b]] += 1
        num_node_pairs += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= cosine)
    assert cosine > 0.99 or num_node_pairs < pair_counts.sum() - 10_000


@pytest.mark.parametrize("block_points", [2048, 12])
def test_edges_and_connected_components_match_brute_force(any_spark, block_points):
    distinct_vectors = generate_clustered_vectors(3, 5, 300)
    vectors = np.concatenate(
        [distinct_vectors, distinct_vectors[:20], distinct_vectors[:5]]
    )
    labels = (vectors[:, 0] * 1e6).astype(int) % 5 == 0
    scaled = vectors * (2 + vectors[:, :1])
    rows = [
        (n, vector, int(label))
        for n, (vector, label) in enumerate(zip(scaled.tolist(), labels))
    ]
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    edges = np.argwhere(np.triu(adjacency, 1)).tolist()
    components = {}
    for n in range(len(rows)):
        components |= (
            {}
            if n in components
            else dict.fromkeys(plain.shortest_path_lengths(edges, n), n)
        )

    embeddings = create_df(any_spark, EMBEDDINGS_SCHEMA, rows)
    assert_same_rows(
        find_duplicate_vectors(embeddings, block_points=block_points),
        [
            (n, int(adjacency[n].sum()) - 1, component_id, n == component_id)
            for n, component_id in components.items()
        ],
    )
    expected_pairs = [edge for edge in edges if edge[1] < len(distinct_vectors)]
    assert_same_rows(
        find_similar_pairs(embeddings, block_points=block_points), expected_pairs
    )


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_still_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singleton_rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (200, [1.0, 1.0], None),
        (201, [1.0, 1.0], None),
        (202, [1.0, 1.0], 2),
        (203, [1.0] * 3, 1),
    ]
    duplicate_rows = [
        (1, [1e-300] * 2, 1),
        (2, [1e300] * 2, 1),
        *[(3, [1.0, 1.1], 1)] * 2,
        (None, [2.0, 2.0], 1),
    ]
    assert_same_rows(
        find_duplicate_vectors(
            with_conflicting_columns(
                create_df(spark, EMBEDDINGS_SCHEMA, singleton_rows + duplicate_rows)
            )
        ),
        [(row[0], 0, row[0], True) for row in singleton_rows]
        + [(row[0], 4, 1, row[0] == 1) for row in duplicate_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_vectors(create_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )
