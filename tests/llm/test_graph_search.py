"""Tests for k-NN graph construction and search against brute-force inner products."""

import math

import numpy as np
import pytest

from quoteladder.llm import graph_search
from quoteladder.llm.graph_search import exact_knn, approximate_knn, recall
from quoteladder.llm.nn_descent import GraphConfig, build_graph
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import EMBEDDINGS_SCHEMA, with_conflicting_columns


def create_embeddings_df(spark, vectors):
    return create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )


def brute_force_knn(vectors, query_id, k):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    ranked_ids = [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, float(scores[vec_id]))
        for rank, vec_id in enumerate(ranked_ids[:k], 1)
    ]


def test_nn_descent_reaches_high_recall_from_random_initialization(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes = build_graph(
        create_embeddings_df(spark, vectors), GraphConfig(settled_share=0.05)
    ).nodes.collect()
    assert sorted((row.slot, row.node) for row in nodes) == [
        (n, n) for n in range(1500)
    ]
    hits = [
        neighbour[2] in row.neighbours
        for row in nodes
        for neighbour in brute_force_knn(vectors, row.node, 10)
    ]
    assert np.mean(hits) > 0.97


def test_sharded_search_has_high_recall_on_unnormalized_vectors(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "QUERIES_PER_BLOCK", 200)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(9000, 24)) * rng.lognormal(0, 0.3, (9000, 1))
    vectors[:1500] = vectors[0] + rng.normal(0, 0.05, (1500, 24))
    vectors[1500:2500] = vectors[1500]
    vectors = rng.permutation(vectors)
    embeddings = create_embeddings_df(spark, vectors)
    graph = build_graph(embeddings, GraphConfig(shard_nodes=4500))
    queries = embeddings.filter("vec_id % 20 = 0")
    assert graph.shards == 2 and graph.members.count() == 9000

    exact_df = exact_knn(graph, queries, 20)
    approximate_df = approximate_knn(graph, queries, 20)
    assert_same_rows(
        exact_df,
        [row for n in range(0, 9000, 20) for row in brute_force_knn(vectors, n, 20)],
    )
    assert recall(approximate_df, exact_df) > 0.95
    assert recall(exact_df.filter("rank <= 5"), exact_df) == 0.25
    rows = approximate_df.collect()
    assert len(rows) == 450 * 20
    assert [row.score for row in rows] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    )


def test_search_breaks_ties_by_smallest_id_and_skips_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, math.nan],
        [9.0, math.inf],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0], 1)
    ]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 5.0], 1),
        *[(3, [1.0, 0.0], 1)] * 2,
        (4, [-2.0, 0.0], 1),
    ]
    rows += [(7, [1.0] * 3, 1), (8, [2.0] * 3, 1), (9, [1.0], 1)]
    embeddings = with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(
        approximate_knn(
            build_graph(embeddings), embeddings.filter("vec_id NOT IN (2, 4, 8)"), 5
        ),
        [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -2.0), (7, 1, 8, 6.0)]
        + [(3, 1, 1, 1.0), (3, 2, 2, 1.0), (3, 3, 4, -2.0)],
    )


def test_empty_graph_or_queries_return_no_rows(spark):
    empty_df = create_df(spark, EMBEDDINGS_SCHEMA, [])
    embeddings = create_embeddings_df(spark, np.eye(3))
    assert approximate_knn(build_graph(empty_df), embeddings, 5).collect() == []
    assert approximate_knn(build_graph(embeddings), empty_df, 5).collect() == []
