"""Nearest neighbour search by inner product, using greedy beam search over a neighbour graph.

Queries have vec_id and embedding columns, and invalid rows are filtered out as they are for the
graph. Each (query block, shard) pair is searched in one task, and Spark merges the per-shard
results. Output rows are (query_id, rank, vec_id, score), ranked by descending score with ties
broken by the smaller id. A query's own id is excluded, and fewer than k rows are returned only if
there are too few candidates. Scores are exact inner products of the original vectors.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import flatten_lists, map_groups, positions_in_runs
from quoteladder.llm.nn_descent import NeighbourGraph, select_valid_vectors
from quoteladder.llm.vectors import as_matrix
from quoteladder.operators.joins import skew_join
from quoteladder.operators.ranking import top_per_group
from quoteladder.operators.staging import stage_and_count

BEAM_WIDTH = 200
EXPANSION_BATCH_SIZE = 16
QUERIES_PER_BLOCK = 4_096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "node": pa.int64(), "score": pa.float64()}
)


class Shard:
    """One shard's vectors, indexed by slot, with their forward and reverse edges."""

    def __init__(self, nodes: pa.Table):
        self.vectors = as_matrix(nodes["vector"])
        targets, degrees = flatten_lists(nodes["neighbours"])
        sources = np.repeat(np.arange(len(nodes)), degrees)
        ranks = positions_in_runs(degrees)
        # A node with high in-degree keeps reverse edges only to the sources that rank it highest.
        # Unused entries are padded with self-loops.
        max_degree = degrees.max()
        self._links = np.repeat(np.arange(len(nodes))[:, None], 3 * max_degree, axis=1)
        self._links[sources, ranks] = targets
        order = np.lexsort((ranks, targets))
        columns = max_degree + positions_in_runs(np.bincount(targets))
        in_bounds = columns < 3 * max_degree
        self._links[targets[order[in_bounds]], columns[in_bounds]] = sources[
            order[in_bounds]
        ]

    def greedy(self, query: np.ndarray, width: int) -> np.ndarray:
        """Return the top slots by best-first search, until every node in the beam is expanded."""
        is_visited, is_expanded = np.zeros((2, len(self.vectors)), dtype=bool)
        beam = np.empty(0, dtype=np.int64)
        scores = np.empty(0)
        candidates = np.linspace(0, len(self.vectors) - 1, 2 * width).astype(np.int64)
        while candidates.size:
            new = np.unique(candidates[~is_visited[candidates]])
            is_visited[new] = True
            beam = np.append(beam, new)
            scores = np.append(scores, self.vectors[new] @ query)
            top_indices = np.lexsort((beam, -scores))[:width]
            beam = beam[top_indices]
            scores = scores[top_indices]
            frontier = beam[~is_expanded[beam]][:EXPANSION_BATCH_SIZE]
            is_expanded[frontier] = True
            candidates = self._links[frontier].ravel()
        return beam

    def exhaustive(self, query: np.ndarray, width: int) -> np.ndarray:
        """Return the top slots by scoring every vector."""
        scores = self.vectors @ query
        top_slots = np.flatnonzero(scores >= np.sort(scores)[-width:][0])
        return top_slots[np.argsort(-scores[top_slots], kind="stable")]


SearchStrategy = Callable[[Shard, np.ndarray], np.ndarray]


def approximate_knn(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam_width: int = BEAM_WIDTH
) -> DataFrame:
    """Find approximate k nearest neighbours. A wider beam is slower but improves recall."""
    return _search(
        graph, queries, k, partial(Shard.greedy, width=max(beam_width, k + 1))
    )


def exact_knn(graph: NeighbourGraph, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact k nearest neighbours by brute force, as ground truth for recall."""
    return _search(graph, queries, k, partial(Shard.exhaustive, width=k + 1))


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.selectExpr("query_id", "vec_id", "1 AS hit")
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _search(
    graph: NeighbourGraph, queries: DataFrame, k: int, strategy: SearchStrategy
) -> DataFrame:
    valid_queries, num_queries = stage_and_count(select_valid_vectors(queries))
    blocks = max(math.ceil(num_queries / QUERIES_PER_BLOCK), 1)
    first_shard = f"size(vector) * {graph.shards}L"
    valid_queries = valid_queries.selectExpr(
        "bigint(vec_id) AS query_id",
        "vector",
        f"int(pmod(xxhash64(vec_id), {blocks})) AS block",
        f"explode(sequence({first_shard}, {first_shard} + {graph.shards - 1})) AS shard",
    )
    nodes = graph.nodes.withColumns(
        {
            "node": F.col("node").cast("long"),
            "block": F.expr(f"explode(sequence(0, {blocks - 1}))"),
        }
    )
    # Keep k + 1 candidates throughout, since one of them may be the query itself.
    candidates = map_groups(
        nodes.unionByName(valid_queries, allowMissingColumns=True),
        ["shard", "block"],
        partial(_search_shard, strategy, k + 1),
        "query_id long, node long, score double",
    )
    top_nodes = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "node"], k + 1
    ).drop("place")
    members = top_per_group(graph.members, ["node"], ["vec_id"], k + 1)
    members = members.selectExpr("bigint(node) AS node", "bigint(vec_id) AS vec_id")
    neighbours = skew_join(top_nodes, members, ["node"]).filter("vec_id <> query_id")
    ranked = top_per_group(
        neighbours, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(strategy: SearchStrategy, wanted: int, rows: pa.Table) -> pa.Table:
    queries = rows.filter(rows["query_id"].is_valid())
    nodes = rows.filter(rows["query_id"].is_null()).sort_by("slot")
    if not len(queries) or not len(nodes):
        return _RESULT_SCHEMA.empty_table()
    shard, slots, scores = Shard(nodes), [], []
    for query in as_matrix(queries["vector"]):
        slots.append(strategy(shard, query)[:wanted])
        # Sum sequentially so that a score doesn't depend on which other vectors are in the batch.
        scores.append(np.cumsum(shard.vectors[slots[-1]] * query, axis=1)[:, -1])
    query_ids = np.repeat(queries["query_id"].to_numpy(), [len(hits) for hits in slots])
    return pa.table(
        [query_ids, nodes["node"].take(np.concatenate(slots)), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )
