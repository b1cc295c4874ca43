"""Connected components and nearest sources in undirected graphs, given as edge lists (a, b).

Every step is an aggregation or a join, so nodes may have any degree. Each iteration is staged,
which truncates the lineage and limits recomputation after an executor is lost.
"""

from collections import defaultdict
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.operators.crowding import SkewedGroups, Lanes
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import drop_staged, stage, stage_measured

# A search still running after this many hops is assumed to be traversing long chains.
LONG_CHAIN_THRESHOLD = 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with the smallest node in its component as ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never increase the edge count and roughly halve chain
    lengths on each iteration, until each component is a star around its smallest node.
    """
    edges = stage(_symmetrize_edges(input_edges.where("a <> b")).distinct())
    while True:
        neighbours = edges.groupBy("a").agg(
            F.min("b").alias("least"), F.count("*").alias("degree")
        )
        # In a star, every node is either smaller than all its neighbours or has degree one.
        node_stats, metrics = stage_measured(
            neighbours, odd=F.expr("count_if(least < a AND degree > 1)")
        )
        if not metrics["odd"]:
            drop_staged(edges)
            return node_stats.selectExpr("a AS node", "least(a, least) AS component")
        next_edges = stage(
            _symmetrize_edges(_small_star(_large_star(edges, node_stats))).distinct()
        )
        drop_staged(edges, node_stats)
        edges = next_edges


def find_nearest_sources(input_edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties are broken by the smallest source. Runs a multi-source breadth-first search with no depth
    limit, keeping only the edges to unvisited nodes after each hop. The graph remaining after
    ``LONG_CHAIN_THRESHOLD`` hops is split into connected components, and those that fit in one
    task are searched in memory.
    """
    frontier = stage(
        sources.selectExpr("node", "0 AS hops", "node AS source").distinct()
    )
    edges, can_expand = _edges_ahead(
        _symmetrize_edges(input_edges).toDF("origin", "node"), frontier
    )
    layers = [frontier]
    for hops in count(1):
        if not can_expand:
            drop_staged(edges)
            break
        edges_by_node = edges.where("source IS NOT NULL").groupBy("node")
        frontier = stage(
            edges_by_node.agg(
                F.lit(hops).alias("hops"), F.min("source").alias("source")
            )
        )
        layers.append(frontier)
        previous_edges, (edges, can_expand) = edges, _edges_ahead(
            edges.where("source IS NULL"), frontier
        )
        drop_staged(previous_edges)
        if can_expand and hops == LONG_CHAIN_THRESHOLD:
            components = _reachable_components(edges)
            layers.append(_bfs_per_component(components.ordinary, hops))
            if components.crowded is None:
                break
            edges = stage(components.crowded)
    return reduce(DataFrame.union, layers)


def _edges_ahead(edges: DataFrame, frontier: DataFrame) -> tuple[DataFrame, bool]:
    """Return the edges that don't end in the frontier, and whether any of them starts in it.

    Edges that start in the frontier are labelled with their origin node's ``source``.
    """
    origins = frontier.selectExpr("node AS origin", "source")
    remaining = skew_join(edges.select("origin", "node"), frontier, ["node"], "anti")
    labelled = skew_join(remaining, origins, ["origin"], "left")
    staged, metrics = stage_measured(labelled, leaving=F.count("source"))
    return staged, metrics["leaving"] > 0


def _reachable_components(edges: DataFrame) -> Lanes:
    """Return the edges of components with a non-null ``source``, split by component skew."""
    edge_pairs = edges.select("origin", "node").toDF("a", "b")
    labelled = stage(skew_join(edges, connected_components(edge_pairs), ["node"]))
    reachable_ids = labelled.where("source IS NOT NULL").select("component").distinct()
    reachable = skew_join(labelled, reachable_ids, ["component"], "semi")
    return SkewedGroups(labelled, ["component"]).split(reachable)


def _bfs_per_component(edges: DataFrame, initial_hops: int) -> DataFrame:
    def run_bfs(component: pd.DataFrame) -> pd.DataFrame:
        adjacency, frontier, visited = defaultdict(list), {}, {}
        for origin, node, source, is_start in component.iloc[:, 1:].itertuples(
            index=False
        ):
            adjacency[origin].append(node)
            if is_start:
                frontier[origin] = (initial_hops, source)
        while frontier:
            candidates = (
                (b, (hops + 1, src))
                for a, (hops, src) in frontier.items()
                for b in adjacency[a]
            )
            frontier = dict(
                sorted(
                    (entry for entry in candidates if entry[0] not in visited),
                    reverse=True,
                )
            )
            visited |= frontier
        return pd.DataFrame(
            [(node, *nearest) for node, nearest in visited.items()],
            columns=schema.names,
        )

    schema = edges.selectExpr("node", "0 AS hops", "source").schema
    # Fill nulls first, or pandas would convert an integer column to float.
    source_exprs = (
        "coalesce(source, origin) AS source",
        "source IS NOT NULL AS is_start",
    )
    components = edges.selectExpr("component", "origin", "node", *source_exprs).groupBy(
        "component"
    )
    return components.applyInPandas(run_bfs, schema)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = skew_join(edges.where("b > a"), node_stats, ["a"])
    return ascending_edges.selectExpr("b AS a", "least(a, least) AS b")


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = descending_edges.groupBy("a").agg(F.min("b").alias("least"))
    return skew_join(descending_edges, min_neighbours, ["a"]).selectExpr(
        "if(b = least, a, b) AS a", "least AS b"
    )
