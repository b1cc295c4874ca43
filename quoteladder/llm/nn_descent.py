"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour too. Starting from
random links, each iteration joins every node with the vectors of its forward and reverse
neighbours, compares those pairwise to generate candidates (the local join), and keeps each node's
best links. It stops once few links change.

Vectors are hash-partitioned into shards of bounded size, and links never cross shards. All shards
are built by the same joins, and each can later be searched in a single task, so recall does not
degrade as the table grows. The joins use vectors quantized to one byte per component.

A node's ``place`` packs its shard into the high bits and its slot in that shard into the low bits.
A link packs a similarity and the neighbour's slot in the same way, so links sort by similarity and
Spark can merge them as plain integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import flatten_lists, list_array, map_batches, run_starts
from quoteladder.llm.vectors import as_matrix, fingerprint, valid_vector_or_null
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import (
    drop_staged,
    stage,
    stage_and_count,
    stage_measured,
)

SLOT_BITS = 24
SLOT_MASK = (1 << SLOT_BITS) - 1
PROPOSALS_PER_LOCAL_JOIN = 4

_NO_LINK = np.iinfo(np.int64).min
_UNSCORED_LINK = _NO_LINK + (1 << SLOT_BITS)


@dataclass(frozen=True)
class GraphConfig:
    """Links per node, target shard size and convergence threshold (fraction of new links)."""

    degree: int = 20
    shard_nodes: int = 16_384
    settled_share: float = 0.25


@dataclass(frozen=True)
class NeighbourGraph:
    """Tables of ``nodes`` (shard, slot, node, vector, neighbours) and ``members`` (node, vec_id).

    Identical vectors are deduplicated into one node, identified by their smallest id. Shard ids for
    dimension d start at ``d * shards``, so vectors of different dimensions are never compared.
    """

    nodes: DataFrame
    members: DataFrame
    shards: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per vec_id, keeping the lexicographically smallest for duplicate ids.

    Drops null ids, and vectors that are null, zero or have a null or non-finite component.
    """
    valid_df = embeddings.select(
        "vec_id", valid_vector_or_null("embedding").alias("vector")
    ).dropna()
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_graph(
    embeddings: DataFrame, config: GraphConfig = GraphConfig()
) -> NeighbourGraph:
    """Build the neighbour graph over the valid rows of ``embeddings`` (vec_id, embedding)."""
    vectors = stage(
        select_valid_vectors(embeddings).withColumn(
            "fingerprint", fingerprint("vector")
        )
    )
    node_aggs = F.min("vec_id").alias("node"), F.first("vector").alias("vector")
    distinct, num_nodes = stage_and_count(
        vectors.groupBy("fingerprint").agg(*node_aggs)
    )
    num_shards = max(math.ceil(num_nodes / config.shard_nodes), 1)
    shard = F.expr(
        f"size(vector) * {num_shards}L + pmod(fingerprint.low, {num_shards})"
    )
    sharded = stage(
        distinct.withColumn("shard", shard)
        .withColumn(
            "slot", F.expr("row_number() OVER (PARTITION BY shard ORDER BY node) - 1")
        )
        .withColumn("slots", F.expr("count(*) OVER (PARTITION BY shard)"))
        .withColumn("place", F.expr(f"shiftleft(shard, {SLOT_BITS}) + slot"))
    )

    state = stage(_init_random_graph(sharded.repartition("place"), config.degree))
    for iteration in count():
        prev_state = state
        next_state = _run_descent_iteration(state, config.degree, iteration)
        state, metrics = stage_measured(next_state, new=F.sum(F.size("fresh")))
        drop_staged(prev_state)
        if (metrics["new"] or 0) <= config.settled_share * config.degree * num_nodes:
            break

    neighbours = state.selectExpr(
        "place", f"transform(links, link -> int(link & {SLOT_MASK})) AS neighbours"
    )
    nodes = sharded.join(neighbours, "place").select(
        "shard", "slot", "node", "vector", "neighbours"
    )
    members = skew_join(
        vectors, distinct.select("fingerprint", "node"), ["fingerprint"]
    )
    return NeighbourGraph(stage(nodes), members.select("node", "vec_id"), num_shards)


def _init_random_graph(nodes: DataFrame, degree: int) -> DataFrame:
    """Quantize each node's vector and add random links that rank below any scored link."""
    link = f"{_UNSCORED_LINK}L + pmod(xxhash64(node, draw), slots)"
    random_links = f"transform(sequence(1, {degree}), draw -> {link})"
    return nodes.selectExpr(
        "*",
        "greatest(array_max(vector), -array_min(vector)) AS scale",
        f"array_distinct({random_links}) AS links",
    ).selectExpr(
        "place",
        "transform(vector, component -> tinyint(rint(component / scale * 127))) AS code",
        "scale",
        "links",
        "links AS fresh",
    )


def _run_descent_iteration(state: DataFrame, degree: int, iteration: int) -> DataFrame:
    """Run a local join over each node's forward and reverse neighbours and keep the best links.

    ``fresh`` lists the links added by this iteration. A pair of neighbours that are both connected
    by older links is treated as already compared and skipped.
    """
    edges = state.selectExpr("place", "fresh", "explode(links) AS link").selectExpr(
        "place",
        f"place & ~{SLOT_MASK}L | link & {SLOT_MASK} AS neighbour",
        "array_contains(fresh, link) AS is_new",
    )
    bidirectional_edges = edges.selectExpr(
        "stack(2, place, neighbour, false, neighbour, place, true) AS (host, place, is_reverse)",
        "is_new",
    )
    node_vectors = state.selectExpr(
        "place",
        "code",
        "scale",
        f"coalesce(get(links, {degree - 1}), {_UNSCORED_LINK}L) AS worst",
    )
    neighbourhoods = (
        skew_join(bidirectional_edges, node_vectors, ["place"])
        .repartition("host")
        .sortWithinPartitions(
            "host", "is_reverse", F.xxhash64("host", "place", F.lit(iteration))
        )
    )
    proposals = map_batches(
        neighbourhoods,
        partial(_propose_neighbours, 2 * degree),
        "place long, proposed array<long>",
    )

    state_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("code", "scale", "links")
    )
    top_links = f"slice(sort_array(array_union(links, proposed), false), 1, {degree})"
    return (
        state.drop("fresh")
        .unionByName(proposals, allowMissingColumns=True)
        .groupBy("place")
        .agg(*state_aggs, F.flatten(F.collect_list("proposed")).alias("proposed"))
        .selectExpr("place", "code", "scale", f"{top_links} AS best", "links")
        .selectExpr(
            "place",
            "code",
            "scale",
            "best AS links",
            "array_except(best, links) AS fresh",
        )
    )


def _propose_neighbours(
    seats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the first ``seats`` neighbours per ``host`` pairwise; yield their best new links."""
    for neighbours in _rebatch_by_host(batches):
        starts = run_starts(neighbours["host"].to_numpy())
        ends = np.append(starts[1:], len(neighbours))[:, None]
        in_bounds = starts[:, None] + np.arange(seats) < ends
        indices = np.minimum(starts[:, None] + np.arange(seats), ends - 1)
        place, scale, worst, is_new = (
            neighbours[name].to_numpy()[indices]
            for name in ("place", "scale", "worst", "is_new")
        )
        # Integer sums are exact, so a pair gets the same link value in every local join.
        codes = as_matrix(neighbours["code"])[indices].astype(np.float64)
        links = (
            _to_sortable_ints(codes @ codes.transpose(0, 2, 1) * scale[:, None, :])
            & ~SLOT_MASK
        )
        links |= place[:, None, :] & SLOT_MASK

        is_candidate = (is_new[:, :, None] | is_new[:, None, :]) & in_bounds[:, None, :]
        is_candidate &= (place[:, :, None] != place[:, None, :]) & (
            links > worst[:, :, None]
        )
        has_candidates = in_bounds & is_candidate.any(axis=2)
        top_links = np.sort(
            np.where(is_candidate[has_candidates], links[has_candidates], _NO_LINK)
        )[:, -PROPOSALS_PER_LOCAL_JOIN:]
        proposed = list_array(
            top_links[top_links > _NO_LINK], (top_links > _NO_LINK).sum(axis=1)
        )
        yield pa.record_batch({"place": place[has_candidates], "proposed": proposed})


def _rebatch_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``host`` into tables with complete groups and one vector dimension."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = run_starts(table["host"].to_numpy())[-1]
        dimensions = flatten_lists(table["code"])[1][:last_group_start]
        for start, end in pairwise([*run_starts(dimensions), last_group_start]):
            yield table.slice(start, end - start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Encode doubles as int64 values with the same sort order."""
    bits = values.view(np.int64)
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)
