"""Exact search for near-duplicate embeddings: all same-label pairs that meet a cosine threshold.

Identical vectors are deduplicated into one point. Each label's points are sorted for locality and
partitioned into blocks of bounded size, each with a cover tree. Spark compares the blocks' bounding
balls, and tasks traverse only the block pairs for which those bounds are inconclusive. In high
dimensions, bounding balls prune few unrelated vectors, so the cost is quadratic in the number of
vectors per label. The work is evenly distributed across the cluster either way.

The input columns are vec_id, embedding and label. Every row counts as a vector, including
duplicates. A vector has no matches if its label is null, or if it is null, zero or has a null or
non-finite component. Vectors of different dimensions never match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import (
    flatten_lists,
    map_batches,
    map_groups,
    lengths_to_offsets,
    positions_in_runs,
    transform_column,
)
from quoteladder.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from quoteladder.llm.forests import UnionFind
from quoteladder.llm.vectors import (
    as_matrix,
    fingerprint,
    normalize_rows,
    valid_vector_or_null,
)
from quoteladder.operators.graphs import connected_components
from quoteladder.operators.joins import skew_join
from quoteladder.operators.running import with_row_number
from quoteladder.operators.staging import stage

COSINE_THRESHOLD = 0.93
BLOCK_POINTS = 2_048

_BLOCK_SCHEMA = """space long, block long, root long, weight long,
    centre array<double>, radius double, tree binary"""


def find_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return vec_id, ``n_links`` (match count), ``component_id`` and ``kept`` for each vector.

    Each connected component is identified by its smallest id, which is the vector kept. Edges are
    counted and merged per node pair or block pair, so a group of duplicates is never expanded into
    individual pairs.
    """
    vectors = _rows(embeddings)
    points, blocks = _build_blocks(vectors, block_points)
    pairs = _candidate_block_pairs(blocks, cosine)
    traversal_matches = map_batches(
        _with_trees(pairs.filter("NOT all_near"), blocks),
        partial(_count_and_merge, cosine),
        "point long, near long, root long",
    )
    matches = stage(
        traversal_matches.union(
            _count_and_merge_all_near(pairs.filter("all_near"), points, blocks)
        )
    )

    components = connected_components(matches.selectExpr("point AS a", "root AS b"))
    point_stats = stage(
        matches.groupBy("point")
        .agg((F.sum("near") - 1).alias("n_links"))
        .join(points.select("point", "fingerprint", "first_id"), "point")
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    component_ids = point_stats.groupBy("component").agg(
        F.min("first_id").alias("name")
    )
    assignments = skew_join(point_stats, component_ids, ["component"])
    return skew_join(vectors, assignments, ["fingerprint"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
    )


def find_similar_pairs(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return each matching pair of distinct vectors once, as ids a and b.

    Identical vectors are represented by their smallest id.
    """
    points, blocks = _build_blocks(_rows(embeddings), block_points)
    tree_pairs = _with_trees(_candidate_block_pairs(blocks, cosine), blocks)
    pairs = map_batches(
        tree_pairs, partial(_list_pairs, cosine), "left long, right long"
    )
    for side in ("left", "right"):
        ids = points.select("point", "first_id").toDF(side, f"{side}_id")
        pairs = skew_join(pairs, ids, [side])
    return pairs.selectExpr(
        "least(left_id, right_id) AS a", "greatest(left_id, right_id) AS b"
    )


def _rows(embeddings: DataFrame) -> DataFrame:
    """Null out unmatchable vectors and add a fingerprint and the blocking key ``space``."""
    vector = F.when(F.col("label").isNotNull(), valid_vector_or_null("embedding"))
    return embeddings.select("vec_id", "label", vector.alias("vector")).select(
        "vec_id",
        "vector",
        F.xxhash64("label", F.size("vector")).alias("space"),
        fingerprint("label", "vector").alias("fingerprint"),
    )


def _build_blocks(vectors: DataFrame, block_points: int) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated points with their block ids, and the blocks with their trees."""
    distinct_vectors = stage(
        vectors.filter("vector IS NOT NULL")
        .groupBy("fingerprint", "space")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn(
            "corner", transform_column(F.col("vector"), _hyperplane_hashes, "long")
        )
        .withColumn("point", F.monotonically_increasing_id())
    )
    numbered = with_row_number(
        distinct_vectors, ["space"], ["corner", "point"], "place"
    )
    points = stage(
        numbered.withColumn("block", F.expr(f"(place - 1) DIV {block_points}"))
    )
    members = points.select("space", "block", "point", "copies", "vector")
    return points, stage(
        map_groups(members, ["space", "block"], _summarize_block, _BLOCK_SCHEMA)
    )


def _candidate_block_pairs(blocks: DataFrame, cosine: float) -> DataFrame:
    """Pair each block with itself and with earlier blocks that may contain matches.

    ``all_near`` flags block pairs whose bounds guarantee that every point pair matches.
    """
    if not -1 < cosine <= 1 - TOLERANCE:
        raise ValueError(
            f"the cosine must lie between -1 and {1 - TOLERANCE}, not {cosine}"
        )
    bounds = blocks.select("space", "block", "root", "weight", "centre", "radius")
    other_bounds = bounds.toDF(
        "space", *(f"other_{name}" for name in bounds.columns[1:])
    )
    candidates = bounds.withColumn("other_block", F.expr("explode(sequence(0, block))"))
    distance = F.expr(
        """sqrt(aggregate(zip_with(centre, other_centre, (x, y) -> (x - y) * (x - y)),
        0D, (total, square) -> total + square))"""
    )
    radius_sum = F.col("radius") + F.col("other_radius")
    max_distance = float(cosine_to_distance(cosine))
    return stage(
        skew_join(candidates, other_bounds, ["space", "other_block"])
        .filter(distance - radius_sum <= max_distance + TOLERANCE)
        .withColumn("all_near", distance + radius_sum <= max_distance - TOLERANCE)
        .drop("centre", "other_centre")
    )


def _with_trees(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    trees = blocks.select("space", "block", "tree")
    return (
        pairs.join(trees, ["space", "block"])
        .join(
            trees.toDF("space", "other_block", "other_tree"), ["space", "other_block"]
        )
        .select("space", "block", "other_block", "tree", "other_tree")
        .hint("rebalance", "space", "block", "other_block")
    )


def _count_and_merge_all_near(
    pairs: DataFrame, points: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Compute the ``_count_and_merge`` result for ``all_near`` block pairs, without traversal."""
    reversed_pairs = pairs.filter("block <> other_block").select(
        "space", "other_block", "weight"
    )
    counts = pairs.select("space", "block", "other_weight").union(reversed_pairs)
    counts = counts.groupBy("space", "block").agg(F.sum("other_weight").alias("near"))
    counts = counts.join(blocks.select("space", "block", "root"), ["space", "block"])
    point_matches = points.join(counts, ["space", "block"]).select(
        "point", "near", "root"
    )
    return point_matches.union(pairs.selectExpr("root", "0L", "other_root"))


def _hyperplane_hashes(vectors: pa.Array) -> pa.Array:
    """Hash vectors with 64 fixed random hyperplanes. Similar vectors tend to share leading bits."""
    hashes = np.zeros(len(vectors), dtype=np.int64)
    lengths = flatten_lists(vectors)[1]
    for length in np.unique(lengths):
        planes = np.random.default_rng(0).normal(size=(length, 64))
        sign_bits = (
            normalize_rows(as_matrix(vectors.filter(lengths == length))) @ planes > 0
        )
        hashes[lengths == length] = np.packbits(sign_bits).view(">i8")
    return pa.array(hashes)


def _summarize_block(members: pa.Table) -> pa.Table:
    members = members.sort_by("point")
    points = normalize_rows(as_matrix(members["vector"]))
    tree = CoverTree.build(
        points, members["point"].to_numpy(), members["copies"].to_numpy()
    )
    centre = points.mean(axis=0)
    return pa.table(
        {
            "space": members["space"][:1],
            "block": members["block"][:1],
            "root": tree.ids[:1],
            "weight": [tree.copies.sum()],
            "centre": [centre],
            "radius": [np.linalg.norm(points - centre, axis=1).max()],
            "tree": [tree.to_bytes()],
        }
    )


def _iter_tree_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[CoverTree, CoverTree]]:
    """Yield (earlier, later) trees. A block paired with itself yields the same object twice."""
    for batch in batches:
        for later, earlier in zip(batch["tree"], batch["other_tree"]):
            tree = CoverTree.from_bytes(earlier.as_py())
            yield tree, (
                tree if later == earlier else CoverTree.from_bytes(later.as_py())
            )


def _count_and_merge(
    cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched point's match count in the other tree (``near``) and its ``root``."""
    for left, right in _iter_tree_pairs(batches):
        ids = left.ids if left is right else np.concatenate([left.ids, right.ids])
        offset = len(ids) - len(right.ids)
        left_cumsum = lengths_to_offsets(left.copies)
        right_cumsum = lengths_to_offsets(right.copies)
        # A node's points are contiguous, so difference arrays need only each range's endpoints.
        counts, chain_deltas = np.zeros((2, len(ids) + 1), dtype=np.int64)
        union_find = UnionFind(len(ids))
        for a, b in find_similar_node_pairs(left, right, cosine):
            a_ranges = left.ranges(a)
            b_ranges = right.ranges(b)
            sides = [
                (a_ranges, right_cumsum[b_ranges]),
                (b_ranges + offset, left_cumsum[a_ranges]),
            ]
            for (starts, ends), (start_sums, end_sums) in (
                sides[:1] if left is right else sides
            ):
                _add_to_ranges(counts, starts, ends, end_sums - start_sums)
                _add_to_ranges(chain_deltas, starts + 1, ends, 1)
            union_find.link(a_ranges[0], b_ranges[0] + offset)
        linked_to_prev = np.flatnonzero(chain_deltas.cumsum())
        union_find.link(linked_to_prev - 1, linked_to_prev)
        matched = np.flatnonzero(counts := counts.cumsum())
        yield pa.record_batch(
            {
                "point": ids[matched],
                "near": counts[matched],
                "root": ids[union_find.roots[matched]],
            }
        )


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, ends, amounts)


def _list_pairs(
    cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right in _iter_tree_pairs(batches):
        for a, b in find_similar_node_pairs(left, right, cosine):
            widths = right.ends[b] - right.starts[b]
            sizes = (left.ends[a] - left.starts[a]) * widths
            rows, columns = np.divmod(
                positions_in_runs(sizes), np.repeat(widths, sizes)
            )
            left_ids = left.ids[np.repeat(left.starts[a], sizes) + rows]
            right_ids = right.ids[np.repeat(right.starts[b], sizes) + columns]
            dedup_mask = left_ids < right_ids if left is right else slice(None)
            yield pa.record_batch(
                {"left": left_ids[dedup_mask], "right": right_ids[dedup_mask]}
            )
