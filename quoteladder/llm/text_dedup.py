"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact verification.

Two texts share an edge if the weighted Jaccard similarity of their word shingle bags meets the
threshold, and clusters are the connected components. Texts with the same band hash fall in the same
bucket and become candidates. Buckets are never truncated or expanded into all pairs:

1. Exact duplicates are collapsed into one node before the bands are shuffled.
2. Each node is compared with the centre (the most central node) of each of its buckets. This
   resolves a group of near-duplicates of any size with about one comparison per member.
3. Members that do not match their centre (flagged ``stray``) are compared with all its other
   members, in bounded-size tiles that each return a spanning forest. If that would need many tiles,
   a shingle overlap filter first prunes members that cannot match any other.

Null texts are treated as empty, and all texts without words form one cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.bag_minhash import (
    Bags,
    band_hashes,
    compute_signatures,
    pairwise_jaccard,
)
from quoteladder.llm.batches import (
    flatten_lists,
    list_array,
    map_batches,
    map_groups,
    lengths_to_offsets,
    sanitize_text,
    transform_column,
)
from quoteladder.llm.forests import UnionFind
from quoteladder.llm.joins import stage_lookup_table, pack_rows, text_digest
from quoteladder.operators.graphs import connected_components
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage, stage_measured

_MEMBER_SCHEMA = "centre long, node long, size long, stray boolean"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    With the default bands, a pair shares no bucket with probability 6e-5 at similarity 0.8 and
    3e-11 at 0.9. Each side of a tile holds about ``block_shingles`` shingles, or ``block_texts``
    texts if the texts are short.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_shingles: int = 500_000
    block_texts: int = 1_000


def find_duplicate_clusters(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each document's doc_id, text ``digest``, cluster (``class_id``) and ``kept`` flag.

    The cluster id is its smallest doc_id (null if all are null), and that document is kept. Rows
    with the same id and text are also marked as kept; ``drop_duplicates`` retains only one.
    """
    buckets = transform_column(
        sanitize_text("text"), partial(_buckets, rule), "array<long>"
    )
    digest = text_digest("text").alias("digest")
    hashed_docs = stage(docs.select("doc_id", digest, buckets.alias("buckets")))
    nodes = stage(
        hashed_docs.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_links(docs, nodes, rule))

    linked_nodes = stage(
        nodes.select("node", "digest", "first_id").join(components, "node")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.expr("min(struct(first_id IS NULL, first_id, digest)) AS first")
    )
    clusters = skew_join(linked_nodes, representatives, ["component"]).select(
        "digest", "first"
    )
    cluster_by_digest = nodes.join(clusters, "digest", "left").selectExpr(
        "digest",
        "coalesce(first.first_id, first_id) AS class_id",
        "first IS NULL OR first.digest = digest AS is_first",
    )
    return skew_join(hashed_docs, cluster_by_digest, ["digest"]).selectExpr(
        "doc_id", "digest", "class_id", "is_first AND doc_id <=> class_id AS kept"
    )


def drop_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate documents, returning the row with the smallest id in each cluster unchanged."""
    representatives = find_duplicate_clusters(docs, rule).filter("kept")
    keys = representatives.select(F.struct("doc_id", "digest").alias("key")).distinct()
    keyed_rows = pack_rows(
        docs, F.struct("doc_id", text_digest("text").alias("digest"))
    )
    return keyed_rows.dropDuplicates(["key"]).join(keys, "key").select("row.*")


def _buckets(rule: NearDuplicateConfig, texts: pa.Array) -> pa.Array:
    """Return the LSH band hashes of each text's signature."""
    signatures = compute_signatures(
        Bags.of(texts, rule.shingle_words), rule.bands * rule.band_rows
    )
    return list_array(
        band_hashes(signatures, rule.bands).ravel(), np.full(len(texts), rule.bands)
    )


def _links(docs: DataFrame, nodes: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return verified edges (a, b) with the same components as all-pairs comparison per bucket."""
    candidates = _find_candidate_nodes(nodes)
    members = candidates.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.expr("max(struct(centrality, node)).node AS centre")
    )
    assignments = skew_join(members, centres, ["bucket"]).filter("node <> centre")

    bags = _build_shingle_bags(docs, nodes.join(candidates, "node", "semi"), rule)
    pairs = assignments.select("node", "centre").distinct().join(bags, "node")
    pairs = skew_join(pairs, bags.toDF("centre", "centre_bag"), ["centre"])
    compared = stage(
        map_batches(pairs, partial(_compare_with_centres, rule), _MEMBER_SCHEMA)
    )
    centre_edges = compared.filter("NOT stray").selectExpr("node AS a", "centre AS b")
    return centre_edges.union(_link_unmatched_members(compared, bags, rule))


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes with their shared ``buckets`` and ``centrality`` (those buckets' total size)."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return stage(
        skew_join(node_buckets, stage_lookup_table(shared), ["bucket"])
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("members").alias("centrality"),
        )
    )


def _build_shingle_bags(
    docs: DataFrame, nodes: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Recompute shingles for the given nodes, which is cheaper than storing them for all nodes."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, rule.shingle_words)
        return list_array(bags.as_sets(), bags.sizes)

    node_lookup = stage_lookup_table(
        nodes.selectExpr("first_id AS doc_id", "digest", "node")
    )
    texts = docs.select("doc_id", "text", text_digest("text").alias("digest"))
    node_texts = skew_join(texts, node_lookup, ["doc_id", "digest"], nulls_match=True)
    bag = transform_column(sanitize_text("text"), compute_shingle_sets, "array<long>")
    return stage(node_texts.dropDuplicates(["node"]).select("node", bag.alias("bag")))


def _link_unmatched_members(
    members: DataFrame, bags: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Find edges by comparing each unmatched member with all other members of its centre."""
    is_oversized = F.expr("stray_blocks > 1 OR blocks > 2")
    unresolved, metrics = stage_measured(
        _find_unresolved_members(members, rule), crowded=F.count_if(is_oversized)
    )
    if metrics["crowded"]:
        candidates = _prune_by_shingle_overlap(
            unresolved.filter(is_oversized), bags, rule
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(
            _find_unresolved_members(candidates, rule)
        )

    # Unmatched members go in each centre's first blocks. Only these are paired with every block.
    block_sql = """if(stray, pmod(xxhash64(node), stray_blocks),
        stray_blocks + pmod(xxhash64(node), blocks - stray_blocks))"""
    tiles = (
        unresolved.join(bags, "node")
        .withColumn("block", F.expr(block_sql))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(stray, blocks, stray_blocks) - 1))")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("centre", "low", "high", "block", "node", "bag")
    )
    return map_groups(
        tiles, tiles.columns[:3], partial(_tile_links, rule), "a long, b long"
    )


def _find_unresolved_members(
    members: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return members and block counts for centres with 2+ members, at least one unmatched."""
    block_fraction = F.greatest(
        F.col("size") / rule.block_shingles, F.lit(1 / rule.block_texts)
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least(block_fraction, F.lit(1))).otherwise(0))
        )

    centre_stats = members.groupBy("centre").agg(
        count_blocks(F.col("stray")).alias("stray_blocks"),
        (count_blocks(F.col("stray")) + count_blocks(~F.col("stray"))).alias("blocks"),
        F.min("size").alias("smallest"),
        F.count("*").alias("followers"),
    )
    return skew_join(
        members, centre_stats.filter("stray_blocks > 0 AND followers > 1"), ["centre"]
    )


def _prune_by_shingle_overlap(
    members: DataFrame, bags: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Drop members with too few shared shingles to reach the similarity threshold with any other.

    This clears out buckets of unrelated texts that only share boilerplate.
    """
    unique_counts = (
        bags.join(members.select("node").distinct(), "node")
        .select("node", F.explode("bag").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    num_shared = F.col("size") - F.zeroifnull("own")
    max_similarity = num_shared / (
        F.col("size") + F.greatest(F.col("smallest") - num_shared, F.lit(0))
    )
    candidates = members.join(unique_counts, "node", "left").filter(
        max_similarity >= rule.similarity
    )
    return stage(candidates.select("centre", "node", "size", "stray"))


def _to_shingle_sets(bags: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    shingles, sizes = flatten_lists(bags)
    return np.split(shingles, lengths_to_offsets(sizes)[1:-1])


def _compare_with_centres(
    rule: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_unmatched(member: np.ndarray, centre: np.ndarray) -> bool:
        overlap = len(np.intersect1d(member, centre, assume_unique=True))
        return overlap / (len(member) + len(centre) - overlap) < rule.similarity

    for batch in batches:
        sets = _to_shingle_sets(batch["bag"])
        unmatched_flags = list(
            map(is_unmatched, sets, _to_shingle_sets(batch["centre_bag"]))
        )
        columns = [
            batch["centre"],
            batch["node"],
            list(map(len, sets)),
            unmatched_flags,
        ]
        yield pa.record_batch(columns, names=["centre", "node", "size", "stray"])


def _tile_links(rule: NearDuplicateConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    sets = _to_shingle_sets(tile["bag"])
    blocks = tile["block"].to_numpy()
    forest = UnionFind(len(tile))
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    if len(left) and len(right):
        similarities = pairwise_jaccard(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        rows, columns = np.nonzero(similarities >= rule.similarity)
        forest.link(left[rows], right[columns])
    linked = np.flatnonzero(forest.roots != np.arange(len(tile)))
    return pa.table(
        {"a": tile["node"].take(linked), "b": tile["node"].take(forest.roots[linked])}
    )
