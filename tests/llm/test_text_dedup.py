"""Tests for near-duplicate clustering and MinHash signatures against brute-force comparison."""

from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quoteladder.llm import bag_minhash, joins
from quoteladder.llm.bag_minhash import Bags, compute_signatures, pairwise_jaccard
from quoteladder.llm.text_dedup import (
    NearDuplicateConfig,
    drop_duplicates,
    find_duplicate_clusters,
)
from tests import plain
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)


def bag(text, width=5):
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_duplicate_clusters(texts):
    bags = list(map(bag, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(bags[a], bags[b]) >= 0.8
    ]
    return [
        (doc_id, min(plain.shortest_path_lengths(edges, doc_id)))
        for doc_id in range(len(texts))
    ]


def replace_random_tokens(rng, tokens, num_replacements):
    """Return a copy of the tokens with new tokens substituted at random positions."""
    positions = rng.sample(range(len(tokens)), num_replacements)
    return [
        f"new{rng.random()}" if i in positions else token
        for i, token in enumerate(tokens)
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold duplicates, an edit chain, shared passages and repetitive texts."""
    rng = Random(1)
    base = words(rng, 150)
    passage = prose(rng, 100)
    chain = [words(rng, 100)]
    near_duplicates = [
        replace_random_tokens(rng, base, rng.randint(1, 5)) for _ in range(70)
    ]
    near_duplicates += [
        replace_random_tokens(rng, tokens, 1) for tokens in near_duplicates[:30]
    ]
    for _ in range(25):
        chain.append(replace_random_tokens(rng, chain[-1], 2))
    overlapping = [f"{passage} {prose(rng, rng.randint(5, 60))}" for _ in range(50)]
    repetitive = ["la " * count for count in (1, 4, 5, 84, 104, 130, 200)]
    unrelated = [prose(rng, 50) for _ in range(20)]
    all_texts = [
        *map(" ".join, near_duplicates + chain),
        *overlapping,
        *repetitive,
        *unrelated * 2,
        unrelated[0].upper(),
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize(
    "rule",
    [NearDuplicateConfig(), replace(NearDuplicateConfig(), block_texts=6, band_rows=3)],
)
def test_duplicate_clusters_match_brute_force(spark, texts, rule):
    expected = brute_force_duplicate_clusters(texts)
    assert 40 < len({cluster_id for _, cluster_id in expected}) < 150
    clusters_df = find_duplicate_clusters(
        create_documents_df(spark, texts), rule
    ).select("doc_id", "class_id", "kept")
    assert_same_rows(
        clusters_df,
        [(doc_id, cluster_id, doc_id == cluster_id) for doc_id, cluster_id in expected],
    )


@pytest.mark.parametrize(
    "weights",
    [
        ([1], [3]),
        ([5, 1], [7, 2]),
        ([1000, 0, 3], [600, 40, 3]),
        ([1] * 50, [0, 1, 2] * 20),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(weights):
    pair = [
        " ".join(f"w{n} " * count for n, count in enumerate(token_counts))
        for token_counts in weights
    ]
    left_signature, right_signature = compute_signatures(
        Bags.of(pa.array(pair), width=1), 10_000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard(bag(pair[0], 1), bag(pair[1], 1)), abs=0.015
    )


def test_signatures_are_independent_of_batching(texts):
    batched = compute_signatures(Bags.of(pa.array(texts[:30]), 5), 64)
    unbatched = [
        compute_signatures(Bags.of(pa.array([text]), 5), 64)[0] for text in texts[:30]
    ]
    assert np.array_equal(batched, unbatched)


def test_pairwise_jaccard_is_exact_when_computed_in_chunks(texts, monkeypatch):
    monkeypatch.setattr(bag_minhash, "CELLS_AT_ONCE", 1000)
    sample_texts = [*texts[:30], "la " * 84, "la " * 104]
    bags = Bags.of(pa.array(sample_texts), 5)
    sets = np.split(bags.as_sets(), bags.sizes.cumsum()[:-1])
    expected = [
        [jaccard(bag(left), bag(right)) for right in sample_texts[10:]]
        for left in sample_texts
    ]
    assert pairwise_jaccard(sets, sets[10:]).tolist() == expected


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_edge_case_rows_are_clustered_and_deduplicated(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        *make_edge_case_rows(),
        (9008, make_edge_case_rows()[8][1] + " a different end", "en", "web"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert_same_rows(
        find_duplicate_clusters(docs).select("doc_id", "class_id", "kept"),
        [
            *[
                (9001, 9001, True),
                (9002, 9001, False),
                (9003, 9001, False),
                (None, 9001, False),
            ],
            *[(None, None, True), (9008, 9005, False)],
            *(
                (doc_id, doc_id, True)
                for doc_id in (9004, 9004, 9004, 9005, 9006, 9007)
            ),
        ],
    )
    deduped_df = drop_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert_same_rows(
        [row[:4] for row in deduped_df.collect()],
        [rows[n] for n in (0, 3, 5, 7, 8, 9, 10)],
    )


@pytest.mark.parametrize("few", [[], ["only one"]])
def test_empty_and_single_row_inputs_are_unchanged(spark, few):
    assert [
        row.text for row in drop_duplicates(create_documents_df(spark, few)).collect()
    ] == few
