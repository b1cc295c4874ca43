"""Sketch estimates stay within their error bounds of the exact, brute-force values."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from quoteladder.sketches import catalogs, heavy, queries
from tests import plain
from tests.building import make_click, table
from tests.checking import run_reference_sql


def get_reference_rows(query_name, data_dir):
    return run_reference_sql(query_name, data_dir).to_pylist()


def assert_within_rank_error(values, estimates, probabilities, rank_error):
    sorted_values, count = sorted(values), len(values)
    for estimate, p in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((p - rank_error) * count)
        max_rank = math.ceil((p + rank_error) * count)
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_part_price_quartiles_are_within_rank_error(spark, data_dir):
    prices_by_key = plain.group_by_key(
        ((row["part_no"], row["manufacturer"], row["quantity"]), row["price"])
        for row in get_reference_rows("price_history", data_dir)
    )
    actual = queries.approx_part_price_range(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(prices_by_key)
    for row in actual:
        prices = prices_by_key[row[:3]]
        assert row[3:6] == (len(prices), min(prices), max(prices))
        assert_within_rank_error(prices, row[6:], (0.25, 0.5, 0.75), 0.0001)


def test_category_price_percentiles_are_within_rank_error(spark, data_dir):
    category_rows = get_reference_rows("part_categories", data_dir)
    categories = {
        row["part_no"]: (row["part_class"], row["part_category"])
        for row in category_rows
    }
    prices_by_key = plain.group_by_key(
        (
            (
                *categories.get(row["part_no"], ["Unspecified"] * 2),
                10 ** (len(str(q)) - 1),
            ),
            price,
        )
        for row in get_reference_rows("clean_rows", data_dir)
        for q, price in plain.effective_tiers(
            [tier and tuple(tier.values()) for tier in row["tiers"]]
        )
    )
    actual = queries.approx_category_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(prices_by_key)
    for row in actual:
        assert row.n_prices == len(prices_by_key[row[:3]])
        assert_within_rank_error(
            prices_by_key[row[:3]], row[4:], (0.05, 0.5, 0.95), 0.01
        )


def test_distributor_reach_counts_distinct_parts_in_trailing_window(spark, data_dir):
    parts_by_key = plain.group_by_key(
        ((row["distributor"], row["round"]), row["part_no"])
        for row in get_reference_rows("clean_rows", data_dir)
        if None not in (row["distributor"], row["part_no"])
    )
    actual = queries.approx_distributor_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(parts_by_key)
    for distributor, round_no, n_rows, approx_parts, approx_trailing_parts in actual:
        trailing_parts = {
            part
            for lag in range(7)
            for part in parts_by_key.get((distributor, round_no - lag), ())
        }
        assert n_rows == len(parts_by_key[distributor, round_no])
        assert approx_parts == pytest.approx(
            len(set(parts_by_key[distributor, round_no])), rel=0.03
        )
        assert approx_trailing_parts == pytest.approx(len(trailing_parts), rel=0.03)


def test_catalog_overlap_is_estimated_for_every_distributor_pair(spark, data_dir):
    parts_by_distributor = plain.group_by_key(
        (row["distributor"], row["part_no"])
        for row in get_reference_rows("clean_rows", data_dir)
        if None not in (row["distributor"], row["part_no"])
    )
    actual = queries.approx_catalog_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(parts_by_distributor), 2)
    )
    for a, b, overlap, union in actual:
        parts_a = set(parts_by_distributor[a])
        parts_b = set(parts_by_distributor[b])
        assert union == pytest.approx(len(parts_a | parts_b), rel=0.03)
        assert overlap == pytest.approx(
            len(parts_a & parts_b) / len(parts_a | parts_b), abs=0.02
        )


def test_catalog_overlap_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    clean_df = spark.range(300_000).selectExpr(
        "stack(2, 'A', string(id), 'B', string(id + 200000)) AS (distributor, part_no)"
    )
    row = catalogs.catalog_overlap(clean_df).first()
    assert row.approx_union == pytest.approx(500_000, rel=0.03)
    assert row.approx_overlap == pytest.approx(0.2, abs=0.02)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    rng = Random(9)
    part_nos = [f"p{int(rng.paretovariate(0.25))}" for _ in range(60_000)]
    clicks = [
        make_click(log_id, part_no=part_no, n_clicks=2)
        for log_id, part_no in enumerate(part_nos)
    ]
    clicks += [
        make_click(-1, part_no=None),
        make_click(-2, n_clicks=None),
        make_click(-3, n_clicks=-9),
    ]
    exact_counts = Counter(part_no.upper() for part_no in part_nos * 2)
    total = 2 * len(part_nos)

    actual = heavy.find_heavy_hitters(
        table(spark, "click_log", clicks).repartition(2)
    ).collect()

    heavy_hitters = {row.part_no for row in actual}
    assert {
        part_no for part_no, count in exact_counts.items() if count >= 0.002 * total
    } <= heavy_hitters
    for row in actual:
        assert row.month_clicks == total and exact_counts[row.part_no] >= 0.001 * total
        assert row.approx_clicks == pytest.approx(
            exact_counts[row.part_no], abs=0.001 * total
        )
