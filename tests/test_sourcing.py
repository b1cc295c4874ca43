"""Tests for request and shopping list pricing against hand-computed and brute-force results."""

import math
from datetime import date, datetime
from random import Random

import pytest

from quoteladder.pricing.tables import PriceTables
from quoteladder.sourcing import baskets, orders, queries
from quoteladder.sourcing.matching import filter_valid_requests
from tests import plain
from tests.building import (
    create_df,
    make_price_tiers,
    make_price_request,
    make_quote,
    table,
)
from tests.checking import assert_same_rows

OFFERS = [
    make_quote(
        1,
        tiers=make_price_tiers((1, 3.0), (10, 2.0)),
        stock=20,
        min_quantity=None,
        package_multiple=0,
    ),
    make_quote(
        2, 1.0, distributor="Beta", stock=100, min_quantity=10, package_multiple=6
    ),
    make_quote(3, 4.0, distributor="Gamma", stock=30, manufacturer="Borg"),
]


def test_best_offer_rounds_quantity_up_to_minimum_and_package_multiple(answer):
    requests = [
        make_price_request(quantity, quantity)
        for quantity in (3, 4, 5, 12, 13, 96, 97, 0)
    ]
    requests += [make_price_request(50, 1, part_no=" ab-1 ", manufacturer="Borg")]
    requests += [make_price_request(51, 1, part_no=" "), make_price_request(52, None)]
    best_offers = answer(queries.request_best_offer, OFFERS, price_requests=requests)
    assert_same_rows(
        best_offers.select(
            "request_id", "status", "quote_id", "order_quantity", "total_cost"
        ),
        [
            (3, "priced", 1, 3, 9.0),
            (4, "priced", 1, 4, 12.0),
            (5, "priced", 2, 12, 12.0),
            (12, "priced", 2, 12, 12.0),
            (13, "priced", 2, 18, 18.0),
            (96, "priced", 2, 96, 96.0),
            (97, "no_offer", None, None, None),
            (50, "priced", 3, 1, 4.0),
            *((request_id, "invalid", None, None, None) for request_id in (0, 51, 52)),
        ],
    )


def test_overbuy_to_price_break_is_reported_only_if_strictly_cheaper(answer):
    offer = make_quote(1, tiers=make_price_tiers((1, 2.0), (10, 1.0)))
    requests = [make_price_request(quantity, quantity) for quantity in (5, 6, 10)]
    savings = answer(queries.request_overbuy_savings, [offer], price_requests=requests)
    assert_same_rows(
        savings.select("request_id", "order_quantity", "saving"), [(6, 10, 2.0)]
    )


@pytest.mark.parametrize("apart", [(), ("distributor",)])
def test_candidate_count_scales_linearly_with_offers_and_requests(spark, apart):
    def count_candidates(size):
        quotes = [
            make_quote(n, 1 + n % 7 / 10, min_quantity=n, stock=10 * size)
            for n in range(size)
        ]
        requests = table(
            spark, "price_requests", [make_price_request(n, 3 * n) for n in range(size)]
        )
        offers = PriceTables(table(spark, "raw_quotes", quotes)).live_offers
        join_inputs = orders._stage_requests_and_ranges(
            filter_valid_requests(requests), offers
        )
        return orders._candidate_orders(*join_inputs, *apart).count()

    assert count_candidates(1000) < 2.3 * count_candidates(500) < 30_000


def test_as_of_price_uses_latest_scrape_date_on_or_before_request(answer):
    def make_request_on(day, quantity):
        return make_price_request(day, quantity, requested_at=datetime(2024, 5, day))

    quotes = [make_quote(9, 5.0, quote_date="2024-05-02"), *OFFERS, OFFERS[0]]
    requests = [
        make_request_on(1, 1),
        make_request_on(19, 101),
        make_request_on(20, 10),
        make_request_on(21, 9),
        make_request_on(22, 101),
    ]
    assert_same_rows(
        answer(queries.request_price_as_of, quotes, price_requests=requests),
        [
            (1, None, None, 0, None, None),
            (19, date(2024, 5, 2), 17, 1, 5.0, 5.0),
            (20, date(2024, 5, 20), 0, 3, 1.0, 4.0),
            (21, date(2024, 5, 20), 1, 2, 3.0, 4.0),
            (22, date(2024, 5, 20), 2, 0, None, None),
        ],
    )


def test_split_fill_uses_cheapest_lot_first_when_no_offer_has_enough_stock(answer):
    quotes = [*OFFERS, make_quote(4, 0.5, stock=19, package_type="Reel")]
    requests = [make_price_request(quantity, quantity) for quantity in (100, 120, 151)]
    fills = answer(queries.request_split_fill, quotes, price_requests=requests)
    assert_same_rows(
        fills.drop("distributor", "lot_price"),
        [(120, 1, 2, 100, 20), (120, 2, 1, 20, 0)]
        + [(151, 1, 2, 100, 51), (151, 2, 1, 20, 31), (151, 3, 3, 30, 1)],
    )


def test_distributor_costs_compare_only_covered_lines(answer):
    requests = [
        make_price_request(1, 1),
        make_price_request(2, 1),
        make_price_request(3, 36),
    ]
    requests += [
        make_price_request(4, 36, list_id=2),
        make_price_request(5, 0, list_id=2),
    ]
    assert_same_rows(
        answer(queries.list_distributor_costs, OFFERS, price_requests=requests),
        [
            (1, "Alpha", 3, 2, 6.0, 6.0, False),
            (1, "Beta", 3, 3, 60.0, 42.0, True),
            (1, "Gamma", 3, 2, 8.0, 6.0, False),
            (2, "Beta", 2, 1, 36.0, 36.0, False),
        ],
    )


def test_order_plan_adds_distributor_only_if_savings_exceed_fee(answer):
    requests = [
        make_price_request(1, 1),
        make_price_request(2, 36),
        make_price_request(3, 999),
    ]
    requests += [
        make_price_request(request_id, quantity, list_id=2)
        for request_id, quantity in [(4, 1), (5, 1), (6, 36)]
    ]
    assert_same_rows(
        answer(queries.list_order_plan, OFFERS, price_requests=requests),
        [
            (1, 1, "Beta", 12.0, 3.0, 58.0),
            (2, 1, "Beta", 36.0, 36.0, 58.0),
            (3, 1, None, None, None, None),
            (4, 2, "Alpha", 3.0, 3.0, 62.0),
            (5, 2, "Alpha", 3.0, 3.0, 62.0),
            (6, 2, "Beta", 36.0, 36.0, 62.0),
        ],
    )


@pytest.mark.parametrize("lines_per_task", [baskets.LINES_PER_TASK, 4])
def test_order_plan_is_locally_optimal_and_no_worse_than_baselines(
    spark, monkeypatch, lines_per_task
):
    monkeypatch.setattr(baskets, "LINES_PER_TASK", lines_per_task)
    rng, distributors = Random(3), "ABCDEFG"
    costs_by_request = {
        request_id: {
            name: float(rng.randint(1, 25))
            for name in rng.sample(distributors, rng.randint(2, 7))
        }
        for request_id in range(240)
    }
    list_id_by_request = {
        request_id: int(math.sqrt(request_id)) for request_id in costs_by_request
    }
    rows = [
        (
            request_id,
            list_id_by_request[request_id],
            name,
            cost,
            min(costs.values()),
            name == min(costs, key=costs.get),
        )
        for request_id, costs in costs_by_request.items()
        for name, cost in costs.items()
    ]
    id_schema = "request_id long, list_id long"
    costs_df = create_df(
        spark,
        f"{id_schema}, distributor string, cost double, best_cost double, is_best boolean",
        rows,
    )
    plan_rows = baskets.optimize_order_plans(
        create_df(spark, id_schema, list_id_by_request.items()), costs_df
    ).collect()
    assert len(plan_rows) == len(costs_by_request)

    for list_rows in plain.group_by_key(
        (row.list_id, row) for row in plan_rows
    ).values():
        line_costs, plan = [costs_by_request[row.request_id] for row in list_rows], {
            row.distributor for row in list_rows
        }
        for row, line in zip(list_rows, line_costs):
            assert (row.line_cost, row.distributor) == min(
                (line[name], name) for name in plan & set(line)
            )
        candidates = [{name} for name in distributors] + [
            {min(line, key=line.get) for line in line_costs}
        ]
        candidates += [
            (plan - {removed} | {added}) - {""}
            for removed in (*plan, "")
            for added in (*distributors, "")
        ]
        assert list_rows[0].plan_cost == min(
            plan_cost(line_costs, candidate) for candidate in candidates if candidate
        )


def plan_cost(line_costs, plan):
    return sum(
        min(line.get(name, math.inf) for name in plan) for line in line_costs
    ) + 10 * len(plan)
