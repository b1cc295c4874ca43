"""Tests for the data quality reports, using small inputs with hand-computed results."""

import math

from quoteladder.quality import queries
from tests.building import make_price_tiers, make_quote
from tests.checking import assert_same_rows

BASELINE_QUOTES = [make_quote(100 + n, distributor=f"Calm {n}") for n in range(9)]


def test_screening_funnel_attributes_quote_to_first_failed_check(answer):
    overrides_by_reason = {
        "bad_date": {"quote_date": "2024-02-30", "buy_url": None},
        "other_year": {"quote_date": "2023-12-31", "buy_url": None},
        "no_url": {"buy_url": None, "stock": 0},
        "no_stock": {"stock": None, "tiers": None},
        "no_tiers": {"tiers": [], "stock_indicator": "Asia"},
        "excluded_region": {"stock_indicator": "Europe", "part_no": None},
        "missing_key": {"manufacturer": None},
        "outlier": {"tiers": make_price_tiers((1, 21.0))},
        "undecided": {"tiers": make_price_tiers((1, 20.0))},
    }
    quotes = [
        make_quote(quote_id, **overrides)
        for quote_id, overrides in enumerate(overrides_by_reason.values())
    ]
    quotes += [
        *[make_quote(50)] * 3,
        make_quote(51, distributor=None),
        *BASELINE_QUOTES,
    ]
    funnel_df = answer(
        queries.screening_funnel, quotes, distributors=[{"distributor": "Alpha"}]
    )
    assert_same_rows(
        funnel_df.filter("distributor IS NULL OR distributor = 'Alpha'"),
        [
            *(("Alpha", reason, 1, 1, 1 / 12, True) for reason in overrides_by_reason),
            ("Alpha", "kept", 3, 1, 3 / 12, True),
            (None, "missing_key", 1, 1, 1.0, False),
        ],
    )


def test_ladder_defects_are_flagged_independently(answer):
    defects = {
        "has_null": make_price_tiers((1, 2.0), (None, 9.0), (10, 1.0)),
        "bad_quantity": make_price_tiers((0, 1.0), (1, 2.0)),
        "bad_price": make_price_tiers((1, 2.0), (10, math.nan)),
        "repeated_quantity": make_price_tiers((1, 1.0), (1, 2.0)),
        "unsorted": make_price_tiers((10, 1.0), (1, 2.0)),
        "rising_price": make_price_tiers((1, 1.0), (10, 2.0)),
        "starts_above_minimum": make_price_tiers((2, 1.0)),
    }
    quotes = [
        make_quote(quote_id, tiers=tiers)
        for quote_id, tiers in enumerate(defects.values())
    ] * 2
    quotes += [
        make_quote(50, tiers=make_price_tiers((2, 1.0), (10, 1.0)), min_quantity=0),
        make_quote(51, tiers=[]),
    ]
    assert_same_rows(
        answer(queries.ladder_defects, quotes).select("quote_id", *defects),
        [
            (quote_id, *(flag == defect for flag in defects))
            for quote_id, defect in enumerate(defects)
        ],
    )


def test_outlier_limit_sweep_does_not_reject_ladders_exactly_at_limit(answer):
    quotes = [
        make_quote(1, 5.0),
        make_quote(2, -1.0, distributor=None),
        make_quote(3, None),
        *BASELINE_QUOTES,
    ]
    quotes += [
        make_quote(4, tiers=make_price_tiers((1, 50.0), (10, 1.0)), distributor="Beta")
    ]
    assert_same_rows(
        answer(queries.outlier_limit_sweep, quotes),
        [
            (ratio_limit, max_ratio_limit, 12, 1 + n_distributors, 1, n_distributors)
            for ratio_limit in (2, 5, 10, 20, 50)
            for max_ratio_limit in (10, 50, 100)
            for n_distributors in [(ratio_limit == 2) + (max_ratio_limit == 10)]
        ],
    )
