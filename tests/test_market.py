"""Tests for the market reports, using small inputs with hand-computed results."""

import pytest

from quoteladder.market import queries
from quoteladder.models.queries import distributor_price_levels
from quoteladder.pricing import quotes as screening
from quoteladder.sketches.queries import approx_catalog_overlap
from tests.building import make_click, make_price_tiers, make_quote
from tests.checking import assert_same_rows

# Alpha has two offers. Alpha, Beta and Gamma tie at quantity 1; only Alpha and Delta can supply 10.
COMPETING_QUOTES = [
    make_quote(1, 3.0, stock=9),
    make_quote(
        2, tiers=make_price_tiers((1, 2.0), (10, 1.0)), stock=10, package_type="Reel"
    ),
    *[make_quote(3, 2.0, distributor="Gamma", stock=9)] * 2,
    make_quote(4, 2.0, distributor="Beta", stock=9),
    make_quote(5, 8.0, distributor="Omega", stock=9, min_quantity=None),
    make_quote(6, 4.0, distributor="Delta", stock=99, min_quantity=10),
    make_quote(7, 0.5, distributor="Gone", quote_date="2024-05-14"),
]
DISTRIBUTOR_DIRECTORY = [
    {"distributor": "Alpha", "sales_channel": "authorized"},
    {"distributor": "Beta", "sales_channel": None},
    {"distributor": "delta", "sales_channel": "authorized"},
]


def test_scorecard_counts_ties_as_cheapest_and_skips_single_distributor_parts(answer):
    quotes = [*COMPETING_QUOTES, make_quote(8, part_no="LONE")]
    assert_same_rows(
        answer(
            queries.distributor_scorecard, quotes, distributors=DISTRIBUTOR_DIRECTORY
        ),
        [
            ("Alpha", 1, "authorized", 1, 1, 0, 1.0),
            ("Beta", 1, "Unspecified", 1, 1, 0, 1.0),
            ("Gamma", 1, "Unspecified", 1, 1, 0, 1.0),
            ("Omega", 1, "Unspecified", 1, 0, 1, 4.0),
            ("Alpha", 10, "authorized", 1, 1, 0, 1.0),
            ("Delta", 10, "Unspecified", 1, 0, 1, 4.0),
        ],
    )


def test_head_to_head_compares_quantities_sold_by_both_distributors(answer):
    quotes = [
        make_quote(
            1,
            tiers=make_price_tiers((1, 2.0), (10, 1.0)),
            distributor="Zeta",
            stock=100,
        ),
        make_quote(2, 2.0, distributor="alpha", stock=99),
        make_quote(3, 16.0, distributor="Zeta", part_no="B", stock=1),
        make_quote(4, 1.0, distributor="alpha", part_no="B"),
        make_quote(5, distributor="Lone", part_no="B", manufacturer="Borg"),
    ]
    expected = [("Zeta", "alpha", 3, 2, 1, 1, 1, 2.0)]
    assert_same_rows(answer(queries.distributor_head_to_head, quotes), expected)


def test_best_price_curve_respects_stock_limits_and_omits_unavailable_quantities(
    answer,
):
    quotes = [
        make_quote(1, tiers=make_price_tiers((1, 3.0), (10, 2.0)), stock=20),
        make_quote(2, 1.0, distributor="Beta", min_quantity=5, stock=7),
        make_quote(3, 2.0, distributor="Gamma", min_quantity=21, stock=30),
        make_quote(4, 2.0, distributor="Delta", min_quantity=32, stock=9_999_999_999),
    ]
    assert_same_rows(
        answer(queries.best_price_curve, quotes).drop("part_no", "manufacturer"),
        [
            (1, 4, 3.0),
            (5, 7, 1.0),
            (8, 9, 3.0),
            (10, 30, 2.0),
            (32, 9_999_999_999, 2.0),
        ],
    )


def test_break_even_quantity_requires_lower_tier_price(answer):
    tiers = make_price_tiers((100, 4.0), (1, 8.0), (10, 4.0), (50, None), (200, 1.0))
    savings_df = answer(
        queries.price_break_savings,
        [make_quote(1, tiers=tiers, stock=100), make_quote(0)],
    )
    assert_same_rows(
        savings_df.select(
            "quantity", "step_ratio", "entry_ratio", "break_even_quantity", "in_stock"
        ),
        [
            (10, 0.5, 0.5, 5.0, True),
            (100, 1.0, 0.5, None, True),
            (200, 0.25, 0.125, 100.0, False),
        ],
    )


def test_price_curve_fit_deduplicates_points_and_requires_two_quantities(answer):
    halving_offer = {
        "tiers": make_price_tiers((1, 8.0), (10, 4.0), (100, 2.0)),
        "stock": 100,
    }
    quotes = [
        make_quote(1, **halving_offer),
        make_quote(2, package_type="Reel", **halving_offer),
    ]
    quotes += [
        make_quote(3, 3.0, part_no="FLAT"),
        make_quote(4, part_no="POINT", stock=1),
    ]
    assert_same_rows(
        answer(queries.price_curve_fit, quotes).drop("manufacturer"),
        [("AB-1", 3, 1, 100, 8.0, 0.5), ("FLAT", 2, 1, 500, 3.0, 1.0)],
    )


def test_supply_concentration_uses_max_stock_per_distributor(answer):
    quotes = [make_quote(1, stock=40), make_quote(2, stock=30, manufacturer="Borg")]
    quotes += [
        make_quote(3, stock=40, distributor="Beta"),
        make_quote(4, stock=20, distributor="Delta"),
    ]
    supply_df = answer(
        queries.supply_concentration, quotes, distributors=DISTRIBUTOR_DIRECTORY
    )
    assert_same_rows(supply_df, [("AB-1", 3, 2, 100, "Alpha", 0.4, 0.36, 40)])


@pytest.mark.parametrize(
    "query",
    [
        queries.distributor_scorecard,
        queries.distributor_head_to_head,
        approx_catalog_overlap,
        distributor_price_levels,
    ],
)
def test_reports_raise_when_distributor_limit_is_exceeded(answer, monkeypatch, query):
    monkeypatch.setattr(screening, "MOST_DISTRIBUTORS", 5)
    with pytest.raises(ValueError, match="over 5 distributors"):
        answer(query, COMPETING_QUOTES)
