"""Tests for time-series reports on small inputs with hand-computed results."""

from datetime import date, datetime

from quoteladder.keys import OFFER_KEY, PART_KEY
from quoteladder.trends import queries
from tests.building import make_click, make_price_tiers, make_quote
from tests.checking import assert_same_rows


def first_day(half_month):
    return datetime(2024, (half_month + 1) // 2, 1 if half_month % 2 else 15)


def make_half_month_quote(half_month, quote_id, price=1.0, **overrides):
    return make_quote(
        quote_id, price, quote_date=f"{first_day(half_month):%Y-%m-%d}", **overrides
    )


def test_new_price_break_is_compared_with_previous_price_at_same_quantity(answer):
    quotes = [
        make_half_month_quote(1, 1, tiers=make_price_tiers((5, 4.0), (100, 2.0))),
        make_half_month_quote(4, 2, 9.0),
        make_half_month_quote(
            4, 3, tiers=make_price_tiers((1, 5.0), (5, 4.0), (50, 3.0), (100, 1.0))
        ),
    ]
    changes = answer(queries.price_changes, quotes).drop(*OFFER_KEY)
    assert_same_rows(changes, [(4, 50, 1, 4.0, 3.0, 0.75), (4, 100, 1, 2.0, 1.0, 0.5)])


def test_price_is_forward_filled_but_expires_from_trailing_window(answer):
    quotes = [
        make_half_month_quote(1, 1, 4.0),
        make_half_month_quote(3, 2, 2.0),
        make_half_month_quote(10, 3, manufacturer=None),
    ]
    assert_same_rows(
        answer(queries.offer_price_series, quotes).drop(*OFFER_KEY),
        [
            *((round_no, 4.0, round_no - 1, 1, 4.0, 4.0, 4.0) for round_no in (1, 2)),
            *(
                (round_no, 2.0, round_no - 3, 2, 2.0, 2.0, 4.0)
                for round_no in range(3, 8)
            ),
            *((round_no, 2.0, round_no - 3, 1, 2.0, 2.0, 2.0) for round_no in (8, 9)),
            (10, 2.0, 7, 0, None, None, None),
        ],
    )


def test_price_index_chains_only_non_outlier_changes_of_matched_offers(answer):
    quotes = [
        make_half_month_quote(1, 1, 1.0),
        make_half_month_quote(2, 2, 8.0),
        make_half_month_quote(4, 3, 1.0),
        make_half_month_quote(5, 4, 0.5),
    ]
    quotes += [
        make_half_month_quote(1, 5, 2.0, distributor="Beta"),
        make_half_month_quote(2, 6, 1.0, distributor="Beta"),
    ]
    quotes += [
        make_half_month_quote(1, 7, 0.5, distributor="Wild"),
        make_half_month_quote(2, 8, 10.0, distributor="Wild"),
    ]
    quotes += [
        make_half_month_quote(1, 9, distributor="New"),
        make_half_month_quote(
            2, 10, distributor="New", tiers=make_price_tiers((5, 3.0))
        ),
    ]
    price_index = answer(
        queries.category_price_index, quotes, click_log=[make_click(1)]
    )
    assert_same_rows(
        price_index.drop("part_class", "part_category"),
        [
            (1, 0, 1.0, 100.0),
            (2, 2, 2.0, 200.0),
            (3, 0, 1.0, 200.0),
            (4, 0, 1.0, 200.0),
            (5, 1, 0.5, 100.0),
        ],
    )


def test_demand_price_lead_detects_lagged_correlation(answer):
    # Clicks double and then halve; the price follows one round later, by a factor of three.
    quotes = [
        make_half_month_quote(round_no, round_no, price)
        for round_no, price in enumerate([1.0, 1.0, 3.0, 1.0], 1)
    ]
    quotes += [
        make_half_month_quote(round_no, 10 + round_no, part_no="FLAT")
        for round_no in (1, 2, 3)
    ]
    clicks = [
        make_click(
            10 * round_no + part_index,
            clicked_at=first_day(round_no),
            n_clicks=count,
            **overrides,
        )
        for round_no, count in enumerate([2, 4, 2], 1)
        for part_index, overrides in enumerate(
            [{}, {"part_no": "flat ", "part_class": None}]
        )
    ]
    correlations = answer(
        queries.demand_price_lead, quotes, click_log=clicks + clicks[:1]
    )
    assert_same_rows(
        correlations.drop("part_class"),
        [
            ("Resistors", 0, 2, 3**-0.5, -1.0),
            ("Resistors", 1, 2, 3.0, 1.0),
            ("Resistors", 2, 1, None, None),
            ("Unspecified", 0, 2, 1.0, None),
            ("Unspecified", 1, 1, None, None),
        ],
    )


def test_stockout_ends_when_last_reading_of_day_is_in_stock(answer):
    readings = [(1, 0), (2, 7), (2, -1), (3, None), (9, 0), (12, 40), (20, 0)]
    quotes = [
        make_quote(
            quote_id,
            quote_date=f"2024-05-{day:02d}",
            stock=stock,
            stock_indicator="Asia",
        )
        for quote_id, (day, stock) in enumerate(readings)
    ]
    assert_same_rows(
        answer(queries.stock_out_spells, quotes * 2).drop(*OFFER_KEY),
        [
            (date(2024, 5, 1), date(2024, 5, 9), 3, date(2024, 5, 12), 40, 11),
            (date(2024, 5, 20), date(2024, 5, 20), 1, None, None, None),
        ],
    )


def test_stock_movements_are_not_netted_across_offers(answer):
    quotes = [
        make_half_month_quote(1, 1, stock=50),
        make_half_month_quote(3, 2, stock=99),
        make_half_month_quote(3, 3, stock=0),
        make_half_month_quote(3, 4, stock=-1),
    ]
    quotes += [
        make_half_month_quote(2, 5, stock=5, distributor="Beta"),
        make_half_month_quote(3, 6, stock=25, distributor="Beta"),
    ]
    assert_same_rows(
        answer(queries.stock_movements, quotes).drop(*PART_KEY),
        [(1, 1, 0, 50, 0, 0), (2, 1, 0, 5, 0, 0), (3, 2, 1, 25, 50, 20)],
    )


def test_offer_churn_classifies_offers_across_missed_scrape(answer):
    quotes = [
        make_half_month_quote(1, 1),
        make_half_month_quote(2, 2),
        make_half_month_quote(4, 3),
        make_half_month_quote(1, 4, part_no="B"),
        make_half_month_quote(4, 5, part_no="C"),
    ]
    assert_same_rows(
        answer(
            queries.offer_churn,
            [*quotes, make_half_month_quote(5, 6, distributor="Beta")],
        ),
        [
            ("Alpha", 1, 2, 2, 0, 0, 0),
            ("Alpha", 2, 1, 0, 1, 0, 1),
            ("Alpha", 3, 0, 0, 0, 0, 1),
            ("Alpha", 4, 2, 1, 0, 1, 0),
            ("Alpha", 5, 0, 0, 0, 0, 2),
            ("Beta", 5, 1, 1, 0, 0, 0),
        ],
    )
