"""Tests for the click reports, using logs small enough to verify by hand."""

from datetime import datetime
from functools import partial

from quoteladder.demand import queries
from quoteladder.policy import SamplePolicy
from tests.building import make_click, make_quote
from tests.checking import assert_same_rows


def test_click_rank_breaks_ties_by_part_number_with_nulls_last(answer):
    clicks = [
        make_click(log_id, part_no=part_no, n_clicks=2)
        for log_id, part_no in enumerate([None, "a", "Z"])
    ]
    clicks += [make_click(5, n_clicks=2)] * 2 + [
        make_click(6, part_no="NONE", n_clicks=0)
    ]
    clicks += [
        make_click(7, website="Site_A"),
        make_click(8, clicked_at=datetime(2024, 6, 1)),
    ]
    assert_same_rows(
        answer(queries.click_coverage, click_log=clicks).drop("manufacturer"),
        [
            (1, "AB-1", 4, 4, 0.4),
            (2, "Z", 2, 6, 0.6),
            (3, "a", 2, 8, 0.8),
            (4, None, 2, 10, 1.0),
        ],
    )


def test_top_click_turnover_compares_with_previous_calendar_month(answer):
    monthly_counts = [
        (3, None, 5),
        (3, "B", 4),
        (4, None, 3),
        (4, "B", 1),
        (4, "C", 9),
        (6, "C", None),
    ]
    clicks = [
        make_click(
            log_id, clicked_at=datetime(2024, month, 1), part_no=part_no, n_clicks=count
        )
        for log_id, (month, part_no, count) in enumerate(monthly_counts)
    ]
    top_two_query = partial(
        queries.top_click_turnover, sampling=SamplePolicy(top_size=2)
    )
    columns = (
        "month(click_month)",
        "part_no",
        "click_rank",
        "previous_rank",
        "movement",
    )
    assert_same_rows(
        answer(top_two_query, click_log=clicks).selectExpr(*columns),
        [
            (3, None, 1, None, "entered"),
            (3, "B", 2, None, "entered"),
            (4, "C", 1, None, "entered"),
            (4, None, 2, 1, "stayed"),
            (4, "B", None, 2, "left"),
            (6, "C", 1, None, "entered"),
        ],
    )


def test_unpriced_demand_reports_first_matching_reason(answer):
    quotes = [make_quote(1), make_quote(2, part_no="OLD", quote_date="2024-01-01")]
    quotes += [
        make_quote(3, part_no="EMPTY", stock=0),
        make_quote(4, part_no="TOO-FEW", min_quantity=501),
    ]
    expected = [
        ("AB-1", None, "missing_key"),
        (" ab-1", "Acme", "spelling"),
        ("ab-1", "Borg", "other_manufacturer"),
        ("OLD", "Acme", "not_current"),
        ("TOO-FEW", "Acme", "not_current"),
        ("EMPTY", "Acme", "screened_out"),
        ("NEW", "Acme", "not_quoted"),
    ]
    clicks = [
        make_click(log_id, part_no=row[0], manufacturer=row[1])
        for log_id, row in enumerate(expected)
    ]
    unpriced_df = answer(
        queries.unpriced_demand, quotes, click_log=[*clicks, make_click(50)]
    )
    assert_same_rows(unpriced_df.drop("click_count"), expected)
