"""Tests for streaming job output on small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from quoteladder.streaming import queries
from tests.building import make_click, make_price_tiers, make_price_request, make_quote
from tests.checking import assert_same_rows


def make_quote_loaded_on(day, quote_id, price=1.0, dated=None, **overrides):
    """Build a quote loaded on `day` of May 2024 and scraped on day `dated` (default: `day`)."""
    date_fields = {
        "loaded_at": datetime(2024, 5, day),
        "quote_date": f"2024-05-{dated or day:02d}",
    }
    return make_quote(quote_id, price, **date_fields | overrides)


def test_late_quote_is_deduplicated_and_stored_in_its_event_time_round(answer):
    quotes = [
        make_quote_loaded_on(1, 1),
        *[make_quote_loaded_on(30, 2, dated=14)] * 2,
        make_quote_loaded_on(15, 3),
        make_quote_loaded_on(15, 4, stock=0),
    ]
    stored_df = answer(queries.stream_clean_quotes, quotes)
    assert_same_rows(stored_df.select("quote_id", "round"), [(1, 9), (2, 9), (3, 10)])


def test_later_batch_reinstates_previously_excluded_quote(answer):
    quotes = [
        make_quote_loaded_on(2, 1, 7.0),
        make_quote_loaded_on(16, 2, 1.0),
        make_quote_loaded_on(17, 3, 30.0),
    ]
    quotes += [
        make_quote_loaded_on(30, 4, 31.0),
        make_quote_loaded_on(30, 5, 8.0, dated=3),
    ]
    prices = answer(queries.stream_current_prices, quotes).filter("quantity = 1")
    assert_same_rows(prices.select("price"), [(1.0,), (30.0,), (31.0,)])


def test_outlier_screen_uses_previous_half_month_as_baseline(answer):
    quotes = [
        make_quote_loaded_on(2, 1, 2.0),
        *[make_quote_loaded_on(16, 2, 39.0)] * 2,
        make_quote_loaded_on(17, 3, 40.0),
        make_quote_loaded_on(30, 4, 41.0),
    ]
    quotes += [
        make_quote_loaded_on(30, 5, tiers=make_price_tiers((1, 100.0), (10, 2.0))),
        make_quote_loaded_on(30, 6, part_no="NEW"),
    ]
    assert_same_rows(
        answer(queries.stream_outlier_screen, quotes).select(
            "quote_id", "max_ratio", "verdict"
        ),
        [
            *[(2, 19.5, "kept")] * 2,
            *[(3, 20.0, "undecided"), (4, 20.5, "rejected"), (5, 50.0, "kept")],
            *[(1, None, "undecided"), (6, None, "undecided")],
        ],
    )


def test_price_alerts_use_inclusive_thresholds_and_skip_out_of_order_quotes(answer):
    quotes = [
        make_quote_loaded_on(1, 1, 4.0),
        *[make_quote_loaded_on(12, 2, 5.0)] * 2,
        make_quote_loaded_on(13, 3, 50.0, dated=11),
    ]
    quotes += [
        make_quote_loaded_on(25, 4, 4.0, dated=12),
        make_quote_loaded_on(30, 5, 4.99),
        make_quote_loaded_on(30, 6, None),
    ]
    alerts = answer(queries.stream_price_alerts, quotes)
    assert_same_rows(
        alerts.select("quote_id", "price_ratio", "direction"),
        [(2, 1.25, "up"), (4, 0.8, "down")],
    )


def test_feed_health_counts_each_quote_once_per_failed_check(answer):
    quotes = [
        *[make_quote_loaded_on(3, 1, dated=1, stock=None, tiers=[])] * 3,
        make_quote_loaded_on(3, 2, dated=2),
    ]
    quotes += [make_quote_loaded_on(30, 3, quote_date="05/01/2024", distributor=None)]
    assert_same_rows(
        answer(queries.stream_feed_health, quotes),
        [
            ("Alpha", date(2024, 5, 3), 4, 2, 0, 1, 1, 1),
            (None, date(2024, 5, 30), 1, 0, 1, 0, 0, 0),
        ],
    )


def test_click_counts_in_seven_sliding_windows_unless_over_three_days_late(answer):
    def make_delayed_click(log_id, day, hours_late, **overrides):
        event_time = datetime(2024, 5, day)
        return make_click(
            log_id,
            clicked_at=event_time,
            loaded_at=event_time + timedelta(hours=hours_late),
            **overrides,
        )

    clicks = [make_delayed_click(1, 10, 72, n_clicks=2)] * 2 + [
        make_delayed_click(2, 10, 73, n_clicks=9)
    ]
    clicks += [
        make_delayed_click(3, 16, 1, part_no="AA", n_clicks=2),
        make_delayed_click(4, 16, 1, manufacturer=None),
    ]
    rankings = answer(queries.stream_trending_parts, click_log=clicks)
    assert_same_rows(
        rankings.selectExpr("day(window_start)", "place", "part_no", "click_count"),
        [(day, 1 + (day == 10), "AB-1", 2) for day in range(4, 11)]
        + [(day, 1, "AA", 2) for day in range(10, 17)],
    )


def test_late_quote_with_earlier_scrape_date_replaces_match(answer):
    quotes = [
        make_quote_loaded_on(15, 1, stock=999),
        make_quote_loaded_on(18, 2),
        make_quote_loaded_on(30, 3, dated=16, stock=5),
    ]
    quotes += [
        make_quote_loaded_on(29, 4, stock=600),
        make_quote_loaded_on(30, 5, stock=700),
    ]
    requests = [make_price_request(quantity, quantity) for quantity in (5, 6, 600, 700)]
    matches = answer(queries.stream_request_matches, quotes, price_requests=requests)
    expected = [(5, 3, 1), (6, 2, 3), (600, 4, 14)]
    assert_same_rows(matches.select("request_id", "quote_id", "wait_days"), expected)
