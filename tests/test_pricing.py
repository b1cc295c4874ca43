"""Tests for the main pricing pipeline, using small inputs with hand-computed results."""

import math
from dataclasses import replace
from datetime import date

import pytest

from quoteladder.policy import Period, PricePolicy, RatioLimits
from quoteladder.pricing import history
from quoteladder.pricing.sheet import build_price_sheet
from quoteladder.pricing.tables import PriceTables
from quoteladder.quality.outliers import trim_tier_outliers
from tests import plain
from tests.building import create_df, make_price_tiers, make_quote, table
from tests.checking import assert_same_rows, with_read_counter, run_reference_sql


def build_price_tables(spark, quotes, policy=PricePolicy()):
    return PriceTables(table(spark, "raw_quotes", quotes), policy)


def ids(df, column="quote_id"):
    return sorted(row[column] for row in df.collect())


def make_stable_market_quotes(size=9):
    """Return quotes that keep the median market price at 1."""
    return [make_quote(100 + n, distributor=f"Calm {n}") for n in range(size)]


def test_cleaning_drops_invalid_quotes_and_keeps_duplicates(spark):
    quotes = [
        *[make_quote(1)] * 2,
        make_quote(2, buy_url=""),
        make_quote(3, part_no=None, stock_indicator=None),
        make_quote(4, buy_url=None),
        make_quote(5, stock=0),
        make_quote(6, stock=None),
        make_quote(7, tiers=[]),
        make_quote(8, tiers=None),
        make_quote(9, stock_indicator="Europe"),
        make_quote(10, quote_date="2023-12-31"),
    ]
    assert ids(build_price_tables(spark, quotes).clean) == [1, 1, 2, 3]
    assert ids(
        build_price_tables(spark, quotes, PricePolicy(excluded_regions=())).clean
    ) == [1, 1, 2, 3, 9]


@pytest.mark.parametrize(
    ("limits", "kept", "rejected"),
    [
        (RatioLimits(), [1, 4, 6], [3, 5, 7]),
        (RatioLimits().two_sided(), [1, 4], [3, 5, 6, 7]),
    ],
)
def test_ladders_can_be_neither_kept_nor_rejected(spark, limits, kept, rejected):
    quotes = [
        make_quote(1, 19.99),
        make_quote(2, 20.0),
        make_quote(3, 20.01),
        make_quote(4, tiers=make_price_tiers((1, 50.0), (10, 1.0))),
        make_quote(5, tiers=make_price_tiers((1, 50.01), (10, 1.0))),
        make_quote(6, 0.01),
        make_quote(7, -1.0),
        make_quote(8, None),
        make_quote(9, manufacturer=None),
        make_quote(10, distributor=None),
    ]
    tables = build_price_tables(
        spark, quotes + make_stable_market_quotes(), PricePolicy(limits=limits)
    )
    assert ids(tables.reasonable.filter("quote_id < 100")) == kept
    assert ids(tables.rejected, "first_quote_id") == rejected


def test_benchmark_deduplicates_repeatedly_scraped_ladders(any_spark):
    quotes = [
        make_quote(quote_id, 900.0) for quote_id in range(30)
    ] + make_stable_market_quotes(2)
    benchmark_df = build_price_tables(any_spark, quotes).benchmark
    expected = [(0, 1.0, 900.0), (100, 1.0, 1.0), (101, 1.0, 1.0)]
    assert_same_rows(
        benchmark_df.select("first_quote_id", "median_part_price", "ratio"), expected
    )


def test_benchmark_ratios_are_null_when_median_price_is_zero(spark):
    benchmark_df = build_price_tables(
        spark, [make_quote(1, 0.0), make_quote(2, 5.0)]
    ).benchmark
    assert_same_rows(benchmark_df.select("ratio", "max_ratio"), [(None, None)] * 2)


def test_latest_round_comes_from_clean_quotes_even_if_none_are_kept(spark):
    quotes = [
        make_quote(1, quote_date="2024-02-14"),
        make_quote(2, quote_date="2024-02-15"),
        make_quote(3, quote_date="2024-05-20", manufacturer=None),
        make_quote(4, quote_date="2024-06-20", stock=0),
    ]
    tables = build_price_tables(spark, quotes)
    assert tables.latest_round == 10
    assert ids(tables.recent) == [2]
    assert tables.current_prices.isEmpty()


def test_history_includes_previous_year_when_configured(spark):
    quotes = [
        make_quote(1, quote_date="2023-12-20"),
        make_quote(2, quote_date="2024-01-05"),
        make_quote(3),
    ]
    as_of_policy = replace(PricePolicy(), period=Period.up_to(date(2024, 1, 31)))
    assert_same_rows(
        build_price_tables(spark, quotes, as_of_policy).recent.select("round"),
        [(0,), (1,)],
    )


def test_current_prices_cover_orderable_breaks_and_full_stock_quantity(spark):
    tiers = make_price_tiers((0, 5.0), (1, 4.0), (10, 3.0), (10, 2.5), (100, 2.0))
    quotes = [make_quote(1, tiers=tiers, stock=40, min_quantity=None)] * 2
    quotes += [make_quote(2, tiers=tiers, stock=100, min_quantity=11)]
    prices_df = build_price_tables(spark, quotes).current_prices.select(
        "stock", "quantity", "price"
    )
    expected = [
        (40, 1, 4.0),
        (40, 10, 3.0),
        (40, 10, 2.5),
        (40, 40, 2.5),
        (100, 100, 2.0),
    ]
    assert_same_rows(prices_df, expected)


def test_historical_ladders_are_priced_at_new_breaks_and_current_stock(spark):
    overrides = {"min_quantity": None}
    quotes = [
        make_quote(
            1,
            quote_date="2024-04-01",
            tiers=make_price_tiers((0, 4.0), (10, 3.0)),
            stock=80,
            **overrides,
        ),
        make_quote(
            2, tiers=make_price_tiers((5, 2.0), (100, 1.0)), stock=50, **overrides
        ),
        make_quote(
            3, tiers=make_price_tiers((5, 2.0), (100, 1.0)), stock=50, **overrides
        ),
    ]
    ranges_df = build_price_tables(spark, quotes).price_range
    assert_same_rows(
        ranges_df.select(
            "quantity", "min_price", "median_price", "max_price", "std_price"
        ),
        [
            (0, 4.0, 4.0, 4.0, None),
            (5, 2.0, 2.0, 4.0, math.sqrt(2)),
            (10, 2.0, 2.0, 3.0, math.sqrt(0.5)),
            (50, 2.0, 2.0, 3.0, math.sqrt(0.5)),
        ],
    )


def test_price_range_covers_every_break_of_long_ladder(spark):
    tiers = [(quantity, 2 - quantity / 1000) for quantity in range(700, 0, -1)]
    ranges_df = build_price_tables(
        spark, [make_quote(1, tiers=make_price_tiers(*tiers), stock=700)]
    ).price_range
    assert_same_rows(ranges_df.select("quantity", "median_price"), tiers)


def test_skew_is_detected_by_tier_count_and_does_not_change_prices(spark, monkeypatch):
    def make_long_ladder_quote(quote_id):
        tiers = ((i * 30 + quote_id, 2 - i / 200) for i in range(150))
        return make_quote(
            quote_id, tiers=make_price_tiers(*tiers), stock=4000 + quote_id
        )

    quotes = [
        *map(make_long_ladder_quote, range(21)),
        *(make_quote(100 + n, part_no="SHORT") for n in range(300)),
    ]
    clean_df = build_price_tables(spark, quotes).clean
    assert ids(history.find_skewed_items(clean_df).split(clean_df).crowded) == list(
        range(21)
    )

    skewed_tables = build_price_tables(spark, quotes)
    ranges = skewed_tables.price_range.collect()
    prices = skewed_tables.price_history.select(
        "first_quote_id", "quantity", "price"
    ).collect()
    assert_same_rows(skewed_tables.rate_once().price_range, ranges)
    monkeypatch.setattr(history, "TIERS_PER_ITEM", 10_000)
    regular_tables = build_price_tables(spark, quotes)
    assert_same_rows(regular_tables.price_range, ranges)
    assert_same_rows(
        regular_tables.price_history.select("first_quote_id", "quantity", "price"),
        prices,
    )


def test_rate_once_builds_three_tables_from_single_scan(any_spark):
    quotes = [
        *make_stable_market_quotes(12),
        make_quote(1, 99.0),
        make_quote(2, part_no="B", quote_date="2024-04-01"),
    ]
    quotes += [make_quote(n, 99.0**n, quote_date="2024-01-02") for n in (3, 4)]
    raw_df, read_counter = with_read_counter(
        table(any_spark, "raw_quotes", quotes), "tiers"
    )
    shared = PriceTables(raw_df).rate_once(whole_period=True)
    separate = build_price_tables(any_spark, quotes)
    for name in ("rejected", "current_prices", "price_range"):
        assert_same_rows(getattr(shared, name), getattr(separate, name).collect())
    assert ids(shared.rejected, "first_quote_id") == [1, 4]
    assert read_counter.value == len(quotes)


def test_rate_once_skips_rounds_without_clean_quotes(spark):
    quotes = [make_quote(1, quote_date="2024-02-15", part_no="OLD"), make_quote(2)]
    quotes += [make_quote(3, quote_date="2024-06-20", stock=0)]
    tables = build_price_tables(spark, quotes).rate_once()
    assert ids(tables.current_prices, "part_no") == ["AB-1", "AB-1"]
    assert ids(tables.price_range, "part_no") == ["AB-1", "AB-1", "OLD"]


def test_price_sheet_joins_sample_on_exact_keys_and_counts_all_distributors(spark):
    quotes = [
        make_quote(n, part_no=part, stock=1)
        for n, part in enumerate(["A", "B", "C", "D"])
    ]
    quotes += [
        make_quote(9, part_no="A", stock=1, manufacturer="Borg", distributor="Beta")
    ]
    tables = build_price_tables(spark, quotes)
    sample_rows = [
        ("A", "Acme", 7),
        ("b", "Acme", 5),
        ("C", "Acme", None),
        ("D", "Acme", 1),
    ]
    sample_df = create_df(
        spark, "part_no string, manufacturer string, click_count bigint", sample_rows
    )
    sheet_df = build_price_sheet(
        tables.current_prices, tables.price_range.filter("part_no <> 'D'"), sample_df
    )
    assert_same_rows(
        sheet_df.select(
            "part_no", "click_count", "number_of_carrier", "number_of_mfr", "min_price"
        ),
        [("A", 7, 2, 2, 1.0), ("C", None, 1, 1, None), ("D", 1, 1, 1, None)],
    )


def test_trimmed_tier_prices_match_brute_force(any_spark, awkward_dir):
    groups = plain.group_by_key(
        ((row["part_no"], row["manufacturer"], tier["quantity"]), tier["price"])
        for row in run_reference_sql("clean_rows", awkward_dir).to_pylist()
        for tier in row["tiers"]
        if tier and tier["price"] is not None and math.isfinite(tier["price"])
    )
    expected = [
        (*key, *plain.compute_trimmed_stats(prices)) for key, prices in groups.items()
    ]
    assert_same_rows(
        trim_tier_outliers(PriceTables.read(any_spark, awkward_dir)), expected
    )
