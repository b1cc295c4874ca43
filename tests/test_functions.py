"""Tests for the price ladder, text, date and numeric column expressions."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from quoteladder.functions import dates, ladders, numbers, text
from quoteladder.policy import Period, RatioLimits
from tests import plain
from tests.awkward import BAD_DATES, generate_edge_case_tiers
from tests.building import create_df, make_price_tiers, table
from tests.checking import assert_same_rows

TIERS_SCHEMA = "tiers array<struct<quantity: bigint, price: double>>"


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against cases of the form ``(*inputs, expected)``."""
    input_df = create_df(spark, schema, [case[:-1] for case in cases])
    assert [row[0] for row in input_df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_price_at_uses_highest_applicable_tier(spark):
    cases = [
        (make_price_tiers((10, 9.0), (1, 10.0), (100, 8.0)), 50, 9.0),
        (make_price_tiers((10, 9.0), (1, 10.0)), 5, 10.0),
        (make_price_tiers((10, 9.0)), 10, 9.0),
        (make_price_tiers((10, 9.0)), 9, ladders.NO_PRICE),
        (make_price_tiers((10, 9.0), (10, 7.0)), 10, 7.0),
        (make_price_tiers((None, 3.0), (10, 2.0)), 5, 3.0),
        (make_price_tiers((1, None)), 5, 0.0),
        (make_price_tiers(None), 0, 0.0),
        (make_price_tiers((-(2**63), 4.0)), -1, 4.0),
        (make_price_tiers((1, 1.0)), None, None),
        ([], 5, ladders.NO_PRICE),
        (None, 5, None),
    ]
    assert_expression_results(
        spark,
        f"{TIERS_SCHEMA}, q bigint",
        ladders.price_at(F.col("tiers"), F.col("q")),
        cases,
    )


def test_ladder_functions_match_reference_on_malformed_tiers(spark):
    rng = Random(3)
    cases = [
        (
            generate_edge_case_tiers(rng)
            + generate_edge_case_tiers(rng) * (case_id % 3),
            rng.randrange(-6, 300),
        )
        for case_id in range(1500)
    ]
    rows = [
        (case_id, make_price_tiers(*tiers), quantity)
        for case_id, (tiers, quantity) in enumerate(cases)
    ]
    tiers = F.col("tiers")
    actual_df = create_df(spark, f"id int, {TIERS_SCHEMA}, q bigint", rows).select(
        "id",
        ladders.price_at(tiers, F.col("q")),
        ladders.median_price(tiers),
        ladders.effective_tiers(tiers),
    )
    expected = [
        (
            case_id,
            plain.price_at(tiers, quantity),
            plain.quantile((tier and tier[1] for tier in tiers), 0.5),
            plain.effective_tiers(tiers),
        )
        for case_id, (tiers, quantity) in enumerate(cases)
    ]
    assert_same_rows(
        [(*row[:3], list(map(tuple, row[3]))) for row in actual_df.collect()], expected
    )


def test_can_order_treats_null_minimum_or_stock_as_unbounded(spark):
    is_orderable = ladders.can_order(F.col("q"), F.col("least"), F.col("stock"))
    cases = [
        (5, 5, 5, True),
        (4, 5, 9, False),
        (10, 5, 9, False),
        (7, None, None, True),
    ]
    assert_expression_results(spark, "q int, least int, stock int", is_orderable, cases)


def test_missing_value_markers_require_exact_match(spark):
    cases = [(marker, "Unspecified") for marker in (None, "", "null")]
    cases += [(value, value) for value in (" ", "NULL", "Reel")]
    assert_expression_results(
        spark, "value string", text.or_unspecified("value"), cases
    )


def test_stock_region_returns_highest_precedence_match(spark):
    cases = [
        ("Asia and AMERICAS", "Americas"),
        ("asia, europe", "Europe"),
        ("Eurasian hub", "Asia"),
        ("America", "Unspecified"),
        ("x" * 5000 + "europe", "Europe"),
        (None, "Unspecified"),
    ]
    assert_expression_results(spark, "note string", text.stock_region("note"), cases)


def test_item_key_omits_only_null_fields(spark):
    rows = [
        {"distributor": "A", "package_type": ""},
        {"distributor_item_no": "7", "date_code": "null", "min_quantity": 0},
        {"custom_date_code": "23+", "package_multiple": 5},
        {},
    ]
    keys = [
        row[0]
        for row in table(spark, "raw_quotes", rows).select(text.item_key()).collect()
    ]
    assert keys == [
        "distributorA|package=",
        "din=7|dateCode=null|minQty=0",
        "custom_dateCode=23+|multiple=5",
        "",
    ]


def test_normalize_part_number_uppercases_and_trims_spaces(spark):
    cases = [(" ab-1 ", "AB-1"), ("\tß", "\tSS"), ("  ", None), (None, None)]
    assert_expression_results(
        spark, "typed string", text.normalize_part_number("typed"), cases
    )


def test_parse_strict_date_requires_valid_date_in_exact_format(spark):
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("２０２４-01-01", None),
    ]
    cases += [(bad_date, None) for bad_date in BAD_DATES if bad_date != "2025-01-03"]
    assert_expression_results(
        spark, "day string", dates.parse_strict_date("day"), cases
    )


@pytest.mark.parametrize("last_day", [date(2024, 5, 31), date(2024, 12, 31)])
def test_date_filter_is_consistent_for_short_and_long_periods(spark, last_day):
    is_in_period = dates.is_date_in_period(
        "day", Period(2024, date(2024, 2, 1), last_day)
    ).eqNullSafe(True)
    cases = [("2024-01-31", False), ("2024-02-01", True), (f"{last_day}", True)]
    assert_expression_results(
        spark,
        "day string",
        is_in_period,
        cases + [(bad_date, False) for bad_date in BAD_DATES],
    )


def test_half_month_numbering_is_continuous_across_years(spark):
    cases = [
        (date(2024, 1, 14), 1),
        (date(2024, 1, 15), 2),
        (date(2024, 12, 31), 24),
        (date(2023, 12, 15), 0),
        (date(2023, 12, 1), -1),
    ]
    assert_expression_results(
        spark, "day date", dates.half_month_round("day", 2024), cases
    )
    assert [(day, Period.of_year(2024).round_of(day)) for day, _ in cases] == cases


def test_half_month_range_is_clamped_to_period():
    start_clamped = Period.of_year(2024).of_rounds(-3, 4)
    assert (start_clamped.first_day, start_clamped.last_day) == (
        date(2024, 1, 1),
        date(2024, 2, 29),
    )
    end_clamped = Period.up_to(date(2024, 2, 10)).of_rounds(-2, 3)
    assert (end_clamped.first_day, end_clamped.last_day) == (
        date(2023, 11, 15),
        date(2024, 2, 10),
    )


def test_two_sided_lower_limits_are_reciprocals_of_upper_limits():
    assert RatioLimits().two_sided() == RatioLimits(0.05, 20, 0.02, 50)


def test_floor_power_of_ten_is_exact_for_large_bigints(spark):
    cases = [
        (1, 1),
        (999, 100),
        (1000, 1000),
        (10**18 - 1, 10**17),
        (2**63 - 1, 10**18),
    ]
    assert_expression_results(
        spark, "q bigint", numbers.floor_power_of_ten(F.col("q")), cases
    )


def test_round_up_returns_null_on_overflow(spark):
    cases = [(10, 5, 10), (11, 5, 15), (1, 2**63 - 1, 2**63 - 1), (2**63 - 1, 2, None)]
    assert_expression_results(
        spark,
        "q bigint, step bigint",
        numbers.round_up(F.col("q"), F.col("step")),
        cases,
    )


def test_stddev_of_identical_values_is_exactly_zero(spark):
    cases = [
        ([0.1] * 7, (0.1, 0.0)),
        ([2.0], (2.0, None)),
        ([1.0, 3.0], (2.0, math.sqrt(2))),
    ]
    assert_expression_results(
        spark, "values array<double>", numbers.array_mean_stddev(F.col("values")), cases
    )
