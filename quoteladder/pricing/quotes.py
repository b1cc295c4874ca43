"""Normalize and validate raw quotes. Both steps are row-level and support batch and streaming."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.dates import (
    half_month_round,
    is_date_in_period,
    parse_strict_date,
)
from quoteladder.functions.text import item_key, or_unspecified, stock_region
from quoteladder.keys import ITEM_ATTRIBUTES
from quoteladder.policy import Period, PricePolicy

# Capped because some reports collect a market's distributors in one row or compute pairwise metrics.
MOST_DISTRIBUTORS = 1_000

# Conditions a quote must meet regardless of region, keyed by rejection reason.
_VALIDATION_RULES = {
    "no_url": "buy_url IS NOT NULL",
    "no_stock": "stock > 0",
    "no_tiers": "tiers IS NOT NULL AND size(tiers) > 0",
}


def normalize(raw: DataFrame, period: Period) -> DataFrame:
    """Filter quotes to the period, add round, region and item key, and fill missing attributes."""
    return describe_items(assign_markets(raw, period))


def assign_markets(raw: DataFrame, period: Period) -> DataFrame:
    """Filter quotes to the period, add round and region, and uppercase the part numbers."""
    period_quotes = raw.filter(is_date_in_period("quote_date", period))
    return period_quotes.withColumns(
        {
            "quote_date": F.col("quote_date").try_cast("date"),
            "region": stock_region("stock_indicator"),
            "part_no": F.upper("part_no"),
            "quoted_part_no": F.upper("quoted_part_no"),
        }
    ).withColumn("round", half_month_round("quote_date", period.year))


def describe_items(quotes: DataFrame) -> DataFrame:
    """Build the item key from the raw attribute values, then fill missing attributes."""
    filled_attributes = {name: or_unspecified(name) for name in ITEM_ATTRIBUTES}
    return quotes.withColumns({"item_key": item_key(), **filled_attributes})


def is_usable(excluded_regions: Sequence[str]) -> Column:
    """Return whether a normalized quote is purchasable in an allowed region. Treat null as false."""
    is_purchasable = F.expr(" AND ".join(_VALIDATION_RULES.values()))
    return is_purchasable & ~F.col("region").isin(list(excluded_regions))


def is_identified() -> Column:
    """Return whether a quote has a non-null part number, manufacturer and distributor."""
    return F.expr(
        "part_no IS NOT NULL AND manufacturer IS NOT NULL AND distributor IS NOT NULL"
    )


def clean(raw: DataFrame, policy: PricePolicy) -> DataFrame:
    """Return normalized quotes that have a purchase URL, stock and a ladder, in an allowed region."""
    return normalize(raw, policy.period).filter(is_usable(policy.excluded_regions))


def validate_distributor_count(rows: DataFrame) -> None:
    """Raise ``ValueError`` if there are more than ``MOST_DISTRIBUTORS`` distinct distributors."""
    distributors = rows.select("distributor").dropna().distinct()
    if len(distributors.take(MOST_DISTRIBUTORS + 1)) > MOST_DISTRIBUTORS:
        raise ValueError(
            f"there are over {MOST_DISTRIBUTORS} distributors; is that column broken?"
        )


def first_rejection_reason(policy: PricePolicy) -> Column:
    """Return the first check that a raw quote fails, or null if it is clean with non-null keys."""
    region = stock_region("stock_indicator")
    checks = {
        "bad_date": parse_strict_date("quote_date").isNotNull(),
        "other_year": is_date_in_period("quote_date", policy.period),
        **{
            reason: F.expr(condition) for reason, condition in _VALIDATION_RULES.items()
        },
        "excluded_region": ~region.isin(list(policy.excluded_regions)),
        "missing_key": is_identified(),
    }
    return F.coalesce(
        *(F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items())
    )


def find_latest_round(raw: DataFrame, period: Period) -> int | None:
    """Return the period's latest round with any quote, or None. Reads only the date column."""
    day = F.when(
        is_date_in_period("quote_date", period), F.col("quote_date").try_cast("date")
    )
    days = raw.select("quote_date").distinct().select(day.alias("day"))
    latest_row = days.orderBy(F.desc("day")).first()
    return (
        None
        if latest_row is None or latest_row.day is None
        else period.round_of(latest_row.day)
    )


def latest_round(raw: DataFrame, policy: PricePolicy) -> int | None:
    """Return the latest round with a clean quote, which nearly always matches ``find_latest_round``."""
    if (round_no := find_latest_round(raw, policy.period)) is None:
        return None
    if not clean(
        raw, replace(policy, period=policy.period.of_rounds(round_no, round_no))
    ).isEmpty():
        return round_no
    return clean(raw, policy).agg(F.max("round")).first()[0]
