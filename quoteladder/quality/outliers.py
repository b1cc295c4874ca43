"""Outlier detection for individual tier prices, grouped by part and quantity."""

from pyspark.sql import DataFrame

from quoteladder.keys import PART_KEY
from quoteladder.operators.bounds import (
    OutlierThresholds,
    compute_outlier_bounds,
    find_outliers,
    trim_outliers,
)
from quoteladder.pricing.tables import PriceTables
from quoteladder.pricing.tiers import explode_tiers

# Tier prices are comparable if they are for the same part and start at the same quantity.
TIER_GROUP_KEYS = (*PART_KEY, "quantity")


def compute_tier_bounds(
    tables: PriceTables, thresholds: OutlierThresholds = OutlierThresholds()
) -> DataFrame:
    """Compute statistics and outlier bounds for each group of comparable tier prices."""
    return compute_outlier_bounds(
        _get_tier_prices(tables),
        TIER_GROUP_KEYS,
        "price",
        thresholds,
        tables.crowded_parts,
    )


def find_outlier_tiers(
    tables: PriceTables, thresholds: OutlierThresholds = OutlierThresholds()
) -> DataFrame:
    """Return tiers with a finite price outside their group's bounds, and the violated bound."""
    outliers = find_outliers(
        _get_tier_prices(tables),
        TIER_GROUP_KEYS,
        "price",
        thresholds,
        tables.crowded_parts,
    )
    return outliers.selectExpr(
        *("quote_id", "tier_no", *PART_KEY, "distributor", "quantity", "price"),
        "if(price < outlier_lb, 'low', 'high') AS side",
        "if(price < outlier_lb, outlier_lb, outlier_up) AS bound",
        "median AS median_price",
    ).distinct()


def trim_tier_outliers(
    tables: PriceTables, thresholds: OutlierThresholds = OutlierThresholds()
) -> DataFrame:
    """Iteratively trim each group of tier prices until no outliers remain."""
    return trim_outliers(
        _get_tier_prices(tables),
        TIER_GROUP_KEYS,
        "price",
        thresholds,
        tables.crowded_parts,
    )


def _get_tier_prices(tables: PriceTables) -> DataFrame:
    quotes = tables.clean.select("quote_id", *PART_KEY, "distributor", "tiers")
    return explode_tiers(quotes).drop("tiers")
