"""Queries that track offer trends across the rounds of a year."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.demand.categories import part_categories
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.tables import read_table
from quoteladder.trends import churn, lead, prices, stock


def price_changes(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each offer's price changes between consecutive observed rounds, by quantity."""
    return PriceTables.read(spark, data_dir, policy).from_offer_rounds(
        prices.price_changes
    )


def offer_price_series(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each offer's forward-filled entry price series with rolling statistics."""
    tables = PriceTables.read(spark, data_dir, policy)
    return tables.from_offer_rounds(
        lambda offers: prices.price_series(
            offers, tables.latest_round, policy.history_rounds
        )
    )


def category_price_index(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Compute a chained price index per category from offers observed in consecutive rounds."""
    offers = PriceTables.read(spark, data_dir, policy).offer_rounds
    return prices.category_index(
        offers, part_categories(read_table(spark, data_dir, "click_log"))
    )


def demand_price_lead(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Estimate each category's price response to click changes at lags of up to three rounds."""
    clicks = read_table(spark, data_dir, "click_log")
    moves = PriceTables.read(spark, data_dir, policy).from_offer_rounds(
        prices.price_moves
    )
    return lead.estimate_lagged_price_response(
        lead.compute_demand_changes(clicks, policy.period),
        moves,
        part_categories(clicks),
    )


def stock_out_spells(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each offer's out-of-stock periods and their restock dates."""
    return stock.stock_out_spells(PriceTables.read(spark, data_dir, policy).normalized)


def stock_movements(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return distributor stock inflows and outflows per part and round."""
    levels = stock.stock_levels(PriceTables.read(spark, data_dir, policy).normalized)
    return stock.stock_movements(levels)


def offer_churn(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Count new, retained, returning and churned offers per distributor and round."""
    tables = PriceTables.read(spark, data_dir, policy)
    return churn.offer_churn(tables.reasonable, tables.latest_round)
