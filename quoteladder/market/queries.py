"""Market comparison queries over live offers (those in the latest round)."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quoteladder.demand.categories import part_categories
from quoteladder.market import curves, distributors
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.tables import read_table


def best_price_curve(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Merge each part's price ladders into a step curve of the lowest price at every quantity."""
    return curves.best_price_curve(
        PriceTables.read(spark, data_dir, policy).live_offers
    )


def price_break_savings(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Compute each price break's discount and the break-even quantity for rounding up to it."""
    return PriceTables.read(spark, data_dir, policy).from_live_offers(
        curves.break_savings
    )


def price_curve_fit(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Fit a power-law curve per part to estimate prices at unquoted quantities."""
    return PriceTables.read(spark, data_dir, policy).from_current_prices(
        curves.fit_power_curves
    )


def distributor_scorecard(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Report how often each distributor is cheapest and how it compares with the market median."""
    offers = (
        PriceTables.read(spark, data_dir, policy).with_few_distributors().live_offers
    )
    return distributors.scorecard(offers, read_table(spark, data_dir, "distributors"))


def distributor_head_to_head(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Compare prices for each distributor pair on the parts and order sizes that both sell."""
    tables = PriceTables.read(spark, data_dir, policy).with_few_distributors()
    return distributors.head_to_head(tables.live_offers)


def supply_concentration(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Measure stock concentration per part to identify single-source risk."""
    offers = PriceTables.read(spark, data_dir, policy).live_offers
    return distributors.supply_concentration(
        offers, read_table(spark, data_dir, "distributors")
    )
