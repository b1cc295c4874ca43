"""Queries that price buyers' requests."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.tables import read_table
from quoteladder.sourcing import baskets, hindsight, orders


def request_best_offer(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each request's cheapest live offer by total cost, given minimums, multiples and stock."""
    offers = PriceTables.read(spark, data_dir, policy).live_offers
    return orders.best_offers(read_table(spark, data_dir, "price_requests"), offers)


def request_overbuy_savings(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the requests that cost less when ordered up to a price break, with the savings."""
    offers = PriceTables.read(spark, data_dir, policy).live_offers
    return orders.overbuy_savings(read_table(spark, data_dir, "price_requests"), offers)


def request_price_as_of(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Price each request as of its request date, using the latest scrape up to that day."""
    quotes = PriceTables.read(spark, data_dir, policy).reasonable
    return hindsight.prices_as_of(read_table(spark, data_dir, "price_requests"), quotes)


def request_split_fill(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Split requests that exceed any one distributor's stock across several, and report shortfalls."""
    offers = PriceTables.read(spark, data_dir, policy).live_offers
    return orders.split_fills(read_table(spark, data_dir, "price_requests"), offers)


def list_distributor_costs(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Compare each shopping list's cost per distributor with buying each line at its lowest cost."""
    offers = PriceTables.read(spark, data_dir, policy).live_offers
    return orders.list_costs(read_table(spark, data_dir, "price_requests"), offers)


def list_order_plan(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    fee: float = baskets.DEFAULT_ORDER_FEE,
) -> DataFrame:
    """Choose a distributor for each list line, given a shipping fee per additional distributor."""
    offers = (
        PriceTables.read(spark, data_dir, policy).with_few_distributors().live_offers
    )
    requests = read_table(spark, data_dir, "price_requests")
    return baskets.optimize_order_plans(
        requests, orders.line_costs(requests, offers), fee
    )
