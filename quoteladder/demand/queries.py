"""Queries on the click log."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.demand import categories, clicks, gaps
from quoteladder.policy import PricePolicy, SamplePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.tables import read_table


def top_click_parts(
    spark: SparkSession, data_dir: str, sampling: SamplePolicy = SamplePolicy()
) -> DataFrame:
    """Return the most-clicked pairs of part number and manufacturer for one website and month."""
    return clicks.get_top_parts(read_table(spark, data_dir, "click_log"), sampling)


def category_sample(
    spark: SparkSession, data_dir: str, sampling: SamplePolicy = SamplePolicy()
) -> DataFrame:
    """Return a stratified sample of log rows, ten per class and category by default."""
    return clicks.sample_by_category(read_table(spark, data_dir, "click_log"), sampling)


def click_coverage(
    spark: SparkSession, data_dir: str, sampling: SamplePolicy = SamplePolicy()
) -> DataFrame:
    """Rank parts by clicks and compute the cumulative share of demand at each rank."""
    month_clicks = clicks.filter_clicks_by_policy(
        read_table(spark, data_dir, "click_log"), sampling
    )
    return clicks.compute_click_coverage(clicks.click_totals(month_clicks))


def top_click_turnover(
    spark: SparkSession, data_dir: str, sampling: SamplePolicy = SamplePolicy()
) -> DataFrame:
    """Return the parts that enter, stay in or leave the most-clicked sample each month."""
    return clicks.compute_top_parts_turnover(
        read_table(spark, data_dir, "click_log"), sampling
    )


def part_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent class and category for each clicked part."""
    return categories.part_categories(read_table(spark, data_dir, "click_log"))


def category_panel_prices(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    sampling: SamplePolicy = SamplePolicy(),
) -> DataFrame:
    """Return current prices for a seeded random panel of parts, ten per category by default."""
    prices = PriceTables.read(spark, data_dir, policy).current_prices
    return categories.panel_prices(part_categories(spark, data_dir), prices, sampling)


def unpriced_demand(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    sampling: SamplePolicy = SamplePolicy(),
) -> DataFrame:
    """Return clicked parts that have no current price, each with a reason code."""
    month_clicks = clicks.filter_clicks_by_policy(
        read_table(spark, data_dir, "click_log"), sampling
    )
    tables = PriceTables.read(spark, data_dir, policy)
    return gaps.find_unpriced_demand(clicks.click_totals(month_clicks), tables)
