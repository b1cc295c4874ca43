"""Approximate queries that run in a single pass with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.demand.categories import part_categories
from quoteladder.operators.staging import create_scratch_folder
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sketches import catalogs, heavy, quantiles
from quoteladder.sources.sinks import store
from quoteladder.sources.tables import read_table


def approx_part_price_range(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each part's recent price range across distributors, with approximate quartiles."""
    return quantiles.part_price_range(
        PriceTables.read(spark, data_dir, policy).price_history
    )


def approx_category_price_quantiles(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Estimate the year's unit price quantiles per category and order of magnitude of quantity."""
    clean_quotes = PriceTables.read(spark, data_dir, policy).clean
    categories = part_categories(read_table(spark, data_dir, "click_log"))
    return quantiles.category_price_quantiles(clean_quotes, categories)


def approx_distributor_reach(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Store sketches and estimate distinct parts per distributor, by round and trailing window."""
    sketches = catalogs.build_reach_sketches(
        PriceTables.read(spark, data_dir, policy).clean
    )
    path = f"{output_dir or create_scratch_folder(spark, 'sketches')}/reach_summaries"
    return catalogs.estimate_reach(store(sketches, path), policy.history_rounds)


def approx_catalog_overlap(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Estimate the catalog overlap for each pair of distributors."""
    tables = PriceTables.read(spark, data_dir, policy).with_few_distributors()
    return catalogs.catalog_overlap(tables.clean)


def approx_heavy_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parts with at least 0.2% of a month's clicks, with estimated totals."""
    return heavy.find_heavy_hitters(read_table(spark, data_dir, "click_log"))
