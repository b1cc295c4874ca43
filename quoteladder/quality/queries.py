"""Data quality queries for scraped quotes."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.operators.staging import create_scratch_folder
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.quality import defects, funnel, limits, outliers
from quoteladder.sources.tables import read_table


def outlier_bounds(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Compute robust and classical outlier bounds for tier prices, per part and quantity."""
    return outliers.compute_tier_bounds(PriceTables.read(spark, data_dir, policy))


def outlier_prices(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the tier prices outside the outlier bounds for their part and quantity."""
    return outliers.find_outlier_tiers(PriceTables.read(spark, data_dir, policy))


def iterated_outlier_trim(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Iteratively trim tier prices per part and quantity until no outliers remain."""
    return outliers.trim_tier_outliers(PriceTables.read(spark, data_dir, policy))


def two_sided_call_verdicts(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return each ladder's verdict under the policy limits and with low outliers also rejected."""
    benchmark = PriceTables.read(spark, data_dir, policy).benchmark
    return limits.two_sided_verdicts(benchmark, policy.limits)


def outlier_limit_sweep(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Count the rejected ladders and affected parts and distributors per pair of ratio limits."""
    return limits.sweep_limits(
        PriceTables.read(spark, data_dir, policy).benchmark, policy.limits
    )


def screening_funnel(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Count quotes by distributor and screening outcome, and quarantine dropped rows for review."""
    return funnel.screening_funnel(
        PriceTables.read(spark, data_dir, policy),
        read_table(spark, data_dir, "distributors"),
        f"{output_dir or create_scratch_folder(spark, 'funnel')}/dropped_quotes",
    )


def ladder_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quotes whose ladder is unsorted, ambiguous, incomplete or rising in price."""
    return defects.find_defective_ladders(read_table(spark, data_dir, "raw_quotes"))
