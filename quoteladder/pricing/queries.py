"""Queries for the main pricing pipeline. Those that write a table accept an ``output_dir``."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.keys import ITEM_KEY, OFFER_KEY, TERM_COLUMNS
from quoteladder.operators.staging import create_scratch_folder
from quoteladder.policy import Period, PricePolicy
from quoteladder.pricing import current, sheet, tiers
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources import sinks
from quoteladder.sources.schemas import CURRENT_PRICES
from quoteladder.sources.tables import read_table

_QUOTE_COLUMNS = ("quote_id", "round", *ITEM_KEY, *TERM_COLUMNS)


def normalized_quotes(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the period's quotes with round, region and item key, and missing attributes filled."""
    quotes = PriceTables.read(spark, data_dir, policy).normalized
    return quotes.select(
        "quote_id", "quote_date", "round", "quoted_part_no", *ITEM_KEY, *TERM_COLUMNS
    )


def clean_quotes(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return quotes that have a purchase URL, stock and a ladder, outside the excluded regions."""
    quotes = PriceTables.read(spark, data_dir, policy).clean
    return quotes.select(*_QUOTE_COLUMNS, F.size("tiers").alias("n_tiers"))


def market_levels(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the median price per part, region and round, the baseline for outlier detection."""
    return PriceTables.read(spark, data_dir, policy).levels


def call_benchmark(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Compare each distinct ladder's price level with the median for its part, region and round."""
    return PriceTables.read(spark, data_dir, policy).benchmark.drop("tiers")


def rejected_calls(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the outlier ladders in full for review, and return them without ``tiers``."""
    path = f"{output_dir or create_scratch_folder(spark, 'prices')}/rejected_calls"
    return sinks.store(PriceTables.read(spark, data_dir, policy).rejected, path).drop(
        "tiers"
    )


def reasonable_quotes(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the clean quotes that pass the outlier check. All price tables derive from these."""
    return PriceTables.read(spark, data_dir, policy).reasonable.select(
        *_QUOTE_COLUMNS, "max_call_price"
    )


def history_quotes(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return accepted quotes from recent rounds (seven by default), flagging the latest as current."""
    return PriceTables.read(spark, data_dir, policy).recent.select(
        *_QUOTE_COLUMNS, "is_current"
    )


def candidate_quantities(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the price breaks and current stock levels at which each item's history is priced."""
    return PriceTables.read(spark, data_dir, policy).candidate_quantities


def price_history(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Price each recent quote at all of its item's price breaks and current stock levels."""
    return PriceTables.read(spark, data_dir, policy).price_history


def price_range(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return price ranges by item and quantity over recent rounds (seven by default)."""
    path = f"{output_dir or create_scratch_folder(spark, 'prices')}/price_range"
    return sinks.store(PriceTables.read(spark, data_dir, policy).price_range, path)


def price_range_as_of(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    run_date: date = date(2024, 2, 14),
) -> DataFrame:
    """Return price ranges as of ``run_date``. The lookback may extend into the previous year."""
    as_of_policy = replace(policy, period=Period.up_to(run_date))
    return PriceTables.read(spark, data_dir, as_of_policy).price_range


def current_prices(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each item's latest-round prices at each price break and at full stock."""
    path = f"{output_dir or create_scratch_folder(spark, 'prices')}/current_prices"
    return sinks.store(PriceTables.read(spark, data_dir, policy).current_prices, path)


def current_vs_range(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Classify each current price against its item's historical range."""
    rating = PriceTables.read(spark, data_dir, policy).rate_once()
    return current.compare_with_range(rating.current_prices, rating.price_range)


def carrier_counts(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Count the distributors and manufacturers with a current price for each part number."""
    return PriceTables.read(spark, data_dir, policy).from_current_prices(
        sheet.carrier_counts
    )


def offer_rounds(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the latest accepted quote per offer and round."""
    tables = PriceTables.read(spark, data_dir, policy)
    return tables.offer_rounds.select(
        *(
            *OFFER_KEY,
            "round",
            "quote_id",
            "quote_date",
            "stock",
            "entry_quantity",
            "entry_price",
        ),
        (F.col("round") == F.lit(tables.latest_round)).alias("is_live"),
    )


def price_at_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quote's unit price at four order quantities and at full stock."""
    return tiers.prices_at_quantities(
        read_table(spark, data_dir, "raw_quotes"), (1, 10, 100, 1000)
    )


def ladder_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw quotes to one row per tier, with an applicability flag and an end quantity."""
    return tiers.flatten_tiers(read_table(spark, data_dir, "raw_quotes"))


def price_export(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Export the current prices as Parquet and CSV, then read back and union both exports."""
    path = f"{output_dir or create_scratch_folder(spark, 'export')}/current_prices"
    prices = PriceTables.read(spark, data_dir, policy).current_prices
    parquet, csv = (
        sinks.read_export(spark, export_path, file_format, CURRENT_PRICES).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format, export_path in sinks.export(
            prices, path, ("parquet", "csv")
        ).items()
    )
    return parquet.union(csv)
