"""Entity resolution queries for part numbers and manufacturer names."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.catalog import aliases, manufacturers
from quoteladder.demand.clicks import get_top_parts
from quoteladder.functions.text import normalize_part_number
from quoteladder.keys import PART_KEY
from quoteladder.operators.staging import stage
from quoteladder.policy import PricePolicy, SamplePolicy
from quoteladder.pricing.sheet import build_sheet_from_raw
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.tables import read_table


def part_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group part numbers that distributors treat as interchangeable, directly or transitively."""
    return aliases.alias_groups(read_table(spark, data_dir, "raw_quotes"))


def nearest_priced_substitute(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Find the nearest priced substitute for each quoted part without a current price."""
    tables = PriceTables.read(spark, data_dir, policy)
    return aliases.nearest_substitutes(tables.raw, tables.current_prices)


def manufacturer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manufacturer spelling in quotes and clicks to its canonical name."""
    quotes = read_table(spark, data_dir, "raw_quotes")
    clicks = read_table(spark, data_dir, "click_log")
    return manufacturers.resolve_names(
        quotes.select(*PART_KEY).union(clicks.select(*PART_KEY))
    )


def unified_price_sheet(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    sampling: SamplePolicy = SamplePolicy(),
) -> DataFrame:
    """Build the price sheet after canonicalizing parts and manufacturers in quotes and clicks."""
    resolved_names = stage(manufacturer_name_resolution(spark, data_dir))

    def read_canonicalized(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).withColumn(
            "part_no", normalize_part_number("part_no")
        )
        return manufacturers.with_canonical_names(df, resolved_names)

    return build_sheet_from_raw(
        read_canonicalized("raw_quotes"),
        get_top_parts(read_canonicalized("click_log"), sampling),
        policy,
    )
