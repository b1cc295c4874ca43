"""Main job: fully refresh the price tables and plotting sheet from a year of archived quotes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quoteladder.operators.concurrency import run_concurrently
from quoteladder.policy import PricePolicy
from quoteladder.pricing.shared import SharedRating
from quoteladder.pricing.sheet import SHEET_SCHEMA, build_price_sheet
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources import schemas, sinks
from quoteladder.sources.archive import Archive


@dataclass(frozen=True)
class PriceOutputPaths:
    """Paths of the price tables under an output folder."""

    root: str

    @property
    def rejected_calls(self) -> str:
        """Path of the price ladders quarantined for review."""
        return f"{self.root}/rejected_calls"

    @property
    def current_prices(self) -> str:
        """Path of the prices for the latest round."""
        return f"{self.root}/current_prices"

    @property
    def price_range(self) -> str:
        """Path of the price ranges for recent rounds."""
        return f"{self.root}/price_range"

    @property
    def sheet(self) -> str:
        """Path of the plotting sheet; its CSV export adds the suffix '_csv'."""
        return f"{self.root}/top_clicks_parts"


def refresh_prices(
    spark: SparkSession,
    quote_dir: str,
    year: int,
    sample_path: str,
    output_dir: str,
    policy: PricePolicy = PricePolicy(),
) -> DataFrame:
    """Rebuild all four outputs from the year's monthly partitions and return the stored sheet.

    Every output is fully overwritten and depends only on the inputs, so the job can be rerun after
    a failure at any point. ``year`` overrides the policy's period.
    """
    tables = PriceTables(
        Archive.of_quotes(spark, quote_dir).read_year(year), policy.for_year(year)
    )
    rating = tables.rate_once(whole_period=True)
    output_paths = PriceOutputPaths(output_dir)
    run_concurrently(
        spark,
        lambda: sinks.store(rating.rejected, output_paths.rejected_calls),
        lambda: write_price_tables(rating, output_paths),
    )
    return write_sheet(spark, sample_path, output_dir)


def write_price_tables(rating: SharedRating, output_paths: PriceOutputPaths) -> None:
    """Overwrite the stored price ranges and current prices."""
    run_concurrently(
        rating.spark,
        lambda: sinks.store(rating.price_range, output_paths.price_range),
        lambda: sinks.store(rating.current_prices, output_paths.current_prices),
    )


def write_sheet(spark: SparkSession, sample_path: str, output_dir: str) -> DataFrame:
    """Build the plotting sheet from stored tables only, export it and read it back from CSV."""
    output_paths = PriceOutputPaths(output_dir)
    sheet = build_price_sheet(
        sinks.read_committed(
            spark, output_paths.current_prices, schemas.CURRENT_PRICES
        ),
        sinks.read_committed(spark, output_paths.price_range, schemas.PRICE_RANGE),
        sinks.read_committed(spark, sample_path, schemas.TOP_CLICK_PARTS),
    )
    sinks.export(sheet, output_paths.sheet, ["csv"])
    return read_sheet(spark, output_dir)


def read_sheet(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the plotting sheet from its CSV export using the original schema."""
    return sinks.read_export(
        spark, sinks.csv_path(PriceOutputPaths(output_dir).sheet), "csv", SHEET_SCHEMA
    )
