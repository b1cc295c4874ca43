"""Ingestion queries for scraped data. ``output_dir`` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.operators.staging import create_scratch_folder
from quoteladder.policy import PricePolicy
from quoteladder.sources.archive import Archive, quote_inventory
from quoteladder.sources.responses import ingest_responses
from quoteladder.sources.tables import read_table


def quote_archive_load(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Archive raw quotes partitioned by year and month, and return a per-partition inventory."""
    archive = Archive.of_quotes(
        spark, output_dir or create_scratch_folder(spark, "quotes")
    )
    archive.load(read_table(spark, data_dir, "raw_quotes"))
    return quote_inventory(archive, policy.period.year)


def response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the scraper's JSON responses into quote rows and quarantine malformed responses."""
    responses = read_table(spark, data_dir, "scrape_responses")
    return ingest_responses(
        responses, output_dir or create_scratch_folder(spark, "responses")
    )
