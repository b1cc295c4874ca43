"""Input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.sources import schemas

INPUT_TABLES = {
    "raw_quotes": schemas.RAW_QUOTES,
    "click_log": schemas.CLICK_LOG,
    "price_requests": schemas.PRICE_REQUESTS,
    "scrape_responses": schemas.SCRAPE_RESPONSES,
    "distributors": schemas.DISTRIBUTORS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
