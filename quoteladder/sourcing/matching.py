"""Join keys and helpers for matching quotes to requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.text import normalize_part_number

# Requests match on part number and manufacturer; a null manufacturer matches any.
MATCH_KEYS = ("part_no", "wanted_manufacturer")

# Requests are deduplicated on these keys so that each combination is priced only once.
REQUEST_KEYS = (*MATCH_KEYS, "quantity")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a part number and a positive quantity, adding ``request_date``."""
    return requests.select(
        "request_id",
        "list_id",
        F.to_date("requested_at").alias("request_date"),
        normalize_part_number("part_no").alias("part_no"),
        F.col("manufacturer").alias("wanted_manufacturer"),
        "quantity",
    ).filter("part_no IS NOT NULL AND quantity > 0")


def explode_match_keys(quotes: DataFrame) -> DataFrame:
    """Emit each quote under its manufacturer and the null wildcard, so matching is an equi-join."""
    manufacturer_keys = F.expr("array_distinct(array(manufacturer, NULL))")
    return quotes.withColumn("wanted_manufacturer", F.explode(manufacturer_keys))
