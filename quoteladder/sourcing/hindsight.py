"""Point-in-time pricing of requests as of their request date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.keys import PART_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.ranges import range_join
from quoteladder.operators.staging import stage
from quoteladder.pricing.tiers import sellable_quantity_ranges
from quoteladder.sourcing.matching import (
    MATCH_KEYS,
    explode_match_keys,
    filter_valid_requests,
)

_SCRAPE_KEYS = (*MATCH_KEYS, "as_of_date")


def prices_as_of(requests: DataFrame, reasonable_quotes: DataFrame) -> DataFrame:
    """Price each valid request using its part's latest scrape on or before the request date.

    The as-of join first looks up the date in each part's array of distinct scrape dates, which is
    small (one entry per day at most), so a request is never joined to quotes from other dates.
    """
    valid_requests = filter_valid_requests(requests)
    requested_quotes = skew_join(
        reasonable_quotes,
        valid_requests.select("part_no").distinct(),
        ["part_no"],
        "semi",
    )
    columns = (
        *PART_KEY,
        "distributor",
        "quote_date AS as_of_date",
        "min_quantity",
        "stock",
        "tiers",
    )
    quotes = explode_match_keys(stage(requested_quotes.selectExpr(*columns).distinct()))

    scrape_dates = quotes.groupBy(*MATCH_KEYS).agg(
        F.collect_set("as_of_date").alias("days")
    )
    dated_requests = stage(
        skew_join(valid_requests, scrape_dates, MATCH_KEYS, "left", nulls_match=True)
        .withColumn(
            "as_of_date", F.expr("array_max(filter(days, day -> day <= request_date))")
        )
        .drop("days")
    )
    distinct_requests = (
        dated_requests.filter("as_of_date IS NOT NULL")
        .select(*_SCRAPE_KEYS, "quantity")
        .distinct()
    )
    summary = _price_distinct_requests(distinct_requests, quotes)
    return skew_join(
        dated_requests, summary, [*_SCRAPE_KEYS, "quantity"], "left", nulls_match=True
    ).select(
        *("request_id", "as_of_date"),
        F.datediff("request_date", "as_of_date").alias("age_days"),
        F.zeroifnull("n_distributors").alias("n_distributors"),
        *("min_price", "max_price"),
    )


def _price_distinct_requests(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    quantity_ranges = sellable_quantity_ranges(quotes).selectExpr(
        *(*_SCRAPE_KEYS, "distributor", "from_quantity", "to_quantity"),
        "unit_price AS min_price",
        "unit_price AS max_price",
    )
    price_aggs = [
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]
    return (
        range_join(
            requests, quantity_ranges, _SCRAPE_KEYS, price_aggs, apart=["distributor"]
        )
        .groupBy(*_SCRAPE_KEYS, "quantity")
        .agg(F.count_distinct("distributor").alias("n_distributors"), *price_aggs)
    )
