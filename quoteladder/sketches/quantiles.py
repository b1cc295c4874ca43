"""Single-pass approximate price quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.demand.categories import with_category
from quoteladder.functions.ladders import effective_tiers
from quoteladder.functions.numbers import floor_power_of_ten
from quoteladder.keys import CATEGORY_KEY, PART_KEY
from quoteladder.operators.quantiles import quartile_fractions


def part_price_range(price_history: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Compute exact min/max and approximate quartiles per part and quantity across distributors."""
    min_max = F.min("price").alias("min_price"), F.max("price").alias("max_price")
    return _approx_price_quantiles(
        price_history,
        [*PART_KEY, "quantity"],
        quartile_fractions("_price"),
        rank_error,
        *min_max,
    )


def category_price_quantiles(
    clean_quotes: DataFrame, categories: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p5, p50 and p95 tier prices per category and order of magnitude of quantity."""
    tiers = (
        with_category(clean_quotes.select("part_no", "tiers"), categories)
        .select(*CATEGORY_KEY, F.inline(effective_tiers(F.col("tiers"))))
        .withColumn("quantity_decade", floor_power_of_ten(F.col("quantity")))
    )
    fractions = {"p05_price": 0.05, "median_price": 0.5, "p95_price": 0.95}
    return _approx_price_quantiles(
        tiers, [*CATEGORY_KEY, "quantity_decade"], fractions, rank_error
    )


def _approx_price_quantiles(
    prices: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    rank_error: float,
    *aggregates: Column,
) -> DataFrame:
    estimates = F.percentile_approx(
        "price", list(fractions.values()), round(1 / rank_error)
    )
    return (
        prices.groupBy(*keys)
        .agg(F.count("*").alias("n_prices"), *aggregates, estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(fractions)}
        )
        .drop("estimates")
    )
