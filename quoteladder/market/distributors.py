"""Distributor metrics: price scorecards, pairwise comparisons and supply concentration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.numbers import geometric_mean, quantile_of_sorted
from quoteladder.functions.text import UNSPECIFIED
from quoteladder.keys import PART_KEY
from quoteladder.market.prices import ORDER, distributor_prices
from quoteladder.market.rivals import aggregate_competitor_pairs
from quoteladder.operators.grouping import sort_aggregate
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage
from quoteladder.policy import STANDARD_QUANTITIES


def scorecard(offers: DataFrame, distributor_dim: DataFrame) -> DataFrame:
    """Summarize price rankings per distributor and order size in markets with a competitor."""
    sellers = F.expr(
        "sort_array(collect_list(struct(unit_price, distributor))) AS sellers"
    )
    prices = F.col("sellers.unit_price")
    scores = (
        sort_aggregate(distributor_prices(offers), ORDER, sellers)
        .filter("size(sellers) > 1")
        .withColumns(
            {"min_price": prices[0], "median_price": quantile_of_sorted(prices, 0.5)}
        )
        .select("*", F.inline("sellers"))
        .groupBy("distributor", "quantity")
        .agg(
            F.count("*").alias("n_markets"),
            F.expr("count_if(unit_price = min_price) AS n_cheapest"),
            F.expr("count_if(unit_price > median_price) AS n_above_median"),
            geometric_mean(F.expr("unit_price / median_price")).alias("price_index"),
        )
    )
    return skew_join(scores, distributor_dim, ["distributor"], "left").select(
        *("distributor", "quantity"),
        F.coalesce("sales_channel", F.lit(UNSPECIFIED)).alias("sales_channel"),
        *("n_markets", "n_cheapest", "n_above_median", "price_index"),
    )


def head_to_head(
    offers: DataFrame, quantities: Sequence[int] = STANDARD_QUANTITIES
) -> DataFrame:
    """Compare prices for each distributor pair on the parts and order sizes that both sell."""
    min_prices = (
        F.min(F.when(F.col("quantity") == q, F.col("unit_price"))) for q in quantities
    )
    prices = (
        distributor_prices(offers, quantities)
        .groupBy(*PART_KEY, "distributor")
        .agg(F.array(*min_prices).alias("prices"))
    )
    return aggregate_competitor_pairs(prices, PART_KEY).selectExpr(
        *("distributor_a", "distributor_b", "n_contests"),
        "n_markets AS n_parts",
        *("a_cheaper", "b_cheaper"),
        "n_contests - a_cheaper - b_cheaper AS n_equal",
        "exp(log_gap / n_contests) AS price_ratio",
    )


def supply_concentration(offers: DataFrame, distributor_dim: DataFrame) -> DataFrame:
    """Compute the top distributor and stock concentration (Herfindahl index) per part number.

    A distributor's offers may share inventory, so their maximum stock is used instead of the sum.
    """
    stock = stage(
        offers.groupBy(*PART_KEY, "distributor").agg(F.max("stock").alias("stock"))
    )
    mfr_counts = stock.groupBy("part_no").agg(
        F.count_distinct("manufacturer").alias("number_of_mfr")
    )
    distributor_stock = stock.groupBy("part_no", "distributor").agg(
        F.max("stock").alias("holding")
    )
    supply = (
        skew_join(distributor_stock, distributor_dim, ["distributor"], "left")
        .groupBy("part_no")
        .agg(
            F.count("*").alias("number_of_carrier"),
            F.sum("holding").alias("total_stock"),
            F.expr("min(struct(-holding, distributor)).distributor AS top_distributor"),
            F.expr("max(holding) / sum(holding) AS top_share"),
            F.expr("sum(pow(holding, 2)) / pow(sum(holding), 2) AS concentration"),
            F.expr(
                "sum(if(sales_channel = 'authorized', holding, 0)) AS authorized_stock"
            ),
        )
    )
    return skew_join(supply, mfr_counts, ["part_no"]).select(
        *("part_no", "number_of_carrier", "number_of_mfr", "total_stock"),
        *("top_distributor", "top_share", "concentration", "authorized_stock"),
    )
