"""Stock trends, computed from quotes in all regions, including out-of-stock quotes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.keys import OFFER_KEY, PART_KEY
from quoteladder.operators.ranking import last_per_group
from quoteladder.pricing.offers import RECENCY_COLUMNS
from quoteladder.pricing.quotes import is_identified


def stock_out_spells(normalized: DataFrame) -> DataFrame:
    """Return each offer's runs of out-of-stock daily readings and the restocks that ended them."""
    readings = (
        normalized.filter(is_identified() & F.isnotnull("stock"))
        .groupBy(*OFFER_KEY, "quote_date")
        .agg(F.max_by("stock", "quote_id").alias("stock"))
    )
    # Gaps and islands: a stockout and its restock share the same count of prior in-stock readings.
    history_window = Window.partitionBy(*OFFER_KEY).orderBy("quote_date")
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        readings.withColumn(
            "spell", F.count_if(F.col("stock") > 0).over(preceding_window)
        )
        .groupBy(*OFFER_KEY, "spell")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.expr("max(quote_date) FILTER (WHERE stock <= 0) AS last_date"),
            F.expr("count_if(stock <= 0) AS n_readings"),
            F.expr("max(quote_date) FILTER (WHERE stock > 0) AS restock_date"),
            F.expr("max(stock) FILTER (WHERE stock > 0) AS restock_level"),
        )
        .filter("n_readings > 0")
        .withColumn("days_out", F.datediff("restock_date", "first_date"))
        .drop("spell")
    )


def stock_levels(normalized: DataFrame) -> DataFrame:
    """Return the latest known ``stock`` for each offer and round with a valid reading."""
    valid_quotes = normalized.filter(is_identified() & (F.col("stock") >= 0))
    readings = valid_quotes.select(*OFFER_KEY, "round", *RECENCY_COLUMNS, "stock")
    return last_per_group(readings, [*OFFER_KEY, "round"], RECENCY_COLUMNS).drop(
        *RECENCY_COLUMNS
    )


def stock_movements(levels: DataFrame) -> DataFrame:
    """Sum stock per part and round, with inflows and outflows since each offer's prior reading."""
    previous_stock = F.lag("stock").over(
        Window.partitionBy(*OFFER_KEY).orderBy("round")
    )
    return (
        levels.withColumn("change", F.col("stock") - previous_stock)
        .groupBy(*PART_KEY, "round")
        .agg(
            F.count("*").alias("n_offers"),
            F.expr("count_if(stock = 0) AS n_empty"),
            F.sum("stock").alias("total_stock"),
            F.expr("sum(greatest(-change, 0)) AS units_out"),
            F.expr("sum(greatest(change, 0)) AS units_in"),
        )
    )
