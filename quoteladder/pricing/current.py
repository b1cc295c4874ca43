"""Current prices for each item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.ladders import can_order, price_at
from quoteladder.keys import ITEM_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.sources.schemas import CURRENT_PRICES


def current_prices(reasonable: DataFrame) -> DataFrame:
    """Return the distinct prices of one round's quotes at each price break and at full stock."""
    return (
        reasonable.select("*", F.inline(_price_points()))
        .filter(_is_purchasable(F.col("quantity"), F.col("price")))
        .selectExpr(*CURRENT_PRICES.names)
        .distinct()
    )


def has_current_price() -> Column:
    """Return whether a quote produces at least one row in ``current_prices``."""
    return F.exists(
        _price_points(), lambda point: _is_purchasable(point.quantity, point.price)
    )


def compare_with_range(current: DataFrame, ranges: DataFrame) -> DataFrame:
    """Classify each current price against the historical range for its item and quantity."""
    prices = current.select(*ITEM_KEY, "quantity", "price").distinct()
    return skew_join(prices, ranges, [*ITEM_KEY, "quantity"], "left").selectExpr(
        *prices.columns,
        """CASE WHEN median_price IS NULL THEN 'no_range'
                WHEN price < q1_price THEN 'low'
                WHEN price > q3_price THEN 'high'
                WHEN min_price = max_price THEN 'steady'
                ELSE 'usual' END AS verdict""",
        "median_price",
        "price / median_price AS price_to_median",
    )


def _price_points() -> Column:
    stock = F.col("stock")
    full_stock_point = F.struct(
        stock.alias("quantity"), price_at(F.col("tiers"), stock).alias("price")
    )
    return F.concat("tiers", F.array(full_stock_point))


def _is_purchasable(quantity: Column, price: Column) -> Column:
    return (
        can_order(quantity, F.col("min_quantity"), F.col("stock"))
        & (price > 0)
        & (quantity > 0)
    )
