"""Flatten price ladders into tiers, quantity ranges or prices at given order sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.ladders import (
    can_order,
    effective_tiers,
    sort_tiers,
    price_at,
    array_tail,
)
from quoteladder.operators.columns import with_columns_evaluated_once


def explode_tiers(quotes: DataFrame) -> DataFrame:
    """Explode to one row per tier, adding ``tier_no`` (1-based), ``quantity`` and ``price``.

    Quotes with a null or empty ladder produce no rows.
    """
    tiers = quotes.select("*", F.posexplode("tiers").alias("_index", "_tier"))
    return tiers.select(
        *quotes.columns, (F.col("_index") + 1).alias("tier_no"), "_tier.*"
    )


def flatten_tiers(quotes: DataFrame) -> DataFrame:
    """Return one row per quote and tier, with an ``is_effective`` flag and the next price break."""
    ladders = quotes.select("quote_id", "tiers").dropDuplicates(["quote_id"])
    with_breaks = ladders.withColumns(
        {
            "breaks": effective_tiers(F.col("tiers")).quantity,
            "backwards": F.reverse("tiers.quantity"),
        }
    )
    is_last = "array_position(backwards, quantity) = size(backwards) - tier_no + 1"
    break_position = F.expr(f"if({is_last}, int(array_position(breaks, quantity)), 0)")
    return (
        explode_tiers(with_breaks)
        .withColumn("place", break_position)
        .selectExpr(
            *("quote_id", "tier_no", "quantity", "price"),
            "place > 0 AS is_effective",
            "if(place > 0, get(breaks, place), NULL) AS next_quantity",
        )
    )


def prices_at_quantities(quotes: DataFrame, quantities: Sequence[int]) -> DataFrame:
    """Return each quote's unit price at the given order sizes and at full stock, as columns."""
    sizes = {**{size: F.lit(size) for size in quantities}, "stock": F.col("stock")}
    tiers = F.col("tiers")
    prices = (
        price_at(tiers, size).alias(f"price_at_{name}") for name, size in sizes.items()
    )
    return quotes.select("quote_id", *prices)


def price_orders(orders: DataFrame) -> DataFrame:
    """Filter (quote, ``quantity``) rows to sellable quantities and add the unit ``price``.

    A quantity is sellable if it is between the minimum order and the stock and priced above zero.
    """
    quantity = F.col("quantity")
    orderable = orders.filter(
        can_order(quantity, F.col("min_quantity"), F.col("stock"))
    )
    return with_columns_evaluated_once(
        orderable, price=price_at(F.col("tiers"), quantity)
    ).filter("price > 0")


def sellable_quantity_ranges(quotes: DataFrame, lowest: int | None = 1) -> DataFrame:
    """Return each quote's sellable quantity ranges from ``lowest`` up, with their ``unit_price``.

    ``from_quantity`` and ``to_quantity`` are both inclusive, and ranges do not overlap.
    """
    ladder = F.col("_ladder")
    adjacent_tiers = F.arrays_zip(
        ladder.alias("tier"), array_tail(ladder).alias("next")
    )
    start, next_start = (
        f"coalesce(_pair.{field}.quantity, 0)" for field in ("tier", "next")
    )
    return (
        quotes.withColumns(
            {"_ladder": sort_tiers(F.col("tiers")), "_lowest": F.lit(lowest)}
        )
        .withColumn("_top", F.size(ladder) - 1)
        .select("*", F.posexplode(adjacent_tiers).alias("_index", "_pair"))
        .selectExpr(
            *quotes.columns,
            f"greatest({start}, min_quantity, _lowest) AS from_quantity",
            f"""if(_index = _top OR {next_start} > stock, stock, try_subtract({next_start}, 1))
                AS to_quantity""",
            "_pair.tier.price AS unit_price",
        )
        .filter("from_quantity <= to_quantity AND unit_price > 0")
    )
