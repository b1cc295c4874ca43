"""Price-quantity curves: best market price, power-law fits and price break savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.functions.ladders import effective_tiers, array_tail
from quoteladder.keys import PART_KEY
from quoteladder.operators.ranges import range_join
from quoteladder.operators.staging import stage
from quoteladder.pricing.tiers import sellable_quantity_ranges


def best_price_curve(offers: DataFrame) -> DataFrame:
    """Return each part's maximal contiguous quantity ranges with the same lowest unit price.

    The best price can change only where an offer's price range starts or ends, so it is evaluated
    only on either side of each boundary, regardless of how wide the ranges are.
    """
    sellable = sellable_quantity_ranges(offers).select(
        *PART_KEY, "from_quantity", "to_quantity", "unit_price"
    )
    ranges = stage(sellable)
    # Boundary b lies between quantities b and b + 1.
    boundaries = ranges.selectExpr(
        *PART_KEY, "explode(array(from_quantity - 1, to_quantity)) AS border"
    )
    boundary_quantities = stage(
        boundaries.distinct()
        .selectExpr("*", "explode(array(border, try_add(border, 1))) AS quantity")
        .filter("quantity > 0")
    )
    price_changes = (
        range_join(
            boundary_quantities,
            ranges,
            PART_KEY,
            [F.min("unit_price").alias("unit_price")],
        )
        .groupBy(*PART_KEY, "border")
        .agg(
            F.expr("min(unit_price) FILTER (WHERE quantity = border) AS below"),
            F.expr("min(unit_price) FILTER (WHERE quantity > border) AS above"),
        )
        .filter("below IS DISTINCT FROM above")
    )
    # Range starts and ends alternate for a given price, so lead() pairs each start with its end.
    endpoints = price_changes.selectExpr(
        *PART_KEY,
        "border",
        "stack(2, above, true, below, false) AS (unit_price, begins)",
    ).filter("unit_price IS NOT NULL")
    price_window = Window.partitionBy(*PART_KEY, "unit_price").orderBy("border")
    return (
        endpoints.withColumn("to_quantity", F.lead("border").over(price_window))
        .filter("begins")
        .selectExpr(
            *PART_KEY, "border + 1 AS from_quantity", "to_quantity", "unit_price"
        )
    )


def break_savings(offers: DataFrame) -> DataFrame:
    """Compute each price break's discount and the break-even quantity for rounding up to it."""
    ladder = F.col("ladder")
    breaks = F.arrays_zip(array_tail(ladder).alias("tier"), ladder.alias("previous"))
    return (
        offers.withColumn("ladder", effective_tiers(F.col("tiers")))
        .select("*", F.inline(breaks))
        .filter("tier IS NOT NULL")
        .select("*", "tier.*")
        .withColumn("step_ratio", F.expr("price / previous.price"))
        .selectExpr(
            *("quote_id", "quantity", *PART_KEY, "distributor", "price", "step_ratio"),
            "price / ladder[0].price AS entry_ratio",
            """if(price < previous.price, greatest(previous.quantity, quantity * step_ratio), NULL)
               AS break_even_quantity""",
            "quantity <= stock AS in_stock",
        )
    )


def fit_power_curves(prices: DataFrame) -> DataFrame:
    """Fit a log-log least-squares regression of current price on quantity for each part.

    ``unit_price`` is the fitted price at quantity 1, and ``tenfold_factor`` is the price
    multiplier for each tenfold increase in quantity.
    """
    points = prices.select(*PART_KEY, "distributor", "quantity", "price").distinct()
    fits = points.groupBy(*PART_KEY).agg(
        F.count("*").alias("n_points"),
        F.min("quantity").alias("low_quantity"),
        F.max("quantity").alias("high_quantity"),
        F.expr("exp(regr_intercept(ln(price), ln(quantity))) AS unit_price"),
        F.expr(
            "if(min(price) = max(price), 0, regr_slope(ln(price), ln(quantity))) AS slope"
        ),
    )
    return (
        fits.filter("low_quantity < high_quantity")
        .withColumn("tenfold_factor", F.pow(10.0, "slope"))
        .drop("slope")
    )
