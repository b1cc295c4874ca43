"""Estimate typical prices for unquoted parts from the prices of similar parts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.numbers import price_from_log
from quoteladder.functions.text import part_family
from quoteladder.keys import CATEGORY_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import exact_quantiles
from quoteladder.operators.staging import stage, stage_measured

# Grouping levels from coarsest to finest. The prior strength is the number of parts at which a
# group's own mean has the same weight as the estimate from its parent group.
_PRIOR_STRENGTH_BY_GROUP = {
    ("part_class",): 1.0,
    CATEGORY_KEY: 2.0,
    (*CATEGORY_KEY, "family"): 10.0,
}


def estimate_from_similar_parts(
    categories: DataFrame, offer_rounds: DataFrame
) -> DataFrame:
    """Return each categorized part's median entry price, if any, and a leave-one-out estimate.

    The estimate is the mean log price of the other parts in its family, shrunk towards the
    category, class and global means. Excluding the part itself makes the errors on quoted parts
    a fair measure of those on unquoted ones.
    """
    prices = stage(offer_rounds.select("part_no", "entry_price"))
    actual_prices = exact_quantiles(
        prices, ["part_no"], "entry_price", {"actual_price": 0.5}
    )
    hierarchy = categories.select(
        "part_no", *CATEGORY_KEY, part_family("part_no").alias("family")
    )
    aggregates = {"total": F.zeroifnull(F.sum("own")), "size": F.count("own")}
    parts, metrics = stage_measured(
        hierarchy.join(actual_prices, "part_no", "left").withColumn(
            "own", F.ln("actual_price")
        ),
        **aggregates
    )
    global_mean = _shrink_to_prior(
        F.lit(metrics["total"]), F.lit(metrics["size"]), F.lit(0.0), 1e-9
    )
    result = parts.withColumn("estimate", global_mean)
    for keys, strength in _PRIOR_STRENGTH_BY_GROUP.items():
        stats = parts.groupBy(*keys).agg(
            *(column.alias(name) for name, column in aggregates.items())
        )
        estimate = _shrink_to_prior(
            F.col("total"), F.col("size"), F.col("estimate"), strength
        )
        result = (
            skew_join(result, stats, keys)
            .withColumn("estimate", estimate)
            .drop(*aggregates)
        )
    estimated_price = price_from_log(F.col("estimate")).alias("estimated_price")
    return result.select("part_no", "actual_price", estimated_price)


def _shrink_to_prior(
    total: Column, size: Column, prior: Column, strength: float
) -> Column:
    peer_total = total - F.zeroifnull("own")
    peer_count = size - F.isnotnull("own").cast("int")
    return (peer_total + prior * strength) / (peer_count + strength)
