"""Interchangeable part numbers.

Two part numbers are linked when a distributor quotes one in response to a request for the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.text import normalize_part_number
from quoteladder.operators.graphs import connected_components, find_nearest_sources
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage


def alias_groups(raw_quotes: DataFrame) -> DataFrame:
    """Return each part number with its connected component's minimum part number and size."""
    edges = _answers(raw_quotes)
    nodes = edges.selectExpr("explode(array(a, b)) AS node").dropna().distinct()
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    components_with_size = skew_join(components, sizes, ["component"])
    return nodes.join(components_with_size, "node", "left").selectExpr(
        "node AS part_no",
        "coalesce(component, node) AS group_part_no",
        "coalesce(size, 1) AS group_size",
    )


def nearest_substitutes(raw_quotes: DataFrame, current_prices: DataFrame) -> DataFrame:
    """Find the nearest priced substitute, by hop count, for each requested part with no price."""
    edges = _answers(raw_quotes)
    prices = stage(
        current_prices.groupBy(F.col("part_no").alias("source")).agg(
            F.min("price").alias("price")
        )
    )
    nearest = find_nearest_sources(
        edges.filter("a <> b"), prices.selectExpr("source AS node")
    )
    requested_parts = edges.selectExpr("a AS node").dropna().distinct()
    return (
        requested_parts.join(skew_join(nearest, prices, ["source"]), "node", "left")
        .filter("hops IS DISTINCT FROM 0")
        .selectExpr(
            "node AS part_no",
            "hops",
            "source AS substitute_part_no",
            "price AS substitute_price",
        )
    )


def _answers(raw_quotes: DataFrame) -> DataFrame:
    """Return distinct pairs of requested (a) and quoted (b) part numbers; either may be null."""
    pairs = raw_quotes.select(
        normalize_part_number("part_no").alias("a"),
        normalize_part_number("quoted_part_no").alias("b"),
    )
    return stage(pairs.distinct())
