"""Approximate distinct part counts and catalog overlap for distributors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.operators.joins import skew_join
from quoteladder.operators.running import with_row_number
from quoteladder.operators.staging import stage

# With 2 ** 14 registers or entries, both HLL and theta sketches have a standard error below 1%.
SKETCH_SIZE_LOG2 = 14


def build_reach_sketches(clean_quotes: DataFrame) -> DataFrame:
    """Compute the quote count and a HyperLogLog sketch of parts per distributor and round."""
    return (
        clean_quotes.dropna(subset=["distributor", "part_no"])
        .groupBy("distributor", "round")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(_part_hash(), SKETCH_SIZE_LOG2).alias("parts"),
        )
    )


def estimate_reach(sketches: DataFrame, n_rounds: int) -> DataFrame:
    """Estimate distinct parts per round and over a trailing window, using only the sketches."""
    trailing = (
        Window.partitionBy("distributor").orderBy("round").rangeBetween(1 - n_rounds, 0)
    )
    return sketches.select(
        *("distributor", "round", "n_rows"),
        F.hll_sketch_estimate("parts").alias("approx_parts"),
        F.hll_sketch_estimate(F.hll_union_agg("parts").over(trailing)).alias(
            "approx_parts_trailing"
        ),
    )


def catalog_overlap(clean_quotes: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity and union size for each pair of distributor catalogs.

    Avoids a part-level self-join: each catalog is aggregated into one theta sketch, and the
    sketches are joined only once per output row.
    """
    catalogs = (
        clean_quotes.dropna(subset=["distributor", "part_no"])
        .groupBy("distributor")
        .agg(F.theta_sketch_agg(_part_hash(), SKETCH_SIZE_LOG2).alias("parts"))
    )
    numbered = with_row_number(stage(catalogs), [], ["distributor"], "number")
    catalogs_a = numbered.selectExpr(
        "number", "distributor AS distributor_a", "parts AS parts_a"
    )
    catalogs_b = numbered.filter("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number",
        "distributor AS distributor_b",
        "parts AS parts_b",
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("parts_a", "parts_b", SKETCH_SIZE_LOG2)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("parts_a", "parts_b")
    )
    return skew_join(catalogs_b, catalogs_a, ["number"], "left").select(
        *("distributor_a", "distributor_b"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("approx_overlap"),
        union_size.alias("approx_union"),
    )


def _part_hash() -> Column:
    """Hash the part number, since the sketches would otherwise ignore empty strings."""
    return F.xxhash64("part_no")
