"""Product categories. The click log is the only source, and its rows can conflict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.text import UNSPECIFIED, normalize_part_number
from quoteladder.keys import CATEGORY_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.ranking import top_per_group
from quoteladder.operators.staging import stage
from quoteladder.policy import SamplePolicy
from quoteladder.pricing.sheet import carrier_counts


def part_categories(clicks: DataFrame) -> DataFrame:
    """Return the most frequent class and category for each part number in the click log."""
    votes = (
        clicks.select(
            "log_id", normalize_part_number("part_no").alias("part_no"), *CATEGORY_KEY
        )
        .dropna()
        .groupBy("part_no", *CATEGORY_KEY)
        .agg(F.count_distinct("log_id").alias("votes"))
    )
    return (
        votes.groupBy("part_no")
        .agg(
            F.min_by(
                F.struct(*CATEGORY_KEY), F.struct(-F.col("votes"), *CATEGORY_KEY)
            ).alias("winner"),
            F.sum("votes").alias("n_rows"),
            F.max("votes").alias("n_agreeing"),
        )
        .select("part_no", "winner.*", "n_rows", "n_agreeing")
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the class and category of each row's part number, defaulting to 'Unspecified'."""
    lookup = categories.select("part_no", *CATEGORY_KEY)
    return skew_join(df, lookup, ["part_no"], "left").fillna(
        UNSPECIFIED, list(CATEGORY_KEY)
    )


def panel_prices(
    categories: DataFrame, prices: DataFrame, sampling: SamplePolicy
) -> DataFrame:
    """Return carrier counts and min/max current prices for a random panel of parts per category.

    Sampling uses a seeded hash of the part number, so the panel is deterministic across runs.
    """
    sample_hash = F.md5(F.concat(F.lit(f"{sampling.seed}:"), "part_no"))
    candidates = categories.select("part_no", *CATEGORY_KEY, sample_hash.alias("draw"))
    sampled = top_per_group(
        candidates, CATEGORY_KEY, ["draw", "part_no"], sampling.per_category
    )
    panel = stage(sampled.select("part_no", *CATEGORY_KEY))
    summary = carrier_counts(
        skew_join(prices, panel, ["part_no"], "semi"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    panel_with_prices = skew_join(panel, summary, ["part_no"], "left")
    return panel_with_prices.fillna(0, ["number_of_carrier", "number_of_mfr"])
