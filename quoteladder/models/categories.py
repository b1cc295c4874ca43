"""Predict the class and category of unlabelled parts from their part number and manufacturers.

The model is a decision list. Each feature, such as a part family or manufacturer, maps to its most
frequent category among labelled parts. The highest-confidence matching rule sets the prediction.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.catalog.manufacturers import normalize_company_name
from quoteladder.demand.categories import part_categories
from quoteladder.functions.text import part_family, normalize_part_number
from quoteladder.keys import CATEGORY_KEY, PART_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage

# Pseudocount of misclassifications added to each feature, to down-weight rare features.
_CONFIDENCE_SMOOTHING = 1.5


def learn_rules(parts: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn the most frequent category and its ``confidence`` for each feature (``cue``)."""
    label_counts = (
        _explode_features(
            skew_join(parts, labels.select("part_no", *CATEGORY_KEY), ["part_no"])
        )
        .groupBy("cue", *CATEGORY_KEY)
        .agg(F.count("*").alias("votes"))
    )
    return label_counts.groupBy("cue").agg(
        F.min_by(
            F.struct(*CATEGORY_KEY), F.struct(-F.col("votes"), *CATEGORY_KEY)
        ).alias("category"),
        (F.max("votes") / (F.sum("votes") + _CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def apply_rules(parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Predict each part number's class and category; both are null only if ``rules`` is empty."""
    return (
        skew_join(
            _explode_features(parts).select("part_no", "cue"), rules, ["cue"], "left"
        )
        .groupBy("part_no")
        .agg(F.max(F.struct("confidence", "category")).category.alias("best"))
        .selectExpr(
            "part_no",
            "best.part_class AS predicted_class",
            "best.part_category AS predicted_category",
        )
    )


def backtest(clicks: DataFrame, raw_quotes: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on clicks before the cutoff, predict the remaining parts and join current labels."""
    raw_parts = clicks.select(*PART_KEY).union(raw_quotes.select(*PART_KEY)).distinct()
    parts = raw_parts.select(
        normalize_part_number("part_no").alias("part_no"),
        normalize_company_name("manufacturer").alias("manufacturer"),
    )
    parts = stage(parts.dropna(subset="part_no").distinct())
    labels = stage(part_categories(clicks.filter(F.col("clicked_at") < cutoff_date)))
    unlabelled = skew_join(parts, labels, ["part_no"], "anti")
    actual = part_categories(clicks).selectExpr(
        "part_no", "part_class AS actual_class", "part_category AS actual_category"
    )
    predicted = apply_rules(unlabelled, learn_rules(parts, labels))
    return actual.join(predicted, "part_no", "right")


def _explode_features(parts: DataFrame) -> DataFrame:
    family = part_family("part_no")
    manufacturer = F.col("manufacturer")
    features = F.array(
        F.lit("any part"),
        F.concat(F.lit("maker "), manufacturer),
        F.concat(F.lit("family "), family),
        F.concat(F.lit("family "), family, F.lit(" by "), manufacturer),
        F.concat(F.lit("series "), F.substring_index("part_no", "-", 1)),
    )
    return parts.withColumn("cue", F.explode(features)).filter("cue IS NOT NULL")
