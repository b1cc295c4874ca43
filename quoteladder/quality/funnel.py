"""Screening funnel: raw quote counts by outcome, with dropped rows quarantined."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.keys import CALL_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage
from quoteladder.pricing import calls, quotes
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.sinks import store

_FUNNEL_COLUMNS = ("quote_id", "distributor", "outcome")


def screening_funnel(
    tables: PriceTables, distributors: DataFrame, quarantine_path: str
) -> DataFrame:
    """Count each distributor's rows by ``outcome``: the first rejection reason, or 'kept'.

    Dropped rows are written to ``quarantine_path`` in raw form, with their outcome, for review.
    """
    classified = stage(_classify_valid_quotes(tables))
    validated = tables.raw.withColumn(
        "outcome", quotes.first_rejection_reason(tables.policy)
    )
    rejected = classified.filter("outcome <> 'kept'").select("scraped.*", "outcome")
    dropped = store(
        validated.filter("outcome IS NOT NULL").unionByName(rejected), quarantine_path
    )
    counts = (
        dropped.select(*_FUNNEL_COLUMNS)
        .union(classified.filter("outcome = 'kept'").select(*_FUNNEL_COLUMNS))
        .groupBy("distributor", "outcome")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("quote_id").alias("n_quotes")
        )
    )
    known_distributors = distributors.select("distributor", F.lit(True).alias("listed"))
    return skew_join(counts, known_distributors, ["distributor"], "left").select(
        *counts.columns,
        (
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("distributor"))
        ).alias("share"),
        F.isnotnull("listed").alias("in_directory"),
    )


def _classify_valid_quotes(tables: PriceTables) -> DataFrame:
    """Classify quotes that pass row-level validation by comparing them with their market.

    The raw row is carried in the ``scraped`` struct to avoid joining rejects back to raw quotes.
    """
    limits = tables.policy.limits
    clean = quotes.clean(tables.raw.withColumn("scraped", F.struct("*")), tables.policy)
    rated = calls.rate_quotes(
        clean.select("quote_id", *CALL_KEY, "scraped"), tables.crowded_markets
    ).union()
    outcome = F.when(calls.is_rejected(limits), "outlier").otherwise(
        calls.verdict(limits)
    )
    return (
        rated.filter(quotes.is_identified())
        .withColumn("outcome", outcome)
        .selectExpr(*_FUNNEL_COLUMNS, "if(outcome = 'kept', NULL, scraped) AS scraped")
    )
