"""Offer churn in each distributor's catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.keys import OFFER_KEY
from quoteladder.trends.rounds import fill_missing_rounds


def offer_churn(reasonable_quotes: DataFrame, latest_round: int | None) -> DataFrame:
    """Count new, retained, returning and churned offers per distributor and round.

    A round in which all of a distributor's offers churn suggests a missed scrape.
    """
    offer_rounds = reasonable_quotes.groupBy(*OFFER_KEY).agg(
        F.collect_set("round").alias("rounds")
    )
    counts = (
        offer_rounds.withColumn("round", F.explode("rounds"))
        .groupBy("distributor", "round")
        .agg(
            F.count("*").alias("n_present"),
            F.expr("count_if(round = array_min(rounds)) AS n_new"),
            F.expr("count_if(array_contains(rounds, round - 1)) AS n_kept"),
        )
    )
    filled_counts = fill_missing_rounds(
        counts, ["distributor"], F.lit(latest_round).cast("int")
    ).fillna(0)
    previous_count = F.lag("n_present", default=0).over(
        Window.partitionBy("distributor").orderBy("round")
    )
    return filled_counts.select(
        "*",
        F.expr("n_present - n_new - n_kept AS n_returned"),
        (previous_count - F.col("n_kept")).alias("n_gone"),
    )
