"""Lead-lag analysis of changes in a part's demand and subsequent changes in its price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.demand.categories import with_category
from quoteladder.functions.dates import half_month_round
from quoteladder.functions.text import normalize_part_number
from quoteladder.keys import CATEGORY_KEY
from quoteladder.policy import Period


def compute_demand_changes(clicks: DataFrame, period: Period) -> DataFrame:
    """Compute the log ratio of clicks to the previous round's clicks, per part number and round."""
    valid_clicks = (
        clicks.select(
            "log_id",
            "n_clicks",
            normalize_part_number("part_no"),
            F.to_date("clicked_at"),
        )
        .toDF("log_id", "n_clicks", "part_no", "day")
        .filter(F.col("day").between(period.first_day, period.last_day))
        .filter("n_clicks > 0 AND part_no IS NOT NULL")
        .distinct()
    )
    previous_round = Window.partitionBy("part_no").orderBy("round").rangeBetween(-1, -1)
    return (
        valid_clicks.groupBy(
            "part_no", half_month_round("day", period.year).alias("round")
        )
        .agg(F.sum("n_clicks").alias("clicks"))
        .withColumn(
            "demand_move", F.ln(F.col("clicks") / F.max("clicks").over(previous_round))
        )
        .filter("demand_move IS NOT NULL")
        .drop("clicks")
    )


def estimate_lagged_price_response(
    demand_changes: DataFrame,
    price_changes: DataFrame,
    categories: DataFrame,
    max_lag: int = 3,
) -> DataFrame:
    """Regress parts' price changes on their demand changes, per category and lag in rounds.

    ``doubling_factor`` is the least-squares estimate of the price multiplier after clicks double.
    It is null if demand changes are constant; ``correlation`` is null if either series is constant.
    """
    lagged_demand = demand_changes.selectExpr(
        "*", f"explode(sequence(0, {max_lag:d})) AS lag_rounds"
    )
    mean_price_changes = price_changes.filter("n_matches > 0").withColumn(
        "price_move", F.expr("moves / n_matches")
    )
    shifted_demand = lagged_demand.withColumn("round", F.expr("round + lag_rounds"))
    pairs = shifted_demand.join(mean_price_changes, ["part_no", "round"])

    covariance = F.when(
        _has_variance("price_move"), F.covar_pop("demand_move", "price_move")
    )
    slope = F.try_divide(F.zeroifnull(covariance), F.var_pop("demand_move"))
    correlation = F.try_divide(
        covariance, F.stddev_pop("demand_move") * F.stddev_pop("price_move")
    )
    return (
        with_category(pairs, categories)
        .groupBy(*CATEGORY_KEY, "lag_rounds")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(_has_variance("demand_move"), F.pow(2.0, slope)).alias(
                "doubling_factor"
            ),
            F.when(_has_variance("demand_move"), correlation).alias("correlation"),
        )
    )


def _has_variance(col_name: str) -> Column:
    """Check min < max, since floating-point error can give equal values a slightly positive variance."""
    return F.min(col_name) < F.max(col_name)
