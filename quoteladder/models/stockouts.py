"""Predict the probability that an offer runs out of stock by the next round."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.keys import OFFER_KEY
from quoteladder.operators.staging import stage_measured

# Offer features available at the end of a round. ``usual_drop`` is the mean past stock decrease.
_FEATURES = (
    "ln(stock)",
    "stock / peak",
    "ln(stock / peak)",
    "least(zeroifnull(usual_drop) / stock, 2)",
    "zeroifnull(ln(stock / usual_drop))",
    "double(usual_drop IS NULL)",
    "empty_share",
)


def predict_stock_outs(stock_levels: DataFrame, max_steps: int = 1_000) -> DataFrame:
    """Predict the latest round's stock-out probability for offers in stock the round before.

    Trains a logistic regression on all earlier pairs of consecutive rounds. ``ran_out`` is the
    actual outcome, or null if the offer is missing from the latest round. Raises an error if the
    fit does not converge within ``max_steps`` iterations.
    """
    features, metrics = stage_measured(
        _build_features(stock_levels), last=F.max("round")
    )
    latest_round = F.lit(metrics["last"]).cast("int")
    in_stock = features.filter("stock > 0")
    probability = _fit_logistic_regression(
        in_stock.filter((F.col("round") + 1 < latest_round) & F.isnotnull("ran_out")),
        max_steps,
    )
    at_risk = in_stock.filter(F.col("round") + 1 == latest_round)
    return at_risk.select(
        *OFFER_KEY, "stock", "ran_out", probability.alias("probability")
    )


def _fit_logistic_regression(train_df: DataFrame, max_steps: int) -> Column:
    """Fit the model and return its predicted probability as a native column expression."""
    n_positive, n_total = train_df.agg(F.count_if("ran_out"), F.count("*")).first()
    if n_positive in (0, n_total):
        # There is nothing to fit with a single class, so use Laplace's rule of succession.
        return F.lit((n_positive + 1) / (n_total + 2))
    features = [F.expr(feature) for feature in _FEATURES]
    model = LogisticRegression(regParam=0.001, maxIter=max_steps, tol=1e-4).fit(
        train_df.select(
            array_to_vector(F.array(*features)).alias("features"),
            F.col("ran_out").cast("double").alias("label"),
        )
    )
    if model.summary.totalIterations >= max_steps:
        raise RuntimeError(f"the regression did not converge in {max_steps} steps")
    weighted = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.tolist())
    )
    return 1 / (1 + F.exp(-sum(weighted, model.intercept)))


def _build_features(stock_levels: DataFrame) -> DataFrame:
    window = Window.partitionBy(*OFFER_KEY).orderBy("round")
    changes = stock_levels.withColumn(
        "drop", F.lag("stock").over(window) - F.col("stock")
    )
    return changes.select(
        *(*OFFER_KEY, "round", "stock"),
        F.max("stock").over(window).alias("peak"),
        F.avg(F.expr("if(drop > 0, drop, NULL)")).over(window).alias("usual_drop"),
        F.avg(F.expr("int(stock = 0)")).over(window).alias("empty_share"),
        (F.max("stock").over(window.rangeBetween(1, 1)) == 0).alias("ran_out"),
    )
