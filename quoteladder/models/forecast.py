"""Forecast each offer's entry price for the next round.

Small price changes tend to persist, whereas promotions and scraping errors revert. The model bins
deviations from the offer's rolling median by magnitude and direction, then learns a reversion rate
per band: the median fraction of the deviation that reverted one round later.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.keys import OFFER_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import exact_quantiles
from quoteladder.operators.staging import stage

# Deviations are binned into log-scale bands. Bands with too few examples are ignored as unreliable.
_BANDS_PER_DOUBLING = 2
_MIN_DISTANCE = 0.01
_MIN_EXAMPLES = 3


def forecast_prices(
    offer_rounds: DataFrame, target_round: int | None, window_size: int
) -> DataFrame:
    """Forecast ``target_round`` for offers priced in the previous round, using only earlier rounds.

    ``actual_price`` is null if the target round has no price, e.g. because it is in the future.
    """
    target = F.lit(target_round).cast("int")
    features = stage(_build_features(offer_rounds, window_size))
    examples = features.filter(F.col("round") + 1 < target).selectExpr(
        "band", "try_divide(ln(entry_price) - ln(next_price), distance) AS undone"
    )
    reversion_by_band = exact_quantiles(
        examples.dropna(),
        ["band"],
        "undone",
        {"undone": 0.5},
        F.count("*").alias("examples"),
    ).filter(F.col("examples") >= _MIN_EXAMPLES)

    reversion_rate = F.expr("least(greatest(undone, 0), 1)")
    forecast = F.pow("entry_price", 1 - reversion_rate) * F.pow(
        "usual_price", reversion_rate
    )
    latest_features = features.filter(F.col("round") + 1 == target)
    return skew_join(latest_features, reversion_by_band, ["band"], "left").select(
        *OFFER_KEY,
        F.col("entry_price").alias("last_price"),
        F.col("next_price").alias("actual_price"),
        forecast.alias("forecast_price"),
    )


def _build_features(offer_rounds: DataFrame, window_size: int) -> DataFrame:
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("round")
    recent_prices = F.sort_array(
        F.collect_list("entry_price").over(
            offer_window.rangeBetween(1 - window_size, 0)
        )
    )
    magnitude = F.greatest(F.abs("distance") / _MIN_DISTANCE, F.lit(1.0))
    return (
        offer_rounds.filter("entry_price IS NOT NULL")
        .select(
            *(*OFFER_KEY, "round", "entry_price"),
            F.max("entry_price")
            .over(offer_window.rangeBetween(1, 1))
            .alias("next_price"),
            recent_prices.alias("recent"),
        )
        .withColumn("usual_price", F.expr("recent[shiftright(size(recent), 1)]"))
        .withColumn("distance", F.expr("ln(entry_price) - ln(usual_price)"))
        .withColumn(
            "band",
            (F.sign("distance") * F.log2(magnitude) * _BANDS_PER_DOUBLING).cast("int"),
        )
        .drop("recent")
    )
