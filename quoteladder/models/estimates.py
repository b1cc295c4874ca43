"""Estimate a distributor's unit price for a part at any quantity from historical price ladders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.functions.ladders import effective_tiers
from quoteladder.functions.numbers import price_from_log
from quoteladder.keys import PART_KEY
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import exact_quantiles
from quoteladder.operators.staging import stage
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.sinks import store

SELLER_KEYS = (*PART_KEY, "distributor")

# Grouping keys for each curve scope, in fallback order from most to least specific.
_SCOPE_KEYS = {
    "seller": SELLER_KEYS,
    "part": PART_KEY,
    "number": ("part_no",),
    "everything": (),
}
_MEDIAN_ACCURACY = 1000


class PriceModel:
    """Log-log linear price curves, stored as Parquet tables under ``path``.

    Each ladder is reduced to a midpoint and slope, which are aggregated per scope using medians
    for robustness to outliers. If a distributor has never sold a part, the model falls back to
    the part's curve plus the distributor's median markup.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._curves = spark.read.parquet(f"{path}/curves")
        self._markups = spark.read.parquet(f"{path}/markups")

    @classmethod
    def fit(cls, offers: DataFrame, path: str) -> "PriceModel":
        """Fit on the offers' price ladders and overwrite the model stored under ``path``."""
        curves = store(
            _median_curves_by_scope(_fit_ladder_curves(offers)), f"{path}/curves"
        )
        joined = skew_join(
            _select_scope(curves, "seller"), _select_scope(curves, "part"), PART_KEY
        )
        markup = F.col("seller.log_price") - _predict_log_price(
            F.col("part"), F.col("seller.log_quantity")
        )
        store(
            joined.groupBy("distributor").agg(_approx_median(markup).alias("markup")),
            f"{path}/markups",
        )
        return cls(offers.sparkSession, path)

    def estimate(self, requests: DataFrame) -> DataFrame:
        """Add ``estimated_price`` to rows of part, manufacturer, distributor and quantity."""
        enriched = skew_join(requests, self._markups, ["distributor"], "left")
        for scope, keys in _SCOPE_KEYS.items():
            curves = _select_scope(self._curves, scope)
            if keys:
                enriched = skew_join(enriched, curves, keys, "left")
            else:
                enriched = enriched.withColumn(scope, curves.scalar())
        slope = F.coalesce(*(f"{scope}.slope" for scope in _SCOPE_KEYS))
        curve = F.coalesce(*_SCOPE_KEYS).withField("slope", slope)
        markup = F.zeroifnull(F.when(F.isnull("seller"), F.col("markup")))
        log_price = F.zeroifnull(_predict_log_price(curve, F.ln("quantity")) + markup)
        return enriched.select(
            *requests.columns, price_from_log(log_price).alias("estimated_price")
        )


def backtest(tables: PriceTables, model_path: str) -> DataFrame:
    """Fit on all but the latest round and return that round's estimated and actual prices.

    ``baseline_price``, the median of the part's historical tier prices, is a naive benchmark.
    """
    train_offers = tables.offer_rounds.filter(
        F.col("round") < F.lit(tables.latest_round)
    )
    train_offers = stage(train_offers.select(*SELLER_KEYS, "tiers"))
    ladders = with_columns_evaluated_once(
        train_offers, prices=effective_tiers(F.col("tiers")).price
    )
    baselines = exact_quantiles(
        ladders.select(*PART_KEY, F.explode("prices").alias("price")),
        PART_KEY,
        "price",
        {"baseline_price": 0.5},
        crowded=tables.crowded_parts,
    )
    actual = tables.current_prices.groupBy(*SELLER_KEYS, "quantity").agg(
        F.min("price").alias("actual_price")
    )
    model = PriceModel.fit(train_offers, model_path)
    return model.estimate(skew_join(actual, baselines, PART_KEY, "left"))


def _fit_ladder_curves(offers: DataFrame) -> DataFrame:
    """Fit a log-log line through the first and last effective tiers of each ladder."""
    ladders = with_columns_evaluated_once(
        offers, ladder=effective_tiers(F.col("tiers"))
    ).filter("size(ladder) > 0")
    log_endpoints = ladders.selectExpr(
        *SELLER_KEYS,
        "ln(ladder[0].quantity) AS x0",
        "ln(ladder[0].price) AS y0",
        "ln(element_at(ladder, -1).quantity) AS x1",
        "ln(element_at(ladder, -1).price) AS y1",
    )
    return log_endpoints.selectExpr(
        *SELLER_KEYS,
        "(x0 + x1) / 2 AS log_quantity",
        "(y0 + y1) / 2 AS log_price",
        "try_divide(y1 - y0, x1 - x0) AS slope",
    )


def _median_curves_by_scope(ladder_curves: DataFrame) -> DataFrame:
    medians = (
        _approx_median(name).alias(name)
        for name in ("log_quantity", "log_price", "slope")
    )
    scope = F.coalesce(
        *(
            F.when(F.grouping(keys[-1]) == 0, name) if keys else F.lit(name)
            for name, keys in _SCOPE_KEYS.items()
        )
    )
    grouped = ladder_curves.groupingSets(list(_SCOPE_KEYS.values()), *SELLER_KEYS)
    return grouped.agg(scope.alias("scope"), F.struct(*medians).alias("curve"))


def _select_scope(curves: DataFrame, scope: str) -> DataFrame:
    return curves.filter(F.col("scope") == scope).selectExpr(
        *_SCOPE_KEYS[scope], f"curve AS {scope}"
    )


def _predict_log_price(curve: Column, log_quantity: Column) -> Column:
    return curve.log_price + F.zeroifnull(curve.slope) * (
        log_quantity - curve.log_quantity
    )


def _approx_median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
