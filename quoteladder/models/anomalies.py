"""Anomaly scoring for quotes that pass the fixed price ratio limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.binding import let
from quoteladder.functions.ladders import effective_tiers, price_at
from quoteladder.functions.numbers import is_valid_price
from quoteladder.keys import OFFER_KEY, PART_KEY
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage
from quoteladder.pricing import calls
from quoteladder.pricing.quotes import is_identified
from quoteladder.pricing.tables import PriceTables

# Each signal is a log-scale distance, normalized by its baseline quantile across all quotes.
# The scale is floored at _MIN_SCALE to avoid false positives on low-variance data.
_SIGNALS = ("market", "move", "ladder", "stock")
_BASELINE_QUANTILE = 0.9
_MIN_SCALE = 0.25
_PERCENTILE_ACCURACY = 1000

# Fixed distances for an invalid price (equivalent to a factor of about 150) and for a tier
# without a positive quantity, which is unusual but not enough to flag a quote on its own.
_INVALID_DISTANCE = 5.0
_MISPLACED_TIER_DISTANCE = 0.5


def anomaly_scores(tables: PriceTables, threshold: float = 4.0) -> DataFrame:
    """Return one row per accepted quote with four scores, their maximum and its ``reason``.

    * market: absolute deviation of the price level from the market median
    * move: absolute deviation of the price level from the offer's median over the period
    * ladder: largest price increase between tiers, or drop beyond what the quantity explains;
      tiers with an invalid price or quantity, or overridden by another price, also count
    * stock: stock in excess of the offer's median

    Scores are scaled so that 90% of quotes fall below 1. Quotes at or above ``threshold`` are
    flagged as suspicious. ``reason`` is null when all scores are zero.
    """
    distances = stage(_distances(tables))
    scales = distances.agg(
        *(
            F.percentile_approx(name, _BASELINE_QUANTILE, _PERCENTILE_ACCURACY).alias(
                name
            )
            for name in _SIGNALS
        )
    ).first()
    scores = {
        name: F.col(name) / max(scales[name] or 0, _MIN_SCALE) for name in _SIGNALS
    }
    top_signal = F.greatest(
        *(
            F.struct(scores[name].alias("score"), F.lit(name).alias("why"))
            for name in _SIGNALS
        )
    )
    return distances.select(
        *("quote_id", "quote_date", *PART_KEY, "distributor"),
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        top_signal.score.alias("anomaly_score"),
        F.when(top_signal.score > 0, top_signal.why).alias("reason"),
        (top_signal.score >= threshold).alias("is_suspicious"),
    )


def _distances(tables: PriceTables) -> DataFrame:
    accepted = tables.rated.filter(
        is_identified() & calls.is_accepted(tables.policy.limits)
    )
    tiers = F.col("tiers")
    features = stage(
        with_columns_evaluated_once(
            accepted,
            ladder=F.greatest(
                _max_step_violation(tiers), _max_dropped_tier_distance(tiers)
            ),
        )
        .select(
            "quote_id",
            "quote_date",
            *OFFER_KEY,
            "stock",
            "ratio",
            "median_call_price",
            "ladder",
        )
        .distinct()
    )
    offer_medians = features.groupBy(*OFFER_KEY).agg(
        F.percentile_approx(F.ln("median_call_price"), 0.5, _PERCENTILE_ACCURACY).alias(
            "usual_price"
        ),
        F.percentile_approx(F.ln("stock"), 0.5, _PERCENTILE_ACCURACY).alias(
            "usual_stock"
        ),
    )
    return skew_join(features, offer_medians, OFFER_KEY).selectExpr(
        *("quote_id", "quote_date", *PART_KEY, "distributor", "ladder"),
        f"coalesce(abs(ln(ratio)), {_INVALID_DISTANCE}D) AS market",
        "zeroifnull(abs(ln(median_call_price) - usual_price)) AS move",
        "greatest(ln(stock) - usual_stock, 0) AS stock",
    )


def _max_step_violation(tiers: Column) -> Column:
    """Return the largest log-scale unit price rise or order cost drop between adjacent tiers."""

    def max_violation(ladder: Column) -> Column:
        def violation(tier: Column, index: Column) -> Column:
            previous = F.get(ladder, index - 1)
            log_change = F.ln(tier.price) - F.ln(previous.price)
            return F.greatest(
                log_change,
                -log_change - F.ln(tier.quantity / previous.quantity),
                F.lit(0.0),
            )

        return F.coalesce(
            F.array_max(F.transform(ladder, violation)), F.lit(_INVALID_DISTANCE)
        )

    return let(effective_tiers(tiers), max_violation)


def _max_dropped_tier_distance(tiers: Column) -> Column:
    """Return the largest distance among invalid or overridden tiers, which the step check skips."""
    has_duplicates = F.size(F.array_distinct(tiers.quantity)) < F.size(tiers)

    def tier_distance(tier: Column, may_be_overridden: Column) -> Column:
        return (
            F.when(~is_valid_price(tier.price).eqNullSafe(True), _INVALID_DISTANCE)
            .when(F.zeroifnull(tier.quantity) <= 0, _MISPLACED_TIER_DISTANCE)
            .when(
                may_be_overridden,
                F.abs(F.ln(tier.price) - F.ln(price_at(tiers, tier.quantity))),
            )
        )

    return let(
        has_duplicates,
        lambda has_dups: F.array_max(
            F.transform(tiers, lambda x: tier_distance(x, has_dups))
        ),
    )
