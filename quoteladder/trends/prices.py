"""Price trends across rounds at the offer and category level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.demand.categories import with_category
from quoteladder.functions.ladders import effective_tiers, price_at
from quoteladder.functions.numbers import quantile_of_sorted
from quoteladder.keys import CATEGORY_KEY, OFFER_KEY
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.grouping import prepare_group_window
from quoteladder.operators.staging import stage_measured
from quoteladder.trends.rounds import fill_missing_rounds


def price_changes(offer_rounds: DataFrame) -> DataFrame:
    """Return tiers whose price differs from the offer's previous price at the same quantity."""
    offers, offer_window = prepare_group_window(offer_rounds, OFFER_KEY)
    history_window = offer_window.orderBy("round")
    changed = offers.select(
        *(*OFFER_KEY, "round", "tiers"),
        F.lag("round").over(history_window).alias("previous_round"),
        F.lag("tiers").over(history_window).alias("previous_tiers"),
    ).filter("tiers <> previous_tiers")
    tiers = changed.select("*", F.inline(effective_tiers(F.col("tiers"))))
    return (
        with_columns_evaluated_once(
            tiers, previous_price=price_at(F.col("previous_tiers"), F.col("quantity"))
        )
        .filter("previous_price > 0 AND price <> previous_price")
        .select(
            *OFFER_KEY, "round", "quantity", "previous_round", "previous_price", "price"
        )
        .withColumn("price_ratio", F.expr("price / previous_price"))
    )


def price_series(
    offer_rounds: DataFrame, latest_round: int | None, window_size: int
) -> DataFrame:
    """Return each offer's entry price per round, forward-filled from its first observation.

    Rolling statistics cover the trailing ``window_size`` rounds and exclude forward-filled prices.
    """
    observed, offer_window = prepare_group_window(
        offer_rounds.filter("entry_price IS NOT NULL"), OFFER_KEY
    )
    history_window = offer_window.orderBy("round")
    valid_until = F.coalesce(
        F.lead("round").over(history_window) - 1, F.lit(latest_round).cast("int")
    )
    observed_price = F.expr("if(age_rounds = 0, entry_price, NULL)")
    recent_prices = F.sort_array(
        F.collect_list(observed_price).over(
            history_window.rowsBetween(1 - window_size, 0)
        )
    )
    return (
        observed.withColumn("lifetime", valid_until - F.col("round"))
        .withColumn("age_rounds", F.explode(F.expr("sequence(0, lifetime)")))
        .withColumn("round", F.expr("round + age_rounds"))
        .withColumn("recent", recent_prices)
        .select(
            *(*OFFER_KEY, "round", "entry_price", "age_rounds"),
            F.size("recent").cast("bigint").alias("n_observed"),
            F.array_min("recent").alias("min_price"),
            quantile_of_sorted(F.col("recent"), 0.5).alias("median_price"),
            F.array_max("recent").alias("max_price"),
        )
    )


def price_moves(offer_rounds: DataFrame, implausible_move: float = 20.0) -> DataFrame:
    """Count matched offers and sum their log price changes per part number and round.

    An offer is matched if it also appears in the previous round with the same entry quantity, so
    changes in product mix are not mistaken for inflation. Increases or decreases by a factor of
    ``implausible_move`` or more are excluded as data errors.
    """
    history_window = Window.partitionBy(*OFFER_KEY).orderBy("round")
    entry = F.struct("round", "entry_quantity", "entry_price")
    price_ratio = F.expr(
        """if(before.round = round - 1 AND before.entry_quantity = entry_quantity,
              entry_price / before.entry_price, NULL)"""
    )
    is_plausible = (price_ratio > 1 / implausible_move) & (
        price_ratio < implausible_move
    )
    return (
        offer_rounds.withColumn("before", F.lag(entry).over(history_window))
        .withColumn("move", F.when(is_plausible, F.ln(price_ratio)))
        .groupBy("part_no", "round")
        .agg(F.count("move").alias("n_matches"), F.sum("move").alias("moves"))
    )


def category_index(offer_rounds: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index (base 100) per category from ``price_moves``."""
    links, round_bounds = stage_measured(
        with_category(price_moves(offer_rounds), categories)
        .groupBy(*CATEGORY_KEY, "round")
        .agg(F.sum("n_matches").alias("n_matches"), F.sum("moves").alias("moves")),
        first=F.min("round"),
        last=F.max("round"),
    )
    first_round, last_round = (
        F.lit(round_bounds[bound]).cast("int") for bound in ("first", "last")
    )
    log_link = F.expr("zeroifnull(try_divide(moves, n_matches))")
    log_index = F.sum(log_link).over(Window.partitionBy(*CATEGORY_KEY).orderBy("round"))
    return fill_missing_rounds(links, CATEGORY_KEY, last_round, first_round).select(
        *(*CATEGORY_KEY, "round"),
        F.zeroifnull("n_matches").alias("n_matches"),
        F.exp(log_link).alias("link"),
        (100 * F.exp(log_index)).alias("price_index"),
    )
