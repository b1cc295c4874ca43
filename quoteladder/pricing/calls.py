"""Detect price ladders that are market outliers due to wrong units, wrong currencies or typos.

A call is one distinct ladder from one distributor in a market. A market's level is the median of
its calls' median prices, so a ladder scraped many times is counted only once. A rated quote
includes its ladder's median and maximum price, its market's level and the two resulting ratios.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.ladders import median_price
from quoteladder.keys import CALL_KEY, MARKET_KEY, PART_KEY
from quoteladder.operators.crowding import SkewedGroups, Lanes
from quoteladder.operators.grouping import (
    SORT_PREFIX,
    sort_aggregate,
    prepare_group_window,
)
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import exact_quantiles
from quoteladder.operators.staging import stage
from quoteladder.policy import RatioLimits
from quoteladder.pricing.quotes import is_identified
from quoteladder.sources.schemas import CLEAN_QUOTES, schema_of

METRIC_COLUMNS = (
    "median_call_price",
    "max_call_price",
    "median_part_price",
    "ratio",
    "max_ratio",
)
CALLS_SCHEMA = schema_of("first_quote_id", *CALL_KEY, *METRIC_COLUMNS)
LEVELS_SCHEMA = schema_of(*MARKET_KEY, "median_part_price", "n_calls")

# Omit region when measuring market size, to avoid reading the long stock indicator strings.
_PART_ROUND_KEYS = (*PART_KEY, "round")


def crowded_markets(quotes: DataFrame) -> SkewedGroups:
    """Find skewed markets, which have too many quotes for a single task."""
    return SkewedGroups(quotes, _PART_ROUND_KEYS)


def rate_quotes(clean: DataFrame, skewed_markets: SkewedGroups | None = None) -> Lanes:
    """Rate clean quotes against market levels computed from the same quotes.

    The input is scanned more than once, and quotes in ``crowded_markets`` are staged with all
    columns. The rest stay partitioned by market, so later per-market operations need no shuffle.
    """
    lanes = (skewed_markets or crowded_markets(clean)).split(clean)
    return lanes.map(
        partial(_rate_small_groups, keys=_PART_ROUND_KEYS),
        lambda df: _rate_large_markets(stage(df)),
    )


def rate_by_part(clean: DataFrame, skewed_parts: SkewedGroups) -> Lanes:
    """Like ``rate_quotes``, but co-locate all rounds and manufacturers of an unskewed part number."""
    return skewed_parts.split(clean).map(
        partial(_rate_small_groups, keys=["part_no"]),
        lambda df: rate_quotes(stage(df)).union(),
    )


def rate_unskewed_parts(clean: DataFrame, skewed_parts: SkewedGroups) -> DataFrame:
    """Like ``rate_by_part``, but use a single scan and defer rating the skewed parts.

    Quotes for skewed parts go through the same shuffle, each treated as a separate market. They
    have a non-null ``unrated_id``, and their metrics are not meaningful.
    """
    flagged = skewed_parts.mark(clean, "unrated_id")
    flagged = flagged.withColumn("unrated_id", F.expr("if(unrated_id, quote_id, NULL)"))
    # A key that Spark can fold to a constant would cause a second shuffle.
    salt_keys = ["unrated_id"] if skewed_parts.count else []
    return _rate_small_groups(
        flagged, ["part_no", *salt_keys], [*MARKET_KEY, *salt_keys]
    )


def rate_against_levels(quotes: DataFrame, levels: DataFrame) -> DataFrame:
    """Rate quotes against precomputed market levels."""
    joined = skew_join(
        quotes, levels.select(*MARKET_KEY, "median_part_price"), MARKET_KEY, "left"
    )
    return _with_ratios(_with_ladder_metrics(joined))


def is_rejected(limits: RatioLimits) -> Column:
    """Return whether either ratio of a rated ladder is outside its limits."""
    return ~(
        F.col("ratio").between(limits.median_low, limits.median_high)
        & F.col("max_ratio").between(limits.peak_low, limits.peak_high)
    )


def is_accepted(limits: RatioLimits) -> Column:
    """Return whether a rated ladder passes the outlier check.

    A ladder with null ratios, or with a median ratio exactly at the upper limit, is neither
    accepted nor rejected.
    """
    return ~is_rejected(limits) & (F.col("ratio") != limits.median_high)


def verdict(limits: RatioLimits) -> Column:
    """Classify a rated ladder as 'kept', 'rejected' or 'undecided'."""
    status = F.when(is_accepted(limits), "kept").when(is_rejected(limits), "rejected")
    return status.otherwise("undecided")


def compute_market_levels(
    clean: DataFrame, skewed_markets: SkewedGroups | None = None
) -> DataFrame:
    """Compute each market's level (``median_part_price``) and priced call count (``n_calls``)."""

    def compute_small_market_levels(quotes: DataFrame) -> DataFrame:
        return (
            _rate_small_groups(quotes, _PART_ROUND_KEYS)
            .selectExpr(*LEVELS_SCHEMA.names)
            .distinct()
        )

    lanes = (skewed_markets or crowded_markets(clean)).split(
        clean.dropna(subset=PART_KEY)
    )
    return lanes.map(compute_small_market_levels, _compute_large_market_levels).union()


def benchmark(rated: DataFrame) -> DataFrame:
    """Return one row per call with its ladder and metrics, identified by its lowest quote ID."""
    first_quote_id = F.min("quote_id").alias("first_quote_id")
    calls = sort_aggregate(
        rated,
        CALL_KEY,
        first_quote_id,
        *(F.max(name).alias(name) for name in METRIC_COLUMNS)
    )
    return calls.selectExpr(*CALLS_SCHEMA.names)


def rejected(rated: DataFrame, limits: RatioLimits) -> DataFrame:
    """Return the ``benchmark`` rows that are outside the ratio limits."""
    return benchmark(rated.filter(is_rejected(limits)))


def reasonable(rated: DataFrame, limits: RatioLimits) -> DataFrame:
    """Return quotes with non-null keys and an accepted ladder, including ``max_call_price``."""
    accepted = rated.filter(is_identified() & is_accepted(limits))
    return accepted.selectExpr(*CLEAN_QUOTES.names, "max_call_price")


def _rate_small_groups(
    clean: DataFrame, keys: Sequence[str], market_keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Rate quotes with a single shuffle on ``keys``. Each group must fit in one task."""
    quotes, market_window = prepare_group_window(
        _with_ladder_metrics(clean.repartition(*keys)), market_keys
    )
    price_window = market_window.orderBy(
        F.asc_nulls_last("median_call_price"), "distributor", "tiers"
    )
    priced_call_rank = F.expr("nvl2(median_call_price, _call_no, NULL)")
    price_at_median_rank = F.expr(
        """if(_call_no = shiftright(n_calls + 1, 1)
              AND part_no IS NOT NULL AND manufacturer IS NOT NULL, median_call_price, NULL)"""
    )
    return _with_ratios(
        quotes.withColumn("_call_no", F.dense_rank().over(price_window))
        .withColumn(
            "n_calls",
            F.zeroifnull(F.max(priced_call_rank).over(market_window)).cast("bigint"),
        )
        .withColumn(
            "median_part_price", F.max(price_at_median_rank).over(market_window)
        )
        .drop(SORT_PREFIX, "_call_no")
    )


def _rate_large_markets(quotes: DataFrame) -> DataFrame:
    """Rate markets of any size without shuffling a whole market into one partition."""
    levels = stage(_compute_large_market_levels(quotes.dropna(subset=PART_KEY)))
    return _with_ratios(
        skew_join(_with_ladder_metrics(quotes), levels, MARKET_KEY, "left")
    )


def _compute_large_market_levels(clean: DataFrame) -> DataFrame:
    call_median = median_price(F.col("tiers")).alias("vote")
    call_medians = stage(
        clean.select(*CALL_KEY).distinct().select(*MARKET_KEY, call_median)
    )
    n_calls = F.count("vote").alias("n_calls")
    return exact_quantiles(
        call_medians, MARKET_KEY, "vote", {"median_part_price": 0.5}, n_calls
    )


def _with_ladder_metrics(quotes: DataFrame) -> DataFrame:
    tiers = F.col("tiers")
    return quotes.withColumns(
        {
            "median_call_price": median_price(tiers),
            "max_call_price": F.array_max(tiers.price),
        }
    )


def _with_ratios(quotes: DataFrame) -> DataFrame:
    """Add the price-to-market ratios, which are null if the market level is null or zero."""
    return quotes.selectExpr(
        "*",
        "try_divide(median_call_price, median_part_price) AS ratio",
        "try_divide(max_call_price, median_part_price) AS max_ratio",
    )
