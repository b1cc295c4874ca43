"""Queries that backfill a streaming job from a data folder in batches and return its result."""

from pyspark.sql import DataFrame, SparkSession

from quoteladder.keys import ITEM_KEY, TERM_COLUMNS
from quoteladder.operators.staging import create_scratch_folder
from quoteladder.policy import PricePolicy, SamplePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.sinks import store
from quoteladder.streaming.alerts import PriceAlertStream
from quoteladder.streaming.health import FeedHealthStream
from quoteladder.streaming.matches import RequestMatchStream
from quoteladder.streaming.quotes import (
    CleanQuoteStream,
    CurrentPriceStream,
    OutlierScreenStream,
)
from quoteladder.streaming.replay import replay
from quoteladder.streaming.trending import TrendingPartStream


def stream_clean_quotes(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Normalize and validate quotes as their files arrive, storing each exactly once."""
    job = CleanQuoteStream(spark, create_scratch_folder(spark, "stream"), policy)
    clean_quotes = replay(spark, job, data_dir)
    return clean_quotes.selectExpr(
        "quote_id", "round", *ITEM_KEY, *TERM_COLUMNS, "size(tiers) AS n_tiers"
    )


def stream_current_prices(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the current price table, updated incrementally as quotes arrive."""
    job = CurrentPriceStream(spark, create_scratch_folder(spark, "stream"), policy)
    return replay(spark, job, data_dir)


def stream_outlier_screen(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Classify each incoming quote against the previous round's stored price level."""
    path = create_scratch_folder(spark, "stream")
    levels = store(
        PriceTables.read(spark, data_dir, policy).levels, f"{path}/market_levels"
    )
    job = OutlierScreenStream(spark, path, levels, policy)
    return replay(spark, job, data_dir).select(
        "quote_id",
        "round",
        "part_no",
        "distributor",
        "base_price",
        "ratio",
        "max_ratio",
        "verdict",
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return alerts for entry prices that rise or drop sharply from the offer's last known price."""
    job = PriceAlertStream(spark, create_scratch_folder(spark, "stream"), policy)
    return replay(spark, job, data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed metrics per distributor: volume, duplicates, and late or unusable quotes."""
    job = FeedHealthStream(spark, create_scratch_folder(spark, "stream"))
    return replay(spark, job, data_dir)


def stream_trending_parts(
    spark: SparkSession, data_dir: str, sampling: SamplePolicy = SamplePolicy()
) -> DataFrame:
    """Return the 20 most-clicked parts in each seven-day sliding window."""
    job = TrendingPartStream(
        spark, create_scratch_folder(spark, "stream"), sampling.website
    )
    return replay(spark, job, data_dir)


def stream_request_matches(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Return the first quote with sufficient stock in the two weeks after each request."""
    job = RequestMatchStream(spark, create_scratch_folder(spark, "stream"), policy)
    return replay(spark, job, data_dir)
