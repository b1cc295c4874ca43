"""Queries that fit a model. Actual values are returned alongside predictions where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteladder.demand.categories import part_categories
from quoteladder.models import (
    anomalies,
    categories,
    estimates,
    forecast,
    markups,
    shapes,
    stockouts,
    unquoted,
)
from quoteladder.operators.staging import create_scratch_folder
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.sinks import store
from quoteladder.sources.tables import read_table
from quoteladder.trends.stock import stock_levels


def price_estimate_model(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate current prices with a saved model trained only on earlier rounds."""
    path = f"{output_dir or create_scratch_folder(spark, 'models')}/price_model"
    return estimates.backtest(PriceTables.read(spark, data_dir, policy), path)


def unquoted_part_price_model(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Estimate a typical price for every clicked part, using only similar parts."""
    categorized_parts = part_categories(read_table(spark, data_dir, "click_log"))
    offers = PriceTables.read(spark, data_dir, policy).offer_rounds
    return unquoted.estimate_from_similar_parts(categorized_parts, offers)


def next_round_price_forecast(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Forecast each offer's entry price in the latest round, as of the previous round."""
    tables = PriceTables.read(spark, data_dir, policy)
    return forecast.forecast_prices(
        tables.offer_rounds, tables.latest_round, policy.history_rounds
    )


def stock_out_model(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Predict each offer's stock-out probability in the latest round, as of the previous round."""
    levels = stock_levels(PriceTables.read(spark, data_dir, policy).normalized)
    return stockouts.predict_stock_outs(levels)


def ladder_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Group live offers into four clusters by discount shape and save cluster means and sizes."""
    offers = PriceTables.read(spark, data_dir, policy).live_offers
    clustered = shapes.cluster_shapes(shapes.ladder_shapes(offers))
    path = f"{output_dir or create_scratch_folder(spark, 'models')}/ladder_shapes"
    store(shapes.summarize_clusters(clustered), path)
    return clustered


def part_category_model(
    spark: SparkSession, data_dir: str, labelled_before: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict a class and category for every part that had no label before the given date."""
    clicks = read_table(spark, data_dir, "click_log")
    return categories.backtest(
        clicks, read_table(spark, data_dir, "raw_quotes"), labelled_before
    )


def distributor_price_levels(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Estimate each distributor's overall markup, controlling for its part mix and competitors."""
    tables = PriceTables.read(spark, data_dir, policy).with_few_distributors()
    return markups.fit_price_factors(tables.offer_rounds)


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
) -> DataFrame:
    """Score accepted quotes for anomalous prices, price changes, ladders and stock levels."""
    return anomalies.anomaly_scores(PriceTables.read(spark, data_dir, policy))
