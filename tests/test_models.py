"""Tests that the models outperform simple baselines on held-out data without target leakage."""

import math
from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest

from quoteladder.models import markups, queries, shapes, stockouts
from quoteladder.models.estimates import PriceModel
from quoteladder.models.shapes import RATIO_COLUMNS
from quoteladder.pricing.tables import PriceTables
from quoteladder.trends.stock import stock_levels
from tests.awkward import generate_edge_case_tables
from tests.building import (
    make_click,
    create_df,
    make_price_tiers,
    make_quote,
    table,
    write_tables,
)
from tests.checking import assert_same_rows


def abs_log_error(estimates, actual):
    return np.log(estimates / actual).abs()


def assert_valid_prices(prices):
    assert len(prices) and ((prices > 0) & (prices < math.inf)).all()


def write_tables_with_latest_period_changed(output_dir, get_updates):
    """Write the edge-case tables, applying `get_updates` to each quote in the latest half-month."""
    tables = generate_edge_case_tables()
    for row in {id(row): row for row in tables["raw_quotes"]}.values():
        if "2024-06-15" <= (row["quote_date"] or "") <= "2024-06-30":
            row.update(get_updates(row))
    return write_tables(output_dir, **tables)


@pytest.fixture(scope="module")
def repriced_dir(tmp_path_factory):
    def double_price(tier):
        return tier and {**tier, "price": tier["price"] and tier["price"] * 2}

    def reprice_quote(row):
        return {"tiers": row["tiers"] and [double_price(tier) for tier in row["tiers"]]}

    return write_tables_with_latest_period_changed(
        tmp_path_factory.mktemp("repriced"), reprice_quote
    )


def test_price_estimates_outperform_part_median_baseline(spark, sample_dir):
    predictions = queries.price_estimate_model(spark, sample_dir).toPandas()
    assert_valid_prices(predictions.estimated_price)
    predictions = predictions.dropna()
    baseline_error = abs_log_error(
        predictions.baseline_price, predictions.actual_price
    ).median()
    assert (
        abs_log_error(predictions.estimated_price, predictions.actual_price).median()
        < 0.5 * baseline_error
    )


def test_saved_price_model_handles_unseen_quantities_and_distributors(spark, tmp_path):
    quotes = [make_quote(1, tiers=make_price_tiers((1, 8.0), (100, 2.0)))]
    PriceModel.fit(
        PriceTables(table(spark, "raw_quotes", quotes)).offer_rounds, str(tmp_path)
    )
    input_rows = [
        ("AB-1", "Acme", "Alpha", 10),
        ("AB-1", "Acme", "New", 1000),
        ("New", None, None, 1),
    ]
    schema = "part_no string, manufacturer string, distributor string, quantity bigint"
    estimates_df = PriceModel(spark, str(tmp_path)).estimate(
        create_df(spark, schema, input_rows)
    )
    assert_same_rows(
        estimates_df, [(*row, price) for row, price in zip(input_rows, (4.0, 1.0, 8.0))]
    )


def test_forecast_outperforms_last_price_baseline(spark, large_dir):
    predictions = (
        queries.next_round_price_forecast(spark, large_dir).toPandas().dropna()
    )
    assert len(predictions) > 2000
    baseline_error = abs_log_error(
        predictions.last_price, predictions.actual_price
    ).mean()
    assert (
        abs_log_error(predictions.forecast_price, predictions.actual_price).mean()
        < 0.9 * baseline_error
    )


@pytest.mark.parametrize(
    ("query", "prediction"),
    [
        (queries.price_estimate_model, "estimated_price"),
        (queries.next_round_price_forecast, "forecast_price"),
    ],
)
def test_latest_prices_do_not_leak_into_predictions(
    spark, awkward_dir, repriced_dir, query, prediction
):
    before, after = (
        query(spark, data_dir).toPandas() for data_dir in (awkward_dir, repriced_dir)
    )
    assert_valid_prices(before[prediction])
    assert after.actual_price.sum() == pytest.approx(2 * before.actual_price.sum())
    assert_same_rows(
        *(pdf.drop(columns="actual_price").values for pdf in (before, after))
    )


def test_stock_out_model_has_high_auc_and_matches_observed_rate(spark, large_dir):
    predictions = queries.stock_out_model(spark, large_dir).toPandas().dropna()
    ran_out = predictions.ran_out.astype(bool)
    n_positive = ran_out.sum()
    n_negative = (~ran_out).sum()
    u_statistic = (
        predictions.probability.rank()[ran_out].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) > 0.8
    assert predictions.probability.mean() == pytest.approx(ran_out.mean(), abs=0.03)


def test_latest_stock_does_not_leak_into_stock_out_probability(
    spark, awkward_dir, tmp_path
):
    sold_out_dir = write_tables_with_latest_period_changed(
        tmp_path, lambda row: {"stock": 0}
    )
    before_df, after_df = (
        queries.stock_out_model(spark, data_dir)
        for data_dir in (awkward_dir, sold_out_dir)
    )
    predictions = before_df.drop("ran_out").collect()
    assert predictions and all(0 <= row.probability <= 1 for row in predictions)
    assert_same_rows(after_df.drop("ran_out"), predictions)


def test_unquoted_part_model_outperforms_global_median_baseline(spark, sample_dir):
    predictions = queries.unquoted_part_price_model(spark, sample_dir).toPandas()
    assert_valid_prices(predictions.estimated_price)
    predictions = predictions.dropna()
    baseline_error = abs_log_error(
        predictions.actual_price.median(), predictions.actual_price
    ).mean()
    assert (
        abs_log_error(predictions.estimated_price, predictions.actual_price).mean()
        < 0.75 * baseline_error
    )


def test_part_price_does_not_leak_into_its_own_estimate(spark, tmp_path):
    def estimate_prices(target_price):
        prices = {"AB-1": target_price, "AB-2": 2.0, "AB-3": 3.0, "AB-4": None}
        data_dir = write_tables(
            tmp_path / str(target_price),
            raw_quotes=[
                make_quote(n, prices[part], part_no=part)
                for n, part in enumerate(prices)
            ],
            click_log=[
                make_click(n, part_no=part)
                for n, part in enumerate([*prices, " ab-5", None])
            ],
        )
        rows = queries.unquoted_part_price_model(spark, data_dir).collect()
        return {row.part_no: row.estimated_price for row in rows}

    low_estimates = estimate_prices(1.0)
    high_estimates = estimate_prices(1000.0)
    assert high_estimates["AB-1"] == pytest.approx(low_estimates["AB-1"], rel=1e-12)
    assert high_estimates["AB-5"] > 2 * low_estimates["AB-5"]


def test_category_model_predicts_later_labels_for_most_new_parts(spark, large_dir):
    predictions = (
        queries.part_category_model(spark, large_dir)
        .toPandas()
        .dropna(subset="actual_class")
    )
    same_class = predictions.actual_class == predictions.predicted_class
    assert len(predictions) > 400
    assert (
        same_class & (predictions.actual_category == predictions.predicted_category)
    ).mean() > 0.75


def test_later_labels_do_not_leak_into_predicted_category(spark, tmp_path):
    holdout_fields = {
        "clicked_at": datetime(2024, 6, 1),
        "part_class": "Later",
        "part_category": "Later",
    }
    clicks = [make_click(n, part_no=f"RES{n}-X") for n in range(5)]
    clicks += [
        make_click(n, part_no=f"DIO{n}-X", part_category="Diodes") for n in range(5, 8)
    ]
    clicks += [
        make_click(9, part_no=" dio9-y", manufacturer=None, **holdout_fields),
        make_click(10, part_no=""),
    ]
    data_dir = write_tables(
        tmp_path, click_log=clicks, raw_quotes=[make_quote(1, part_no="77")]
    )
    assert_same_rows(
        queries.part_category_model(spark, data_dir),
        [
            ("DIO9-Y", "Later", "Later", "Passives", "Diodes"),
            ("77", None, None, "Passives", "Resistors"),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_shape_cluster_inertia_does_not_exceed_equal_size_baseline(
    spark, request, tmp_path, folder
):
    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    data_dir = request.getfixturevalue(folder)
    assignments = queries.ladder_shape_clusters(
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    assignments = assignments.sort_values(["ratio_1000", "quote_id"])
    points = assignments[list(RATIO_COLUMNS)]
    sizes = [len(group) for group in np.array_split(range(len(assignments)), 4)]
    assert compute_inertia(assignments.cluster) <= compute_inertia(
        np.repeat(range(4), sizes)
    )
    assert assignments.groupby(list(RATIO_COLUMNS)).cluster.nunique().max() == 1
    stored_df = spark.read.parquet(str(tmp_path / "ladder_shapes")).select(
        "cluster", "n_offers"
    )
    assert_same_rows(stored_df, assignments.cluster.value_counts().items())


@pytest.mark.parametrize("fetch_limit", [markups.MAX_COLLECTED_COEFFICIENTS, 0])
def test_price_factors_match_least_squares_solution(spark, fetch_limit):
    rng = Random(7)
    components = [["A", "B", "C", "D"], ["É", "F"]]
    observations = pd.DataFrame(
        [
            (f"P{market}", name, math.exp(rng.gauss(market + 0.1 * ord(name) % 1, 0.2)))
            for market in range(40)
            for component in [components[market % 4 == 0]]
            for name in rng.sample(component, rng.randint(2, len(component)))
        ],
        columns=["market", "name", "price"],
    )
    design_matrix = pd.get_dummies(
        observations[["market", "name"]], prefix="", prefix_sep=""
    ).astype(float)
    effects = pd.Series(
        np.linalg.lstsq(design_matrix, np.log(observations.price))[0],
        design_matrix.columns,
    )
    counts = observations.name.value_counts()
    expected = [
        (name, int(counts[name]), math.exp(effects[name] - mean_effect))
        for component in components
        for mean_effect in [np.average(effects[component], weights=counts[component])]
        for name in component
    ]

    higher_priced_rows = [
        (market, name, price * 2) for market, name, price in observations.values
    ]
    rows = [
        *observations.values,
        *higher_priced_rows,
        ("alone", "G", 1.0),
        ("P1", "H", None),
    ]
    offers_df = create_df(
        spark, "part_no string, distributor string, entry_price double", rows
    )
    offers_df = offers_df.selectExpr(
        "*", "'Acme' AS manufacturer", "1 AS round", "1L AS entry_quantity"
    )
    assert_same_rows(markups.fit_price_factors(offers_df, fetch_limit), expected)


def test_injected_anomalies_are_flagged_as_suspicious(spark, tmp_path):
    def make_scraped_quote(quote_id, **overrides):
        defaults = {
            "distributor": f"Seller {quote_id % 5}",
            "quote_date": f"2024-0{quote_id % 6 + 1}-20",
            "tiers": make_price_tiers((1, 1 + quote_id / 1000), (10, 0.9), (100, 0.8)),
        }
        return make_quote(quote_id, **{**defaults, **overrides})

    quotes = [make_scraped_quote(quote_id) for quote_id in range(120)]
    quotes += [
        *[make_scraped_quote(200, tiers=make_price_tiers((1, 0.001), (10, 0.0009)))]
        * 2,
        make_scraped_quote(201, stock=9_999_999_999),
        make_scraped_quote(
            202, tiers=make_price_tiers((1, 1.0), (10, 0.9), (100, 18.0), None)
        ),
        make_scraped_quote(203, manufacturer=None),
    ]
    scores_df = queries.quote_anomaly_scores(
        spark, write_tables(tmp_path, raw_quotes=quotes)
    )
    reasons = {
        row.quote_id: row.reason for row in scores_df.where("is_suspicious").collect()
    }
    assert reasons.pop(200) in ("market", "move")
    assert reasons == {201: "stock", 202: "ladder"}
    assert scores_df.count() == 123


def test_invalid_tiers_increase_ladder_score(spark, tmp_path):
    invalid_tiers = {
        200: (100, -1.0),
        201: (100, 0.0),
        202: (100, None),
        203: (10, 0.2),
        204: (0, 0.8),
    }
    quotes = [
        make_quote(
            quote_id,
            tiers=make_price_tiers(
                (1, 1.0), (5, 0.9), (10, 0.9), invalid_tiers.get(quote_id, (100, 0.8))
            ),
        )
        for quote_id in (*range(100), *invalid_tiers)
    ]
    scores_df = queries.quote_anomaly_scores(
        spark, write_tables(tmp_path, raw_quotes=quotes)
    )
    assert_same_rows(
        scores_df.selectExpr("quote_id", "ladder_score > 0", "reason", "is_suspicious"),
        [(quote_id, False, None, False) for quote_id in range(100)]
        + [(quote_id, True, "ladder", quote_id != 204) for quote_id in invalid_tiers],
    )


def test_model_fitting_raises_on_non_convergence(spark, sample_dir):
    tables = PriceTables.read(spark, sample_dir)
    with pytest.raises(RuntimeError, match="did not converge in 1 steps"):
        shapes.cluster_shapes(shapes.ladder_shapes(tables.live_offers), max_steps=1)
    with pytest.raises(RuntimeError, match="did not converge in 2 steps"):
        stockouts.predict_stock_outs(stock_levels(tables.normalized), max_steps=2)


@pytest.mark.parametrize("matrix", [[[math.nan, 0], [0, 1]], [[1, 3], [-3, 1]]])
def test_conjugate_gradient_raises_on_non_convergence(matrix):
    with pytest.raises(RuntimeError, match="did not converge"):
        markups._solve_conjugate_gradient(
            lambda x: matrix @ x, np.array([1.0, 2.0]), np.ones(2)
        )
