"""Regression tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from quoteladder.demand import queries as demand
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage_measured
from quoteladder.pricing import queries as pricing
from quoteladder.pricing import shared
from quoteladder.pricing.tables import PriceTables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["benchmark", "current_prices", "price_history", "price_range", "offer_rounds"],
)
def test_price_tables_use_one_scan_and_one_shuffle(spark, sample_dir, plan_of, name):
    operators = extract_plan_operators(
        plan_of(getattr(PriceTables.read(spark, sample_dir), name))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [
        operator
        for operator in operators
        if re.search("Python|Join|Cartesian", operator)
    ]


def test_rate_once_uses_one_scan_and_one_shuffle(
    any_spark, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def record_plan_and_stage(df, **metrics):
        plans.append(plan_of(df))
        return stage_measured(df, **metrics)

    monkeypatch.setattr(shared, "stage_measured", record_plan_and_stage)
    PriceTables.read(any_spark, awkward_dir).rate_once(whole_period=True)
    operators = extract_plan_operators(plans[-1])
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_current_prices_push_down_date_and_validity_filters(
    spark, awkward_dir, plan_of
):
    plan = plan_of(PriceTables.read(spark, awkward_dir).current_prices)
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert "In(quote_date, [2024-06-15," in pushed_filters
    assert (
        "GreaterThan(stock,0)" in pushed_filters
        and "IsNotNull(buy_url)" in pushed_filters
    )


def test_price_lookups_read_three_columns_and_do_not_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(pricing.price_at_quantity(spark, sample_dir))
    assert "ReadSchema: struct<quote_id:bigint,stock:bigint,tiers:" in plan
    assert "Exchange" not in extract_plan_operators(plan)


def test_samples_are_limited_before_shuffle(spark, sample_dir, plan_of):
    operators = extract_plan_operators(
        plan_of(demand.category_sample(spark, sample_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "TakeOrderedAndProject" in extract_plan_operators(
        plan_of(demand.top_click_parts(spark, sample_dir))
    )


def test_skew_join_splits_hot_key_when_joining_back_aggregate(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 50 > 0, -1, id) AS key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(F.col("last") - F.col("id")))
    totals_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)
