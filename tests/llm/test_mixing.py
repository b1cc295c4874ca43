"""Tests for the training mix against hand-computed targets and numerically integrated schedules."""

import math
from random import Random

import numpy as np
import pytest

from quoteladder.llm.mixing import (
    Budget,
    assign_schedules_round_robin,
    plan_mix,
    training_order,
    with_stored_order,
)
from tests import plain
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def create_sized_documents(spark, sizes_by_source):
    """Create a DataFrame with one document per word count listed for each source."""
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [(n, "la " * size, "en", source) for n, (source, size) in enumerate(pairs)]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(any_spark):
    # Splitting 1,500 words 3:1:2:3 caps B immediately and the null source after one redistribution.
    docs = create_sized_documents(
        any_spark, {"B": [10] * 5, "a": [10] * 40, "é": [10] * 30, None: [10] * 25}
    )
    plan = plan_mix(docs, assign_schedules_round_robin(docs, [(4, 2), (0, 2), (2,)]))
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    expected = [("B", 50, 100.0, 100), (None, 250, 500.0, 500)]
    assert_same_rows(
        totals, [*expected, ("a", 400, 300.0, 300), ("é", 300, 600.0, 600)]
    )


def test_cumulative_word_count_follows_schedule_integral(spark):
    rng = Random(1)
    schedules = {
        "fading": [3.0, 0.0],
        "rising": [0.0, 1.0, 4.0],
        "paused": [2.0, 0.0, 0.0, 2.0],
    }
    docs = create_sized_documents(
        spark, {name: [rng.randint(1, 20) for _ in range(300)] for name in schedules}
    )
    plan = plan_mix(
        docs, create_df(spark, SCHEDULES_SCHEMA, schedules.items()), Budget(1.8, 2.5)
    ).collect()

    times = np.linspace(0, 1, 100_001)
    for source, rows in plain.group_by_key((row.source, row) for row in plan).items():
        weights = np.interp(
            times, np.linspace(0, 1, len(schedules[source])), schedules[source]
        )
        cumulative_target = rows[0].target * weights.cumsum() / weights.sum()
        positions, sizes = np.array(
            sorted((position, row.size) for row in rows for position in row.positions)
        ).T
        assert np.interp(positions, times, cumulative_target) == pytest.approx(
            sizes.cumsum() - sizes / 2, abs=0.3
        )
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 10
        epochs = rows[0].target / rows[0].source_size
        assert {len(row.positions) for row in rows} == {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = create_sized_documents(spark, {"hot": [3] * 200, "rare": [3] * 20})
    schedules = assign_schedules_round_robin(docs, [(1,)])
    baseline = plan_mix(docs, schedules).select("doc_id", "positions").collect()
    assert_same_rows(
        plan_mix(docs.repartition(7), schedules).select("doc_id", "positions"), baseline
    )
    assert sorted(
        plan_mix(docs, schedules, seed=1).select("doc_id", "positions").collect()
    ) != sorted(baseline)


def test_sources_without_valid_schedule_are_not_sampled(spark):
    invalid_schedules = {
        "null": None,
        "empty": [],
        "gap": [1.0, None],
        "below": [-1.0, 5.0],
        "nan": [math.nan],
    }
    schedules = {"used": [1.0], "zero": [0.0, 0.0], **invalid_schedules}
    docs = create_sized_documents(spark, dict.fromkeys([*schedules, "unlisted"], [5]))
    plan = plan_mix(docs, create_df(spark, SCHEDULES_SCHEMA, schedules.items()))
    assert plan.count() == 8
    assert_same_rows(
        plan.filter("taken > 0 OR target > 0").select("source", "taken"), [("used", 10)]
    )


def test_edge_case_rows_are_planned_and_returned_intact_in_order(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    plan = plan_mix(docs, assign_schedules_round_robin(docs, [(1, 2)]), Budget(2, 2))
    assert sorted(row.size for row in plan.collect()) == [
        0,
        0,
        0,
        0,
        1,
        6,
        30,
        40,
        40,
        40,
        150_000,
    ]

    ordered_df = training_order(docs, plan)
    assert ordered_df.columns == docs.columns
    rows = ordered_df.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    non_blank_rows = [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    assert_same_rows([row[:4] for row in rows], non_blank_rows * 2)


def test_order_is_recoverable_after_parquet_round_trip(spark, tmp_path):
    docs = create_sized_documents(spark, {"web": range(1, 300)})
    ordered_df = docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    ordered_df.write.parquet(f"{tmp_path}/mix")
    reloaded_df = with_stored_order(spark.read.parquet(f"{tmp_path}/mix")).orderBy(
        "stored_order"
    )
    assert [row.doc_id for row in reloaded_df.collect()] == list(range(299))


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        training_order(
            docs, plan_mix(docs, assign_schedules_round_robin(docs, [(1,)]))
        ).collect()
        == []
    )
