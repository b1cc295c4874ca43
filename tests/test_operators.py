"""Tests for the generic operators against brute-force results, with and without data skew."""

import math
import statistics
import time
from itertools import accumulate, pairwise
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quoteladder.operators import bounds, crowding, graphs, ranking, staging
from quoteladder.operators.columns import suffix_non_key_columns
from quoteladder.operators.concurrency import run_concurrently
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import exact_quantiles, quartile_fractions
from quoteladder.operators.range_statistics import range_statistics
from quoteladder.operators.ranges import range_join
from quoteladder.operators.running import with_running_aggregates
from quoteladder.operators.staging import create_scratch_folder, scratch_scope, stage
from quoteladder.sources import folders
from tests import plain
from tests.building import create_df
from tests.checking import assert_same_rows, with_read_counter

VALUES_SCHEMA = "key string, value double"
RANGES_SCHEMA = "key string, from_quantity bigint, to_quantity bigint, value double"


@pytest.fixture(scope="module")
def values():
    """Return rows for a hot key whose extreme outliers mask milder ones, plus edge-case groups."""
    rng = Random(5)
    rows = [("hot", round(rng.uniform(1, 1.2), 2)) for _ in range(120)]
    rows += [
        ("hot", value) for value in [1e6] * 25 + [400.0] * 10 + [15.0] * 25 + [0.001]
    ]
    rows += [(None, float(number)) for number in range(20)]
    rows += [("small", value) for value in (1.0, 1.0, 1.1, 1.2, 50.0, None, math.inf)]
    return (
        rows
        + [("alone", 7.0), ("nothing", None), ("nan", math.nan)]
        + [("equal", 0.1)] * 2
    )


def session_with_shared_dir(spark, shared_dir):
    """Create a session that uses `shared_dir` as its checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(shared_dir))
    return session


def group_finite_values(rows):
    return plain.group_by_key(
        row for row in rows if row[1] is not None and math.isfinite(row[1])
    )


def test_quantiles_are_exact(any_spark, values):
    result_df = exact_quantiles(
        create_df(any_spark, VALUES_SCHEMA, values),
        ["key"],
        "value",
        quartile_fractions(),
    )
    expected = [
        (key, *(plain.quantile(group, p) for p in (0.25, 0.5, 0.75)))
        for key, group in plain.group_by_key(values).items()
    ]
    assert_same_rows(result_df, expected)


def test_outlier_bounds_accept_any_columns_and_use_value_column_as_suffix(
    spark, values
):
    df = create_df(spark, VALUES_SCHEMA, values).toDF("shop", "lead_time")
    bounds_df = bounds.compute_outlier_bounds(df, ["shop"], "lead_time")
    assert all(name.endswith("_lead_time") for name in bounds_df.columns[1:])
    bounds_by_shop = {row.shop: row[1:] for row in bounds_df.collect()}
    assert bounds_by_shop["alone"] == (7, 7, 7, 7, None, 0, *(-math.inf, math.inf) * 3)
    assert bounds_by_shop["equal"] == pytest.approx(
        (0.1, 0.1, 0.1, 0.1, 0, 0, 0.1, 0.1, 0.1, 0.1, 0.01, 1)
    )
    assert bounds_by_shop["nothing"] == bounds_by_shop["nan"] == (None,) * 12


def test_outliers_are_strictly_outside_bounds(any_spark, values):
    outliers_df = bounds.find_outliers(
        create_df(any_spark, VALUES_SCHEMA, values), ["key"], "value"
    )
    expected = [
        (key, value, low, high)
        for key, group in group_finite_values(values).items()
        for low, high in [plain.final_bounds(group)]
        for value in group
        if not low <= value <= high
    ]
    assert_same_rows(
        outliers_df.select("key", "value", "outlier_lb", "outlier_up"), expected
    )


def test_trim_outliers_iterates_until_convergence(any_spark, values):
    expected = [
        (key, *plain.compute_trimmed_stats(group))
        for key, group in group_finite_values(values).items()
    ]
    assert max(row[3] for row in expected) > 1
    result_df = bounds.trim_outliers(
        create_df(any_spark, VALUES_SCHEMA, values), ["key"], "value"
    )
    assert_same_rows(result_df, expected)


def test_trimming_large_group_without_skew_handling_finishes_within_a_minute(spark):
    values = (
        [1 + n % 1000 / 5000 for n in range(280_000)] + [15.0] * 60_000 + [1e6] * 60_000
    )
    df = create_df(spark, VALUES_SCHEMA, [("hot", value) for value in values])
    no_skewed_groups = crowding.SkewedGroups(df.limit(0), ["key"])
    start_time = time.monotonic()
    actual = bounds.trim_outliers(
        df, ["key"], "value", crowded=no_skewed_groups
    ).collect()
    assert time.monotonic() - start_time < 60
    assert_same_rows(actual, [("hot", *plain.compute_trimmed_stats(values))])
    assert actual[0].n_passes == 2


def test_running_totals_carry_across_partitions(any_spark):
    rng = Random(2)
    rows = [
        (rng.choice(["hot"] * 40 + ["a", None]), n, rng.randrange(9))
        for n in range(300)
    ]
    aggregates = {"before": (F.sum, F.col("amount"))}
    df = create_df(any_spark, "key string, place int, amount int", rows)
    expected = [
        (*row, preceding_total)
        for group in plain.group_by_key(
            (row[0], row) for row in reversed(rows)
        ).values()
        for row, preceding_total in zip(
            group, [None, *accumulate(row[2] for row in group)]
        )
    ]
    assert_same_rows(
        with_running_aggregates(df, ["key"], [F.desc("place")], aggregates), expected
    )


def test_range_join_counts_each_covering_range_once_across_int64_domain(any_spark):
    endpoints = [
        -(2**63),
        -(2**63) + 1,
        -9,
        -8,
        -1,
        0,
        1,
        2,
        3,
        7,
        8,
        100,
        2**62,
        2**63 - 1,
    ]
    ranges = [
        (key, a, b, 1.0)
        for key in ("a", None)
        for a in endpoints
        for b in endpoints
        if a <= b
    ]
    points = [
        (key, q) for key in ("a", None) for q in {*endpoints, *range(-12, 12), 2**40}
    ]
    sum_expr = F.sum("value").alias("value")
    joined_df = range_join(
        create_df(any_spark, "key string, quantity bigint", points),
        create_df(any_spark, RANGES_SCHEMA, ranges),
        ["key"],
        [sum_expr],
    )
    expected = [
        (
            key,
            q,
            sum(
                value
                for range_key, a, b, value in ranges
                if range_key == key and a <= q <= b
            ),
        )
        for key, q in points
    ]
    assert_same_rows(joined_df.groupBy("key", "quantity").agg(sum_expr), expected)


def test_range_statistics_match_brute_force(crowded_spark):
    rng = Random(8)
    starts = [rng.randrange(-20, 200) for _ in range(3000)]
    ranges = [
        ("a", a, a + rng.randrange(60), rng.randrange(1500) / 1e3) for a in starts
    ]
    ranges += [("a", 0, 50, 1e9), ("a", 900, 900, 0.3), *[("b", 5, 9, 0.1)] * 3]
    points = [("a", q) for q in (*range(-30, 270), 900)] + [
        ("b", 5),
        ("b", 10),
        ("c", 1),
    ]
    values_by_point = plain.group_by_key(
        ((key, q), value)
        for key, q in points
        for range_key, a, b, value in ranges
        if range_key == key and a <= q <= b
    )
    expected = [
        (
            *point,
            *(plain.quantile(group, p) for p in (0.25, 0.5, 0.75)),
            *(min(group), max(group), statistics.mean(group)),
            statistics.stdev(group) if len(group) > 1 else None,
        )
        for point, group in values_by_point.items()
    ]
    points_df = create_df(crowded_spark, "key string, quantity bigint", points)
    result_df = range_statistics(
        points_df, create_df(crowded_spark, RANGES_SCHEMA, ranges), ["key"], "value"
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("listed", "broadcast"), [(10, 10), (1, 10), (1, 1)])
def test_split_and_mark_handle_any_number_of_skewed_groups(
    spark, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(crowding, "LISTED_GROUPS", listed)
    monkeypatch.setattr(crowding, "BROADCAST_GROUPS", broadcast)
    skewed_rows = [("a",), ("b",), (None,)] * 4
    regular_rows = [("c",)] * 3
    df = create_df(spark, "key string", skewed_rows + regular_rows)
    skewed = crowding.SkewedGroups(df, ["key"], crowding.WorkLimit(3))
    split = skewed.split(df)
    assert_same_rows(split.ordinary, regular_rows)
    assert_same_rows(split.crowded, skewed_rows)
    assert_same_rows(
        skewed.mark(df, "flag"),
        [(*row, row in skewed_rows) for row in skewed_rows + regular_rows],
    )


def test_skew_detection_reads_input_once_with_many_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(crowding, "LISTED_GROUPS", 1)
    df, read_counter = with_read_counter(
        spark.range(100).selectExpr("id % 10 AS key"), "key"
    )
    crowding.SkewedGroups(df, ["key"], crowding.WorkLimit(3))
    assert read_counter.value == 100


def test_large_group_is_skewed_only_above_per_core_share(spark):
    row_threshold = crowding.SMALL_ROW_COUNT
    cores = spark.sparkContext.defaultParallelism
    for total_rows, is_skewed in [
        (row_threshold * cores, cores > 1),
        (2 * row_threshold * cores, False),
    ]:
        df = spark.range(total_rows).selectExpr(f"greatest(id, {row_threshold}) AS key")
        assert (
            crowding.SkewedGroups(df, ["key"]).split(df).crowded is not None
        ) == is_skewed


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [("a", 1.0)]),
        ("inner", True, [("a", 1.0), (None, 2.0)]),
        ("left", False, [("a", 1.0), ("b", None), (None, None)]),
        ("semi", False, [("a",)]),
        ("anti", True, [("b",)]),
    ],
)
def test_skew_join_matches_null_keys_only_when_enabled(
    spark, how, nulls_match, expected
):
    left_df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    right_df = create_df(spark, VALUES_SCHEMA, [("a", 1.0), (None, 2.0)])
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how, nulls_match=nulls_match), expected
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type on both sides: key"):
        skew_join(
            create_df(spark, "key int", [(1,)]),
            create_df(spark, "key bigint", [(1,)]),
            ["key"],
        )


@pytest.mark.parametrize("size", [3, 1200])
def test_top_per_group_ranks_rows_for_small_and_large_limits(spark, size):
    df = spark.range(4000).selectExpr("if(id < 2, NULL, 'hot') AS key", "id")
    expected = [(None, 1, 1), (None, 0, 2)] + [
        ("hot", 4000 - n, n) for n in range(1, size + 1)
    ]
    assert_same_rows(ranking.top_per_group(df, ["key"], [F.desc("id")], size), expected)


def test_sample_per_group_is_uniform_and_treats_duplicates_as_separate_rows(spark):
    df = spark.range(40_000).selectExpr(
        "id DIV 100 AS key", "greatest(id % 100, 49) AS value"
    )
    samples_by_key = plain.group_by_key(
        ranking.sample_per_group(df, ["key"], 10, seed=1).collect()
    )
    assert [len(group) for group in samples_by_key.values()] == [10] * 400
    samples = [value for group in samples_by_key.values() for value in group]
    assert samples.count(49) / len(samples) == pytest.approx(0.5, abs=0.03)
    assert statistics.mean(value for value in samples if value > 49) == pytest.approx(
        74.5, abs=1.5
    )


@pytest.fixture(scope="module")
def links():
    """Return edges for a long shuffled chain, a large star, a cycle, a duplicate and a self-loop."""
    chain = Random(4).sample(range(100, 160), 60)
    star = [(500, leaf) for leaf in range(300, 420)]
    return [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (3, 1), (3, 3)]


def test_connected_components_are_labeled_by_smallest_node(spark, links):
    nodes = {node for edge in links for node in edge}
    expected = [(node, min(plain.shortest_path_lengths(links, node))) for node in nodes]
    assert_same_rows(
        graphs.connected_components(create_df(spark, "a int, b int", links)), expected
    )


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_find_nearest_sources_handles_long_paths_and_breaks_ties_by_smallest_id(
    request, links, session
):
    spark = request.getfixturevalue(session)
    # Two chains merge at a midpoint and share a tail. With skew handling, each hop costs a Spark job.
    tail_length = 3000 if session == "spark" else 8
    merge_path = [*range(1000, 1035)]
    links = [
        *links,
        *pairwise(merge_path),
        *pairwise([1017, *range(2000, 2000 + tail_length)]),
    ]
    links += pairwise([1000, *range(9000, 9019)])
    sources = [*range(100, 160, 7), 310, 305, 999, merge_path[0], merge_path[-1]]
    candidates_by_node = plain.group_by_key(
        (node, (hops, source))
        for source in sources
        for node, hops in plain.shortest_path_lengths(links, source).items()
    )
    sources_df = create_df(spark, "node int", [(source,) for source in sources])
    result_df = graphs.find_nearest_sources(
        create_df(spark, "a int, b int", links), sources_df
    )
    assert_same_rows(
        result_df,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_graph_traversal_prunes_edges_each_hop_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    session = session_with_shared_dir(spark, tmp_path)
    edge_counts = []
    original_edges_ahead = graphs._edges_ahead

    def record_edge_count(edges, frontier):
        remaining_df, should_continue = original_edges_ahead(edges, frontier)
        edge_counts.append(remaining_df.count())
        return remaining_df, should_continue

    monkeypatch.setattr(graphs, "_edges_ahead", record_edge_count)
    chain_df = create_df(session, "a int, b int", pairwise(range(5)))
    assert (
        graphs.find_nearest_sources(
            chain_df, create_df(session, "node int", [(0,)])
        ).count()
        == 5
    )
    assert edge_counts == [7, 5, 3, 1, 0]
    assert len(list(tmp_path.iterdir())) == 5
    assert graphs.connected_components(chain_df).count() == 5
    assert len(list(tmp_path.iterdir())) == 6


def test_suffix_is_added_to_non_key_columns_only(spark):
    renamed_df = suffix_non_key_columns(
        create_df(spark, "a int, key int, b int", []), ["key"], "old"
    )
    assert renamed_df.columns == ["a_old", "key", "b_old"]


def test_staged_tables_are_removed_from_shared_dir_on_scope_exit(spark, tmp_path):
    session = session_with_shared_dir(spark, tmp_path)
    (tmp_path / "of-another-job").mkdir()
    with scratch_scope():
        assert stage(session.range(5)).count() == 5
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["of-another-job"]


def test_staging_requires_shared_dir_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert staging._get_scratch_root(make_fake_session("local[8]")).startswith(
        "file:///"
    )
    for master in ("yarn", "local-cluster[3,2,1024]"):
        with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
            staging._get_scratch_root(make_fake_session(master))


def test_concurrent_actions_share_scratch_scope_and_propagate_errors(spark):
    with scratch_scope():
        scratch_dir, count = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "test"), spark.range(3).count
        )
        assert count == 3 and folders.exists(spark, scratch_dir)
    assert not folders.exists(spark, scratch_dir)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
