"""Select the distributors for each shopping list, given a shipping fee per distributor.

This is a facility location problem, solved by local search. The initial plan is the cheaper of
using the best single distributor and buying each line at its best offer. The search then applies
the best move that adds, drops or swaps one distributor, until no move reduces the cost.

The cost of a move is a sum over the lines. Small lists are optimized within a single task. Lists
detected as skewed are split into shards whose partial sums Spark aggregates, one job per move.
"""

import sys
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.operators.crowding import SkewedGroups, WorkLimit
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage, stage_measured

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_ORDER_FEE = 10.0
LINES_PER_TASK = 5_000

# Sentinel index for "no distributor" in a move, and the minimum relative saving to accept a move.
_NO_SELLER = -1
_MIN_SAVING = 1e-12


def optimize_order_plans(
    requests: DataFrame, costs: DataFrame, fee: float = DEFAULT_ORDER_FEE
) -> DataFrame:
    """Assign each request the ``distributor`` chosen by its list's plan, given ``line_costs``.

    ``plan_cost`` is the list's total line cost plus fees, and ``best_line_cost`` is the line's
    lowest cost at any distributor. All are null for a line that no distributor can fulfill.
    """
    if not fee >= 0:
        raise ValueError(f"the fee can't be {fee}")
    costs = stage(costs)
    initial_plans = stage(_build_initial_plans(costs, fee))
    lines = stage(_build_cost_vectors(costs, initial_plans))
    skew_split = SkewedGroups(lines, ["list_id"], WorkLimit(LINES_PER_TASK)).split(
        lines
    )
    plans = skew_split.map(
        partial(_optimize_small_lists, fee), partial(_optimize_large_lists, fee)
    )

    cheapest = "array_min(transform(plan, at -> struct(costs[at] AS cost, sellers[at] AS name)))"
    assignments = stage(
        skew_join(lines.drop("plan"), plans.union(), ["list_id"]).selectExpr(
            *("request_id", "list_id", "best_cost AS best_line_cost"),
            *(f"{cheapest}.name AS distributor", f"{cheapest}.cost AS line_cost"),
        )
    )
    plan_cost = F.sum("line_cost") + fee * F.count_distinct("distributor")
    totals = assignments.groupBy("list_id").agg(plan_cost.alias("plan_cost"))
    planned_lines = skew_join(assignments, totals, ["list_id"]).select(
        "request_id", "distributor", "line_cost", "best_line_cost", "plan_cost"
    )
    return requests.select("request_id", "list_id").join(
        planned_lines, "request_id", "left"
    )


def _build_initial_plans(costs: DataFrame, fee: float) -> DataFrame:
    """Return each list's sorted ``sellers`` and its initial ``plan`` as indices into that array."""
    seller_stats = costs.groupBy("list_id", "distributor").agg(
        F.expr("struct(count(*) AS lines, sum(cost) AS cost) AS alone"),
        F.expr(
            "struct(count_if(is_best) AS lines, sum(if(is_best, cost, 0)) AS cost) AS mixed"
        ),
    )
    list_stats = seller_stats.groupBy("list_id").agg(
        F.expr("sort_array(collect_list(distributor)) AS sellers"),
        F.expr("collect_list(distributor) FILTER (WHERE mixed.lines > 0) AS mix"),
        F.expr("struct(sum(mixed.lines) AS lines, sum(mixed.cost) AS cost) AS mixed"),
        F.expr(
            "min(struct(-alone.lines AS negated_lines, alone.cost, distributor)) AS single"
        ),
    )
    fees_saved = fee * (F.size("mix") - 1)
    covers_all_lines = F.expr("-single.negated_lines = mixed.lines")
    use_single_seller = covers_all_lines & (
        F.expr("single.cost - mixed.cost") < fees_saved
    )
    plan_sellers = F.when(use_single_seller, F.array("single.distributor")).otherwise(
        F.col("mix")
    )
    plan = F.transform(
        plan_sellers, lambda name: F.array_position("sellers", name).cast("int") - 1
    )
    return list_stats.select(
        "list_id", "sellers", plan.alias("plan"), F.col("mixed.lines").alias("n_lines")
    )


def _build_cost_vectors(costs: DataFrame, initial_plans: DataFrame) -> DataFrame:
    """Build each line's ``costs`` array over its list's sellers, with infinity for no offer."""
    lines = costs.groupBy("list_id", "request_id").agg(
        F.expr("map_from_entries(collect_list(struct(distributor, cost))) AS costs"),
        F.min("best_cost").alias("best_cost"),
    )
    cost_vector = F.expr(
        "transform(sellers, name -> coalesce(costs[name], double('inf')))"
    )
    return skew_join(lines, initial_plans, ["list_id"]).withColumn("costs", cost_vector)


def _optimize_small_lists(fee: float, lines: DataFrame) -> DataFrame:
    def run_local_search(group: pa.Table) -> pa.Table:
        costs = _build_cost_matrix(group)
        plan = group["plan"][0].as_py()
        while True:
            to_drop, to_add, totals = _evaluate_moves(costs, plan)
            totals += fee * (
                len(plan) + (to_add != _NO_SELLER) - (to_drop != _NO_SELLER)
            )
            if not totals[best_move := totals.argmin()] < totals[0] * (1 - _MIN_SAVING):
                return pa.table(
                    {
                        "list_id": group["list_id"][:1],
                        "plan": pa.array([plan], group["plan"].type),
                    }
                )
            plan = sorted(
                {*plan, int(to_add[best_move])} - {to_drop[best_move], _NO_SELLER}
            )

    lines_by_list = lines.select("list_id", "plan", "costs").groupBy("list_id")
    return lines_by_list.applyInArrow(run_local_search, "list_id long, plan array<int>")


def _optimize_large_lists(fee: float, lines: DataFrame) -> DataFrame:
    def evaluate_shard(shard: pa.Table) -> pa.Table:
        moves = _evaluate_moves(_build_cost_matrix(shard), shard["plan"][0].as_py())
        column_names = ["list_id", "leaving", "joining", "cost"]
        return pa.table(
            [pa.repeat(shard["list_id"][0], len(moves[0])), *moves], column_names
        )

    shard_expr = (
        f"pmod(xxhash64(request_id), ceil(n_lines / {LINES_PER_TASK})) AS share"
    )
    sharded_lines = lines.selectExpr("list_id", shard_expr, "costs")
    fee_delta = fee * F.expr(
        f"int(joining <> {_NO_SELLER}) - int(leaving <> {_NO_SELLER})"
    )
    plans = lines.select("list_id", "plan").distinct()
    converged_plans = []
    while True:
        best_moves = (
            skew_join(sharded_lines, plans, ["list_id"])
            .groupBy("list_id", "share")
            .applyInArrow(
                evaluate_shard, "list_id long, leaving int, joining int, cost double"
            )
            .groupBy("list_id", "leaving", "joining")
            .agg((F.sum("cost") + fee_delta).alias("cost"))
            .groupBy("list_id")
            .agg(
                F.expr("min(struct(cost, leaving, joining)) AS best"),
                F.expr("max(if(leaving = joining, cost, NULL)) AS as_it_is"),
            )
            .withColumn(
                "saves", F.col("best.cost") < F.col("as_it_is") * (1 - _MIN_SAVING)
            )
        )
        evaluated, metrics = stage_measured(
            plans.join(best_moves, "list_id"), open=F.count_if("saves")
        )
        converged_plans.append(evaluated.filter("NOT saves").select("list_id", "plan"))
        if not metrics["open"]:
            return reduce(DataFrame.union, converged_plans)
        next_plan = f"array_except(array_append(plan, best.joining), array(best.leaving, {_NO_SELLER}))"
        plans = evaluated.filter("saves").selectExpr("list_id", f"{next_plan} AS plan")


def _build_cost_matrix(lines: pa.Table) -> np.ndarray:
    """Build a line-by-seller cost matrix, with a last column of infinities for ``_NO_SELLER``."""
    costs = lines["costs"].combine_chunks().flatten().to_numpy().reshape(len(lines), -1)
    return np.column_stack([costs, np.full(len(lines), np.inf)])


def _evaluate_moves(
    costs: np.ndarray, plan: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each move's dropped seller, added seller and total line cost. Move 0 is a no-op."""
    to_drop = np.array([_NO_SELLER, *plan], dtype=np.int32)
    to_add = np.setdiff1d(
        np.arange(_NO_SELLER, costs.shape[1] - 1, dtype=np.int32), plan
    )
    assigned_seller = to_drop[costs[:, to_drop].argmin(axis=1)]
    cheapest, second_cheapest = np.partition(costs[:, to_drop], 1, axis=1)[:, :2].T
    costs_after_drop = (
        np.where(assigned_seller == seller, second_cheapest, cheapest)[:, None]
        for seller in to_drop
    )
    totals = [
        np.minimum(line_costs, costs).sum(axis=0)[to_add]
        for line_costs in costs_after_drop
    ]
    return (
        np.repeat(to_drop, len(to_add)),
        np.tile(to_add, len(to_drop)),
        np.concatenate(totals),
    )
