"""Compute per-group outlier bounds and use them to detect or trim outliers.

Non-finite values are ignored. Each operator first detects skewed groups unless ``crowded`` is
provided; detection on a subset of the keys is sufficient.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.binding import let
from quoteladder.functions.numbers import is_finite, quantile_of_sorted, sample_stddev
from quoteladder.operators.columns import suffix_non_key_columns
from quoteladder.operators.crowding import SkewedGroups
from quoteladder.operators.grouping import sort_aggregate
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import (
    exact_quantiles,
    large_group_quantiles,
    quantiles_from_ranks,
    quartile_fractions,
    rank_distinct_values,
)
from quoteladder.operators.staging import stage, stage_measured

# A group's ``size``, ``q1``, ``median`` and ``q3``, as DataFrame columns or named expressions.
_Summary = DataFrame | Mapping[str, Column]
_Bounds = tuple[Column, Column]


@dataclass(frozen=True)
class OutlierThresholds:
    """Thresholds for how far a value must be from its group's mean or median to be an outlier."""

    stddevs: float = 5.0
    iqrs: float = 5.0
    low_factor: float = 0.1
    high_factor: float = 10.0

    def classical(self, stats: _Summary) -> _Bounds:
        """Return bounds around the mean, based on the standard deviation."""
        return _symmetric_bounds(
            stats["mean"], stats["stddev"] * self.stddevs, stats["size"]
        )

    def robust(self, stats: _Summary) -> _Bounds:
        """Return bounds around the median, based on the interquartile range."""
        return _symmetric_bounds(
            stats["median"], (stats["q3"] - stats["q1"]) * self.iqrs, stats["size"]
        )

    def final(self, stats: _Summary) -> _Bounds:
        """Return the robust bounds, widened to tolerate small deviations in low-variance groups."""
        (low, high), median = self.robust(stats), stats["median"]
        return F.least(low, median * self.low_factor), F.greatest(
            high, median * self.high_factor
        )


def compute_outlier_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    thresholds: OutlierThresholds = OutlierThresholds(),
    crowded: SkewedGroups | None = None,
) -> DataFrame:
    """Compute summary statistics and the classical, robust and final outlier bounds per group.

    A group's only value is never an outlier. Non-key columns are suffixed with ``value_col``.
    """
    finite = df.select(
        *keys, F.when(is_finite(F.col(value_col)), F.col(value_col)).alias(value_col)
    )
    stats = exact_quantiles(
        finite,
        keys,
        value_col,
        quartile_fractions(),
        F.count(value_col).alias("size"),
        F.avg(value_col).alias("mean"),
        sample_stddev(value_col).alias("stddev"),
        crowded=crowded,
    )
    bounds = stats.select(
        *(*keys, "median", "q1", "q3", "mean", "stddev"),
        F.expr("q3 - q1").alias("iqr"),
        *_alias_bounds(thresholds.classical(stats), "std_outlier"),
        *_alias_bounds(thresholds.robust(stats), "iqr_outlier"),
        *_alias_bounds(thresholds.final(stats), "outlier"),
    )
    return suffix_non_key_columns(bounds, keys, value_col)


def find_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    thresholds: OutlierThresholds = OutlierThresholds(),
    crowded: SkewedGroups | None = None,
) -> DataFrame:
    """Return outlier rows with their group's ``median``, ``outlier_lb`` and ``outlier_up``."""
    payload = F.struct(*(name for name in df.columns if name not in keys))

    def build_bound_columns(stats: _Summary) -> list[Column]:
        return [
            stats["median"].alias("median"),
            *_alias_bounds(thresholds.final(stats), "outlier"),
        ]

    def is_outlier(value: Column) -> Column:
        return ~value.between(F.col("outlier_lb"), F.col("outlier_up"))

    def find_in_small_groups(regular_df: DataFrame) -> DataFrame:
        return (
            sort_aggregate(regular_df, keys, F.collect_list(payload).alias("_members"))
            .withColumn("_values", F.sort_array(F.col("_members")[value_col]))
            .select(
                *keys,
                "_members",
                *build_bound_columns(_summarize_sorted(F.col("_values"))),
            )
            .select(
                "*",
                F.inline(F.filter("_members", lambda row: is_outlier(row[value_col]))),
            )
            .drop("_members")
        )

    def find_in_large_groups(skewed_df: DataFrame) -> DataFrame:
        skewed_df = stage(skewed_df)
        stats = large_group_quantiles(
            skewed_df, keys, value_col, quartile_fractions(), F.count("*").alias("size")
        )
        bounds = stage(stats.select(*keys, *build_bound_columns(stats)))
        return skew_join(skewed_df, bounds, keys, nulls_match=True).filter(
            is_outlier(F.col(value_col))
        )

    finite = df.filter(is_finite(F.col(value_col)))
    skew_split = (crowded or SkewedGroups(finite, keys)).split(finite)
    return skew_split.map(find_in_small_groups, find_in_large_groups).union()


def trim_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    thresholds: OutlierThresholds = OutlierThresholds(),
    crowded: SkewedGroups | None = None,
) -> DataFrame:
    """Iteratively remove values outside the final bounds until convergence and summarize the rest.

    Extreme outliers widen the bounds and can mask smaller ones, so the pass count is not capped.
    """
    finite = df.select(*keys, value_col).filter(is_finite(F.col(value_col)))
    skew_split = (crowded or SkewedGroups(finite, keys)).split(finite)
    trimmed = skew_split.map(
        lambda regular_df: _trim_small_groups(regular_df, keys, value_col, thresholds),
        lambda skewed_df: _trim_large_groups(skewed_df, keys, value_col, thresholds),
    )
    return trimmed.union().select(
        *keys,
        F.col("n_values").cast("bigint"),
        F.col("size").cast("bigint").alias("n_kept"),
        "n_passes",
        *(
            F.col(name).alias(f"{name}_{value_col}")
            for name in ("min", "median", "max")
        ),
    )


def _trim_small_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, thresholds: OutlierThresholds
) -> DataFrame:
    """Trim each group's sorted array by tracking two offsets, as a pass only removes the tails."""
    values = F.col("_values")

    def make_state(*fields: Column) -> Column:
        names = ("start", "end", "passes", "settled")
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    def slice_values(state: Column) -> Column:
        return F.slice(values, state.start + 1, state.end - state.start)

    def trim_once(state: Column, _: Column) -> Column:
        def apply_bounds(bounds: Column) -> Column:
            low, high = bounds[0], bounds[1]
            start = F.greatest(state.start, F.size(F.filter(values, lambda x: x < low)))
            end = F.least(state.end, F.size(F.filter(values, lambda x: x <= high)))
            in_bounds = (values[state.start] >= low) & (values[state.end - 1] <= high)
            converged = make_state(state.start, state.end, state.passes, F.lit(True))
            trimmed = make_state(start, end, state.passes + 1, F.lit(False))
            return F.when(in_bounds, converged).otherwise(trimmed)

        bounds = let(
            slice_values(state),
            lambda arr: F.array(*thresholds.final(_summarize_sorted(arr))),
        )
        return F.when(state.settled, state).otherwise(let(bounds, apply_bounds))

    # Every pass but the last removes a value, so there can't be more passes than values.
    initial_state = make_state(F.lit(0), F.size(values), F.lit(0), F.lit(False))
    retained = F.col("_kept")
    return (
        sort_aggregate(
            df, keys, F.sort_array(F.collect_list(value_col)).alias("_values")
        )
        .withColumn("_end", F.aggregate(values, initial_state, trim_once))
        .withColumn("_kept", slice_values(F.col("_end")))
        .select(
            *keys,
            F.size(values).alias("n_values"),
            F.col("_end.passes").alias("n_passes"),
            F.array_min(retained).alias("min"),
            F.array_max(retained).alias("max"),
            *(
                column.alias(name)
                for name, column in _summarize_sorted(retained).items()
            ),
        )
    )


def _trim_large_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, thresholds: OutlierThresholds
) -> DataFrame:
    """Trim groups across tasks. A pass only removes the tails, so values are ranked just once."""
    ranked = stage(rank_distinct_values(df, keys, value_col))
    retained = ranked.withColumn("n_values", F.lit(None).cast("bigint"))
    converged = []
    for n_passes in count():
        rank_ranges = stage(
            retained.groupBy(*keys).agg(
                F.coalesce(F.max("n_values"), F.sum("n_equal")).alias("n_values"),
                F.min("n_below").alias("n_skipped"),
                F.sum("n_equal").alias("n_ranked"),
                F.min(value_col).alias("min"),
                F.max(value_col).alias("max"),
            )
        )
        metrics = quantiles_from_ranks(
            ranked, rank_ranges, keys, value_col, quartile_fractions()
        )
        stats = skew_join(rank_ranges, metrics, keys, nulls_match=True)
        stats = stats.withColumnRenamed("n_ranked", "size").drop("n_skipped")
        low, high = thresholds.final({name: F.col(name) for name in stats.columns})
        in_bounds = (F.col("min") >= low) & (F.col("max") <= high)
        stats, metrics = stage_measured(stats, unsettled=F.count_if(~in_bounds))
        converged.append(
            stats.filter(in_bounds).withColumn("n_passes", F.lit(n_passes))
        )
        if not metrics["unsettled"]:
            return reduce(DataFrame.unionByName, converged)
        bounds = F.greatest(low, "min").alias("_low"), F.least(high, "max").alias(
            "_high"
        )
        unconverged = stats.filter(~in_bounds).select(*keys, "n_values", *bounds)
        retained = skew_join(ranked, unconverged, keys, nulls_match=True)
        retained = retained.filter(
            F.col(value_col).between(F.col("_low"), F.col("_high"))
        )


def _summarize_sorted(values: Column) -> dict[str, Column]:
    quartiles = {
        name: quantile_of_sorted(values, p) for name, p in quartile_fractions().items()
    }
    return {"size": F.size(values), **quartiles}


def _symmetric_bounds(centre: Column, distance: Column, size: Column) -> _Bounds:
    margin = F.when(size == 1, math.inf).otherwise(distance)
    return centre - margin, centre + margin


def _alias_bounds(bounds: _Bounds, prefix: str) -> _Bounds:
    return bounds[0].alias(f"{prefix}_lb"), bounds[1].alias(f"{prefix}_up")
