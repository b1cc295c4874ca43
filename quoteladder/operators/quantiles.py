"""Exact per-group quantiles in bounded memory, regardless of group size.

Uses the nearest-rank method: the quantile for a fraction p is the ceil(p * n)-th smallest of a
group's n non-null values, so it is never interpolated. Null keys also form groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.numbers import quantile_of_sorted
from quoteladder.operators.crowding import SkewedGroups
from quoteladder.operators.grouping import sort_aggregate
from quoteladder.operators.joins import skew_join
from quoteladder.operators.running import with_sliced_running_aggregates
from quoteladder.operators.staging import stage

Fractions = Mapping[str, float]


def quartile_fractions(suffix: str = "") -> dict[str, float]:
    """Return the three quartile fractions, keyed by their standard column names."""
    return {f"q1{suffix}": 0.25, f"median{suffix}": 0.5, f"q3{suffix}": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Fractions,
    *aggregates: Column,
    crowded: SkewedGroups | None = None,
) -> DataFrame:
    """Compute the quantile for each named fraction, plus any extra ``aggregates``, per group.

    Skewed groups are detected first unless ``crowded`` is provided, so the input should be cheap
    to scan twice. Detection on a subset of the keys is sufficient.
    """
    skew_split = (crowded or SkewedGroups(df, keys)).split(df)
    return skew_split.map(
        lambda regular_df: small_group_quantiles(
            regular_df, keys, value_col, fractions, *aggregates
        ),
        lambda skewed_df: large_group_quantiles(
            stage(skewed_df), keys, value_col, fractions, *aggregates
        ),
    ).union()


def small_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Fractions,
    *aggregates: Column,
) -> DataFrame:
    """Compute exact quantiles for groups known to be small enough to sort as a single array."""
    values = F.sort_array(F.collect_list(value_col)).alias("_values")
    quantiles = {
        name: quantile_of_sorted(F.col("_values"), p) for name, p in fractions.items()
    }
    return (
        sort_aggregate(df, keys, values, *aggregates)
        .withColumns(quantiles)
        .drop("_values")
    )


def large_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Fractions,
    *aggregates: Column,
) -> DataFrame:
    """Compute exact quantiles with a distributed sort. Scans the input twice."""
    stats = stage(
        df.groupBy(*keys).agg(F.count(value_col).alias("n_ranked"), *aggregates)
    )
    rank_ranges = stats.select(*keys, F.lit(0).alias("n_skipped"), "n_ranked")
    quantiles = quantiles_from_ranks(
        rank_distinct_values(df, keys, value_col),
        rank_ranges,
        keys,
        value_col,
        fractions,
    )
    return skew_join(stats.drop("n_ranked"), quantiles, keys, "left", nulls_match=True)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with ``n_equal`` and ``n_below`` row counts."""
    non_null = df.filter(F.isnotnull(value_col))
    value_counts = non_null.groupBy(*keys, value_col).agg(F.count("*").alias("n_equal"))
    ranked = with_sliced_running_aggregates(
        value_counts, keys, [value_col], {"n_below": (F.sum, F.col("n_equal"))}
    )
    return ranked.withColumn("n_below", F.zeroifnull("n_below"))


def quantiles_from_ranks(
    ranked: DataFrame,
    rank_ranges: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Fractions,
) -> DataFrame:
    """Compute per-group quantiles over a rank range of the ``rank_distinct_values`` output.

    Each range covers the ``n_ranked`` values that follow the first ``n_skipped``.
    """
    cumulative_count = F.expr("n_below + n_equal - n_skipped")
    quantiles = (
        F.min(
            F.when(cumulative_count >= F.ceil(F.col("n_ranked") * p), F.col(value_col))
        ).alias(name)
        for name, p in fractions.items()
    )
    return (
        skew_join(ranked, rank_ranges, keys, nulls_match=True)
        .groupBy(*keys)
        .agg(*quantiles)
    )
