"""Exact statistics over the ranges covering each quantity, without materializing every pair.

For a single key, joining n ranges to m quantities can produce n * m pairs. These operators run in
O((n + m) log n) and never shuffle all rows of a key to one task. Inputs have the same schema as for
``range_join``; points must be distinct and nulls are not allowed. Both are scanned more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import Fractions, quartile_fractions
from quoteladder.operators.ranges import ENDPOINT_COLUMNS, range_join
from quoteladder.operators.running import (
    with_row_number,
    with_sliced_running_aggregates,
)
from quoteladder.operators.staging import stage, stage_measured

# Number of bits of each target rank resolved per pass of the radix search.
_DIGIT_BITS = 5
_COUNT_COLUMNS = [f"_up_to_{digit}" for digit in range(2**_DIGIT_BITS)]


def range_statistics(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute quartiles, ``min``, ``max``, ``mean`` and sample ``stddev`` per covered point."""
    per_range_stats = ranges.selectExpr(
        *(*keys, *ENDPOINT_COLUMNS, "1L AS size", "0D AS squares"),
        *(f"`{value_col}` AS {name}" for name in ("min", "max", "mean")),
    )
    min_max_aggs = F.expr("min(min) AS min"), F.expr("max(max) AS max")
    moment_exprs = (
        "count(*) AS size",
        "avg(mean) AS mean",
        "var_pop(mean) * count(*) AS squares",
    )
    quartiles = stage(
        range_quantiles(points, ranges, keys, value_col, quartile_fractions())
    )
    partial_stats = range_join(
        quartiles, per_range_stats, keys, [*min_max_aggs, *map(F.expr, moment_exprs)]
    )
    # Center on the median (within one stddev of the mean) to avoid catastrophic cancellation.
    return (
        partial_stats.groupBy(*quartiles.columns)
        .agg(
            *min_max_aggs,
            F.expr("sum(size) AS size"),
            F.expr("sum(size * (mean - median)) / sum(size) AS shift"),
            F.expr("sum(squares + size * pow(mean - median, 2)) AS squares"),
        )
        .withColumn(
            "squares", F.expr("if(min = max, 0, squares - size * shift * shift)")
        )
        .selectExpr(
            *(*quartiles.columns, "min", "max"),
            "if(min = max, min, median + shift) AS mean",
            "sqrt(try_divide(squares, size - 1)) AS stddev",
        )
    )


def range_quantiles(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Fractions,
) -> DataFrame:
    """Compute each covered point's quantiles as the ceil(p * n)-th smallest of its n range values.

    Ranks the distinct values, then runs a radix search for the quantile ranks of all points at
    once, resolving one digit per pass starting with the most significant.
    """
    distinct_values = stage(ranges.select(*keys, value_col).distinct())
    ranks, metrics = stage_measured(
        with_row_number(distinct_values, keys, [value_col], "_rank"), top=F.max("_rank")
    )
    endpoints_sql = "stack(2, from_quantity, 1, to_quantity, -1) AS (quantity, _sign)"
    deltas = stage(
        skew_join(ranges, ranks, [*keys, value_col])
        .selectExpr(*keys, "_rank", endpoints_sql)
        .groupBy(*keys, "_rank", "quantity", "_sign")
        .agg(F.sum("_sign").alias("_change"))
    )
    searches = points.selectExpr(
        *keys, "quantity", "0L AS _prefix", "bigint(NULL) AS _place"
    )
    searches = searches.withColumn(
        "_fraction", F.explode(F.lit(list(fractions.values())))
    )
    for shift in reversed(range(0, (metrics["top"] or 1).bit_length(), _DIGIT_BITS)):
        searches = stage(_refine_rank_prefix(searches, deltas, keys, shift))

    quantile_values = skew_join(
        searches.withColumnRenamed("_prefix", "_rank"), ranks, [*keys, "_rank"]
    )
    pivot_aggs = (
        F.max(F.when(F.col("_fraction") == fraction, F.col(value_col))).alias(name)
        for name, fraction in fractions.items()
    )
    return quantile_values.groupBy(*keys, "quantity").agg(*pivot_aggs)


def _refine_rank_prefix(
    searches: DataFrame, deltas: DataFrame, keys: Sequence[str], shift: int
) -> DataFrame:
    """Extend the rank prefix of each search by one digit.

    Each search targets the ``_place``-th covering range whose rank starts with ``_prefix``. In a
    sweep over ascending quantities, a range is active from its start through its end, so running
    sums give the number of covering ranges whose next digit is at most a given value.
    """
    digit_sql = f"shiftright(_rank, {shift}) % {len(_COUNT_COLUMNS)}"
    sum_exprs = (
        f"sum(if({digit_sql} <= {max_digit}, _change, 0)) AS {name}"
        for max_digit, name in enumerate(_COUNT_COLUMNS)
    )
    prefix_deltas = (
        deltas.withColumn("_prefix", F.shiftright("_rank", shift + _DIGIT_BITS))
        .groupBy(*keys, "_prefix", "quantity", "_sign")
        .agg(*map(F.expr, sum_exprs))
    )
    running_counts = with_sliced_running_aggregates(
        searches.withColumn("_sign", F.lit(0)).unionByName(
            prefix_deltas, allowMissingColumns=True
        ),
        [*keys, "_prefix"],
        ["quantity", F.desc("_sign")],
        {name: (F.sum, F.col(name)) for name in _COUNT_COLUMNS},
    )
    return (
        running_counts.filter(f"_sign = 0 AND {_COUNT_COLUMNS[-1]} > 0")
        .withColumn(
            "_place",
            F.expr(f"coalesce(_place, ceil(_fraction * {_COUNT_COLUMNS[-1]}))"),
        )
        .withColumn(
            "_passed",
            F.expr(f"filter(array({', '.join(_COUNT_COLUMNS)}), n -> n < _place)"),
        )
        .selectExpr(
            *(*keys, "quantity", "_fraction"),
            f"_prefix * {len(_COUNT_COLUMNS)} + size(_passed) AS _prefix",
            "_place - zeroifnull(array_max(_passed)) AS _place",
        )
    )
