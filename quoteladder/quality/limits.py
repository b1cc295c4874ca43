"""Sensitivity analysis for tuning the ratio limits used to reject calls."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.keys import PART_KEY
from quoteladder.policy import RatioLimits
from quoteladder.pricing.calls import is_rejected, verdict


def two_sided_verdicts(benchmark: DataFrame, limits: RatioLimits) -> DataFrame:
    """Return each call's verdict under ``limits`` and with low outliers also rejected."""
    return benchmark.select(
        *("first_quote_id", "part_no", "distributor", "ratio", "max_ratio"),
        verdict(limits).alias("default_verdict"),
        verdict(limits.two_sided()).alias("two_sided_verdict"),
    )


def sweep_limits(
    benchmark: DataFrame,
    limits: RatioLimits,
    ratio_limits: Sequence[int] = (2, 5, 10, 20, 50),
    max_ratio_limits: Sequence[int] = (10, 50, 100),
) -> DataFrame:
    """Count the rejected calls and affected parts and distributors for each pair of upper limits.

    All combinations are evaluated in one pass, and each gets a row even if the input is empty.
    """
    grid = list(product(ratio_limits, max_ratio_limits))
    rejection_flags = F.array(
        *(
            is_rejected(replace(limits, median_high=median_high, peak_high=peak_high))
            for median_high, peak_high in grid
        )
    )
    # Each call is counted once by part and once by distributor. Most are never rejected and need
    # no grouping key, so partial aggregation reduces them to two rows before the shuffle.
    calls = benchmark.filter("ratio IS NOT NULL").withColumn("hits", rejection_flags)
    unpivoted = calls.selectExpr(
        "hits",
        f"""stack(2,
            'part', if(array_max(hits), array({", ".join(PART_KEY)}), NULL),
            'distributor', if(array_max(hits), array(distributor), NULL)) AS (kind, name)""",
    )
    indices = range(len(grid))
    counts = unpivoted.groupBy("kind", "name").agg(
        F.count("*").alias("n_calls"),
        *(F.expr(f"count_if(hits[{i}]) AS hit_{i}") for i in indices),
    )
    rows = [
        F.expr(
            f"""struct(
                {median_high} AS ratio_limit,
                {peak_high} AS max_ratio_limit,
                zeroifnull(sum(n_calls) FILTER (WHERE kind = 'part')) AS n_judged,
                zeroifnull(sum(hit_{i}) FILTER (WHERE kind = 'part')) AS n_rejected,
                count_if(hit_{i} > 0 AND kind = 'part') AS n_parts,
                count(name[0]) FILTER (WHERE hit_{i} > 0 AND kind <> 'part') AS n_distributors)"""
        )
        for i, (median_high, peak_high) in enumerate(grid)
    ]
    return counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
