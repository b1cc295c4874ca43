"""Heavy hitter detection: parts with a large share of monthly clicks."""

import math
import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.dates import month_start
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage

# Pickle the summary function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_heavy_hitters(
    clicks: DataFrame, min_share: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find all parts with at least ``min_share`` of a month's clicks.

    Most parts are clicked too rarely for partial aggregation to shrink the shuffle, so each task
    keeps a fixed-size Misra-Gries summary per month instead (Agarwal et al., "Mergeable
    Summaries", 2012). ``approx_clicks`` undercounts by at most ``max_error`` times the monthly
    total, and no part with a share below ``min_share - max_error`` is returned.
    """
    valid_clicks = clicks.where("part_no IS NOT NULL AND n_clicks > 0").select(
        F.unix_date(month_start("clicked_at")).alias("month"),
        F.upper("part_no").alias("part_no"),
        F.col("n_clicks").alias("clicks"),
    )
    summaries = valid_clicks.mapInPandas(
        partial(_summarize_partition, size=math.ceil(1 / max_error)),
        valid_clicks.schema,
    )
    merged = stage(
        summaries.groupBy("month", "part_no").agg(F.sum("clicks").alias("clicks"))
    )
    monthly_totals = merged.where("part_no IS NULL").selectExpr(
        "month", "clicks AS month_clicks"
    )
    return (
        skew_join(merged.where("part_no IS NOT NULL"), monthly_totals, ["month"])
        .where(F.col("clicks") >= F.col("month_clicks") * (min_share - max_error))
        .selectExpr(
            "date_from_unix_date(month) AS click_month",
            *("part_no", "month_clicks"),
            "clicks AS approx_clicks",
        )
    )


def _summarize_partition(
    batches: Iterator[pd.DataFrame], size: int
) -> Iterator[pd.DataFrame]:
    """Yield up to ``size`` counters per month, and exact monthly totals with a null ``part_no``."""
    counters = totals = None
    for batch in batches:
        totals = (
            pd.concat([totals, batch]).groupby("month", as_index=False)["clicks"].sum()
        )
        grouped = pd.concat([counters, batch]).groupby(["month", "part_no"], sort=False)
        counters = (
            grouped["clicks"].sum().reset_index().sort_values("clicks", ascending=False)
        )
        decrements = counters.groupby("month").nth(size).set_index("month")["clicks"]
        counters["clicks"] -= decrements.reindex(
            counters["month"], fill_value=0
        ).to_numpy()
        counters = counters[counters["clicks"] > 0]
    if totals is not None:
        yield counters
        yield totals.assign(part_no=None)
