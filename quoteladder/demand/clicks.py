"""Click log aggregation and sampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.dates import month_start
from quoteladder.functions.text import normalize_part_number
from quoteladder.keys import CATEGORY_KEY, PART_KEY
from quoteladder.operators.joins import skew_join
from quoteladder.operators.ranking import sample_per_group, top_per_group
from quoteladder.operators.running import with_running_aggregates
from quoteladder.operators.staging import stage, stage_measured
from quoteladder.policy import SamplePolicy
from quoteladder.sources.schemas import CATEGORY_SAMPLE


def filter_clicks_by_policy(clicks: DataFrame, sampling: SamplePolicy) -> DataFrame:
    """Filter the click log to the policy's website and month."""
    first_day = sampling.month.replace(day=1)
    next_month = (first_day + timedelta(days=31)).replace(day=1)
    clicked_at = F.col("clicked_at")
    return _filter_by_website(clicks, sampling).filter(
        (clicked_at >= first_day) & (clicked_at < next_month)
    )


def click_totals(clicks: DataFrame, *extra_keys: Column) -> DataFrame:
    """Sum clicks into ``click_count`` by part number, manufacturer and any extra keys."""
    return clicks.groupBy(*extra_keys, *PART_KEY).agg(
        F.sum("n_clicks").alias("click_count")
    )


def get_top_parts(clicks: DataFrame, sampling: SamplePolicy) -> DataFrame:
    """Return the month's most-clicked parts, breaking ties by part key for determinism."""
    totals = click_totals(filter_clicks_by_policy(clicks, sampling))
    return totals.orderBy(*_click_rank_order()).limit(sampling.top_size)


def sample_by_category(clicks: DataFrame, sampling: SamplePolicy) -> DataFrame:
    """Return a stratified sample of the month's log rows, uniform within each category."""
    month_clicks = filter_clicks_by_policy(clicks, sampling).select(
        *CATEGORY_SAMPLE.names
    )
    return sample_per_group(
        month_clicks, CATEGORY_KEY, sampling.per_category, sampling.seed
    )


def compute_click_coverage(totals: DataFrame) -> DataFrame:
    """Rank all clicked parts and compute the cumulative share of clicks at each rank."""
    clicked, metrics = stage_measured(
        totals.filter("click_count > 0"), clicks=F.sum("click_count")
    )
    running_aggs = {
        "parts_before": (F.sum, F.lit(1)),
        "clicks_before": (F.sum, F.col("click_count")),
    }
    ranked = with_running_aggregates(clicked, [], _click_rank_order(), running_aggs)
    return ranked.selectExpr(
        "zeroifnull(parts_before) + 1 AS click_rank",
        *(*PART_KEY, "click_count"),
        "zeroifnull(clicks_before) + click_count AS cumulative_clicks",
    ).withColumn(
        "cumulative_share", F.col("cumulative_clicks") / F.lit(metrics["clicks"])
    )


def compute_top_parts_turnover(clicks: DataFrame, sampling: SamplePolicy) -> DataFrame:
    """Return the parts that entered, stayed in or left the website's top N each month."""
    month = month_start("clicked_at").alias("click_month")
    monthly_totals = click_totals(_filter_by_website(clicks, sampling), month)
    top_parts = stage(
        top_per_group(
            monthly_totals, ["click_month"], _click_rank_order(), sampling.top_size
        )
    )
    # Emit each entry twice: for its own month, and as the previous rank for the next month.
    entries = top_parts.selectExpr(
        *PART_KEY,
        """stack(2,
            click_month, place, click_count, NULL,
            add_months(click_month, 1), NULL, NULL, place
        ) AS (click_month, click_rank, click_count, previous_rank)""",
    )
    merged = entries.groupBy("click_month", *PART_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in ("click_rank", "click_count", "previous_rank")
        )
    )
    months = top_parts.filter("place = 1").select("click_month")
    return skew_join(merged, months, ["click_month"], "semi").selectExpr(
        "*",
        """CASE WHEN previous_rank IS NULL THEN 'entered'
                WHEN click_rank IS NULL THEN 'left'
                ELSE 'stayed' END AS movement""",
    )


def _filter_by_website(clicks: DataFrame, sampling: SamplePolicy) -> DataFrame:
    if sampling.tidy_part_numbers:
        clicks = clicks.withColumn("part_no", normalize_part_number("part_no"))
    return clicks.filter(F.col("website") == sampling.website)


def _click_rank_order() -> list[Column]:
    return [
        F.desc_nulls_last("click_count"),
        *(F.asc_nulls_last(name) for name in PART_KEY),
    ]
