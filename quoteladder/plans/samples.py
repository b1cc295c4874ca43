"""Sampling job: write two samples of parts from one month of archived clicks."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from quoteladder.demand.clicks import sample_by_category, get_top_parts
from quoteladder.policy import SamplePolicy
from quoteladder.sources.archive import Archive
from quoteladder.sources.sinks import store


class SamplePaths(NamedTuple):
    """Output paths of the two samples for a month."""

    top_clicks: str
    per_category: str


def draw_samples(
    spark: SparkSession, click_dir: str, output_dir: str, sampling: SamplePolicy
) -> SamplePaths:
    """Overwrite the samples for the policy's month and website, leaving other months unchanged."""
    sample_dir = f"{output_dir}/part_samples_{sampling.month:%Y%m}"
    paths = SamplePaths(
        f"{sample_dir}/top_{sampling.top_size}_clicks",
        f"{sample_dir}/uniformly_random{sampling.per_category}_each_category",
    )
    clicks = Archive.of_clicks(spark, click_dir).read_month(sampling.month)
    store(get_top_parts(clicks, sampling), paths.top_clicks)
    store(sample_by_category(clicks, sampling), paths.per_category)
    return paths
