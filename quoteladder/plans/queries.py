"""Entry points that run the batch jobs end to end on a data folder.

Each prepares the inputs, runs the job and returns its stored output. If ``output_dir`` is omitted,
the job writes to a scratch folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.demand.clicks import get_top_parts
from quoteladder.keys import CATEGORY_KEY, OFFER_KEY
from quoteladder.operators.concurrency import run_concurrently
from quoteladder.operators.staging import create_scratch_folder
from quoteladder.plans import refresh
from quoteladder.plans.book import OfferBook
from quoteladder.plans.incremental import IncrementalRefresh
from quoteladder.plans.loads import split_loads_by_dates, split_loads_by_month
from quoteladder.plans.release import MIN_RELEASE_RATIO, PriceRelease
from quoteladder.plans.samples import draw_samples
from quoteladder.plans.versions import LadderVersions
from quoteladder.policy import PricePolicy, SamplePolicy
from quoteladder.pricing import sheet
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources import schemas, sinks
from quoteladder.sources.archive import Archive
from quoteladder.sources.tables import read_table

RELEASE_DATES = (
    date(2024, 6, 10),
    date(2024, 6, 17),
    date(2024, 6, 24),
    date(2024, 7, 1),
)


def price_refresh_job(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    sampling: SamplePolicy = SamplePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build a quote archive, run the full refresh and return the exported plotting sheet."""
    quote_dir = create_scratch_folder(spark, "quotes")
    _, sample_path = run_concurrently(
        spark,
        lambda: Archive.of_quotes(spark, quote_dir).load(
            read_table(spark, data_dir, "raw_quotes")
        ),
        lambda: _write_sample(spark, data_dir, sampling),
    )
    year = policy.period.year
    output_dir = output_dir or create_scratch_folder(spark, "prices")
    return refresh.refresh_prices(
        spark, quote_dir, year, sample_path, output_dir, policy
    )


def top_click_sheet(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    sampling: SamplePolicy = SamplePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write the price tables and return current prices and ranges for the most-clicked parts."""
    output_paths = refresh.PriceOutputPaths(
        output_dir or create_scratch_folder(spark, "prices")
    )
    tables = PriceTables.read(spark, data_dir, policy)
    _, sample_path = run_concurrently(
        spark,
        lambda: refresh.write_price_tables(tables.rate_once(), output_paths),
        lambda: _write_sample(spark, data_dir, sampling),
    )
    return refresh.write_sheet(spark, sample_path, output_paths.root)


def price_curves(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    sampling: SamplePolicy = SamplePolicy(),
) -> DataFrame:
    """Return the points of each distributor's price-quantity curve for the most-clicked parts."""
    top_parts = get_top_parts(read_table(spark, data_dir, "click_log"), sampling)
    raw_quotes = read_table(spark, data_dir, "raw_quotes")
    return sheet.build_price_curves(
        sheet.build_sheet_from_raw(raw_quotes, top_parts, policy)
    )


def part_samples_job(
    spark: SparkSession,
    data_dir: str,
    sampling: SamplePolicy = SamplePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build a click archive, run the sampling job and return the union of both stored samples."""
    click_dir = create_scratch_folder(spark, "clicks")
    Archive.of_clicks(spark, click_dir).load(read_table(spark, data_dir, "click_log"))
    paths = draw_samples(
        spark,
        click_dir,
        output_dir or create_scratch_folder(spark, "samples"),
        sampling,
    )
    top_parts = spark.read.schema(schemas.TOP_CLICK_PARTS).parquet(paths.top_clicks)
    category_sample = spark.read.schema(schemas.CATEGORY_SAMPLE).parquet(
        paths.per_category
    )
    return top_parts.selectExpr("'top_clicks' AS sample_name", "*").unionByName(
        category_sample.selectExpr(
            "'per_category' AS sample_name", *CATEGORY_KEY, "part_no AS sampled_part_no"
        ),
        allowMissingColumns=True,
    )


def offer_book_upsert(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert quotes into the offer book in monthly loads and return the available offers."""
    book = OfferBook(spark, output_dir or create_scratch_folder(spark, "book"), policy)
    book.apply(split_loads_by_month(read_table(spark, data_dir, "raw_quotes")))
    return book.read().selectExpr(
        *OFFER_KEY, "quote_id", "quote_date", "stock", "size(tiers) AS n_tiers"
    )


def ladder_versions(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge quotes in monthly loads and return the version history of each offer's price ladder."""
    versions = LadderVersions(
        spark, output_dir or create_scratch_folder(spark, "versions"), policy
    )
    versions.apply(split_loads_by_month(read_table(spark, data_dir, "raw_quotes")))
    return versions.read().selectExpr(
        *(*OFFER_KEY, "version_no", "valid_from", "valid_to"),
        "readings[0].quote_id AS quote_id",
        "size(tiers) AS n_tiers",
        "bigint(size(readings)) AS n_readings",
    )


def incremental_price_refresh(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    borders: Sequence[date] = (date(2024, 6, 15), date(2024, 7, 1)),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge quotes in loads split at the ``borders`` dates and return the stored price ranges."""
    job = IncrementalRefresh(
        spark, output_dir or create_scratch_folder(spark, "prices"), policy
    )
    job.apply(split_loads_by_dates(read_table(spark, data_dir, "raw_quotes"), borders))
    return job.price_range()


def price_release_job(
    spark: SparkSession,
    data_dir: str,
    policy: PricePolicy = PricePolicy(),
    run_dates: Sequence[date] = RELEASE_DATES,
    least_share: float = MIN_RELEASE_RATIO,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a release for each date and return its status (published or held) and change counts."""
    release = PriceRelease(
        spark,
        output_dir or create_scratch_folder(spark, "release"),
        policy,
        least_share,
    )
    for run_date in sorted(run_dates):
        release.run(read_table(spark, data_dir, "raw_quotes"), run_date)
    return release.reports().filter(F.col("run_date").isin(list(run_dates)))


def _write_sample(spark: SparkSession, data_dir: str, sampling: SamplePolicy) -> str:
    path = f"{create_scratch_folder(spark, 'samples')}/top_clicks"
    sinks.store(get_top_parts(read_table(spark, data_dir, "click_log"), sampling), path)
    return path
