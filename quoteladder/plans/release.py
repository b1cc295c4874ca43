"""Publication of current prices, gated on part coverage relative to the previous release.

Current prices come only from the latest half-month, which has few quotes when it starts. Without
this check, the first run of a half-month would replace a full table with a nearly empty one.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from quoteladder.keys import ITEM_KEY
from quoteladder.operators.staging import scratch_scope, stage
from quoteladder.policy import PricePolicy
from quoteladder.pricing.tables import PriceTables
from quoteladder.sources import sinks
from quoteladder.sources.schemas import CURRENT_PRICES, empty_table, schema_of
from quoteladder.sources.stores import CommitLog, Snapshot

_log = logging.getLogger(__name__)

MIN_RELEASE_RATIO = 0.75

_COUNT_COLUMNS = (
    "n_parts",
    "n_added",
    "n_removed",
    "n_repriced",
    "n_same",
    "published_rows",
)
_REPORT_SCHEMA = schema_of(
    *("run_date", "status", *_COUNT_COLUMNS),
    **{
        "run_date": DateType(),
        "status": StringType(),
        **dict.fromkeys(_COUNT_COLUMNS, LongType()),
    },
)


class PriceRelease:
    """Manages the published price table and an audit report for each run.

    A passing candidate is written as a new snapshot and swapped in only once it is complete, so
    readers still see a complete table after a run is held or fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: PricePolicy = PricePolicy(),
        min_coverage_ratio: float = MIN_RELEASE_RATIO,
    ):
        self._spark = spark
        self._policy = policy
        self._least_share = min_coverage_ratio
        self._reports = f"{path}/reports"
        self._published = Snapshot(spark, f"{path}/published_prices", CURRENT_PRICES)
        self._finished = CommitLog(spark, f"{path}/finished_runs")

    def published(self) -> DataFrame:
        """Return the prices from the latest run that passed the coverage check."""
        return self._published.read()

    def reports(self) -> DataFrame:
        """Return one row per completed run with its status and price point change counts."""
        if not (run_ids := self._finished.names()):
            return empty_table(self._spark, _REPORT_SCHEMA)
        return self._spark.read.schema(_REPORT_SCHEMA).parquet(
            *(f"{self._reports}/{run_id}" for run_id in run_ids)
        )

    def run(self, raw_quotes: DataFrame, run_date: date) -> None:
        """Compute prices from quotes loaded before ``run_date`` and publish if coverage suffices.

        Completed runs are skipped and interrupted runs are resumed.
        """
        run_id = run_date.isoformat()
        completed_runs = self._finished.names()
        if run_id in completed_runs:
            return
        if completed_runs and run_id < max(completed_runs):
            raise ValueError(
                f"the run of {run_id} would undo that of {max(completed_runs)}"
            )
        # Write the report before publishing, or a resumed run would compare its candidate to itself.
        if not self._published.is_from(run_id):
            with scratch_scope():
                loaded_quotes = raw_quotes.filter(F.col("loaded_at") < run_date)
                candidate = stage(
                    PriceTables(loaded_quotes, self._policy).current_prices
                )
                report_df = self._review(candidate, run_date)
                report = sinks.store(report_df, f"{self._reports}/{run_id}").first()
                if report.status == "published":
                    self._published.replace(run_id, candidate)
                _log.info("the prices of %s are %s", run_id, report.status)
        self._finished.add(run_id)

    def _review(self, candidate: DataFrame, run_date: date) -> DataFrame:
        price_point_key = (*ITEM_KEY, "quantity")
        combined_prices = candidate.selectExpr(
            *price_point_key, "price AS new", "NULL AS old"
        ).union(self.published().selectExpr(*price_point_key, "NULL", "price"))
        price_points = combined_prices.groupBy(*price_point_key).agg(
            *(F.min(side).alias(side) for side in ("new", "old")),
            *(F.count(side).alias(f"{side}_rows") for side in ("new", "old")),
        )
        totals = price_points.selectExpr(
            "count(DISTINCT if(new_rows > 0, part_no, NULL)) AS n_parts",
            "count(DISTINCT if(old_rows > 0, part_no, NULL)) AS old_parts",
            "count_if(old_rows = 0) AS n_added",
            "count_if(new_rows = 0) AS n_removed",
            "count_if(new <> old) AS n_repriced",
            "count_if(new = old) AS n_same",
            "zeroifnull(sum(new_rows)) AS new_rows",
            "zeroifnull(sum(old_rows)) AS old_rows",
        )
        meets_coverage = F.coalesce(
            F.try_divide("n_parts", "old_parts") >= self._least_share, F.lit(True)
        )
        should_publish = (F.col("n_parts") > 0) & meets_coverage
        return totals.withColumns(
            {
                "run_date": F.lit(run_date),
                "status": F.when(should_publish, "published").otherwise("held"),
                "published_rows": F.when(should_publish, F.col("new_rows")).otherwise(
                    F.col("old_rows")
                ),
            }
        ).select(*_REPORT_SCHEMA.names)
