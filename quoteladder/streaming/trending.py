"""Rank the most-clicked parts in each seven-day sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.demand.clicks import click_totals
from quoteladder.keys import PART_KEY
from quoteladder.operators.grouping import estimate_partitions
from quoteladder.operators.ranking import top_per_group
from quoteladder.operators.staging import stage_measured
from quoteladder.policy import SamplePolicy
from quoteladder.sources.schemas import CLICK_LOG, schema_of
from quoteladder.sources.stores import BatchLog, Snapshot
from quoteladder.streaming.jobs import StreamJob

_SEEN_IDS_SCHEMA = schema_of("log_id", "load_date")
_DAILY_SCHEMA = schema_of("click_date", *PART_KEY, "click_count")
_RANKINGS_SCHEMA = schema_of("window_start", "place", *PART_KEY, "click_count")


class TrendingPartStream(StreamJob):
    """Maintains a ranking of the top parts for the sliding window that starts at each midnight.

    Files may arrive in any order: a duplicate has the same load date as its original, so rows are
    deduplicated against that date's stored IDs. Rows loaded more than ``patience_hours`` after the
    click go to ``too_late``. Each batch appends daily totals and re-ranks only the affected windows.
    """

    inputs = ("click_log",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        website: str = SamplePolicy.website,
        places: int = 20,
        window_days: int = 7,
        patience_hours: int = 72,
    ):
        super().__init__(path)
        self._website = website
        self._places = places
        self._reach = window_days - 1
        self._patience_hours = patience_hours
        self._seen = BatchLog(spark, f"{path}/seen_clicks", _SEEN_IDS_SCHEMA)
        self._daily = BatchLog(spark, f"{path}/daily_clicks", _DAILY_SCHEMA)
        self._charts = Snapshot(spark, f"{path}/charts", _RANKINGS_SCHEMA)
        self.too_late = BatchLog(spark, f"{path}/too_late", CLICK_LOG)

    def prepare(self, clicks: DataFrame) -> DataFrame:
        return (
            clicks.filter((F.col("website") == self._website) & (F.col("n_clicks") > 0))
            .dropna(subset=PART_KEY)
            .withColumn("load_date", F.to_date("loaded_at"))
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        is_on_time = F.expr(
            f"loaded_at <= clicked_at + INTERVAL {self._patience_hours:d} HOURS"
        )
        click_date = F.to_date("clicked_at")
        clicks, metrics = stage_measured(
            self._unseen(rows, batch),
            n_late=F.count_if(~is_on_time),
            first=F.min(F.when(is_on_time, click_date)),
            last=F.max(F.when(is_on_time, click_date)),
        )
        self._seen.append(batch, clicks)
        if metrics["n_late"]:
            self.too_late.append(batch, clicks.filter(~is_on_time))
        if metrics["first"] is None:
            return
        self._daily.append(
            batch,
            click_totals(clicks.filter(is_on_time), click_date.alias("click_date")),
        )

        first_start = F.date_sub(F.lit(metrics["first"]), self._reach)
        last_start = F.lit(metrics["last"])
        is_affected = F.col("window_start").between(first_start, last_start)
        window_starts = F.sequence(F.date_sub("click_date", self._reach), "click_date")
        in_affected_window = F.col("click_date").between(
            first_start, F.date_add(last_start, self._reach)
        )
        daily = self._daily.read().filter(in_affected_window)
        # Repartition by part first, so the shuffle happens before days are exploded into windows.
        window_totals = (
            daily.repartition(
                estimate_partitions(daily, daily.count() * (self._reach + 1)), *PART_KEY
            )
            .withColumn("window_start", F.explode(window_starts))
            .filter(is_affected)
            .groupBy("window_start", *PART_KEY)
            .agg(F.sum("click_count").alias("click_count"))
        )
        sort_order = [F.desc("click_count"), *PART_KEY]
        rankings = top_per_group(
            window_totals, ["window_start"], sort_order, self._places
        )
        self._charts.replace(
            batch, self._charts.read().filter(~is_affected).unionByName(rankings)
        )

    def read(self) -> DataFrame:
        return self._charts.read()

    def _unseen(self, rows: DataFrame, batch: int) -> DataFrame:
        """Deduplicate clicks within and across batches, ignoring earlier attempts at this batch."""
        load_dates = rows.agg(F.collect_set("load_date")).first()[0]
        seen_ids = self._seen.read(ignoring=[str(batch)]).filter(
            F.col("load_date").isin(load_dates)
        )
        return rows.dropDuplicates(["log_id"]).join(
            seen_ids.select("log_id"), "log_id", "anti"
        )
