"""Daily health metrics for each distributor's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from quoteladder.functions.dates import parse_strict_date
from quoteladder.sources.schemas import schema_of
from quoteladder.sources.stores import BatchLog, Snapshot
from quoteladder.streaming.jobs import StreamJob

_FEED_DAY_KEYS = ("distributor", "load_date")
_FAULT_FIELDS = dict.fromkeys(
    ("bad_date", "late", "no_tiers", "no_stock"), BooleanType()
)
_COUNT_FIELDS = dict.fromkeys(
    (f"n_{name}" for name in ("rows", "repeats", *_FAULT_FIELDS)), LongType()
)
_DELIVERIES_SCHEMA = schema_of(
    "quote_id", *_FEED_DAY_KEYS, *_FAULT_FIELDS, **_FAULT_FIELDS
)
_DAILY_SCHEMA = schema_of(*_FEED_DAY_KEYS, *_COUNT_FIELDS, **_COUNT_FIELDS)


class FeedHealthStream(StreamJob):
    """Counts rows, duplicates and data quality issues per distributor and load date.

    Every row's ID and quality flags are logged. A duplicate has the same load date as its original,
    so each batch recomputes only its own date range, and batches can arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, late_after_days: int = 2):
        super().__init__(path)
        self._late_after_days = late_after_days
        self._log = BatchLog(spark, f"{path}/deliveries", _DELIVERIES_SCHEMA)
        self._daily = Snapshot(
            spark, f"{path}/daily_counts", _DAILY_SCHEMA, timeline="load_date"
        )

    def prepare(self, raw_quotes: DataFrame) -> DataFrame:
        quote_date = parse_strict_date("quote_date")
        load_date = F.to_date("loaded_at")
        return raw_quotes.select(
            *("quote_id", "distributor"),
            load_date.alias("load_date"),
            quote_date.isNull().alias("bad_date"),
            (F.datediff(load_date, quote_date) >= self._late_after_days).alias("late"),
            F.expr("tiers IS NULL OR size(tiers) = 0").alias("no_tiers"),
            F.expr("stock IS NULL OR stock <= 0").alias("no_stock"),
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        incoming = self._log.append(batch, rows)
        start_date, end_date = incoming.agg(
            F.min("load_date"), F.max("load_date")
        ).first()
        if start_date is None:
            return
        is_affected = F.col("load_date").between(start_date, end_date)
        delivery_counts = (
            self._log.read()
            .filter(is_affected)
            .groupBy(*_DELIVERIES_SCHEMA.names)
            .count()
        )
        daily_counts = delivery_counts.groupBy(*_FEED_DAY_KEYS).agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.col("count") - 1).alias("n_repeats"),
            *(F.count_if(fault).alias(f"n_{fault}") for fault in _FAULT_FIELDS),
        )
        unchanged_counts = self._daily.read(since=start_date).filter(~is_affected)
        self._daily.replace(
            batch, daily_counts.unionByName(unchanged_counts), since=start_date
        )

    def read(self) -> DataFrame:
        return self._daily.read()
