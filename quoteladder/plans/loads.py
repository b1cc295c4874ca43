"""Jobs that merge raw quotes into stored tables, one named load at a time."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.functions.dates import month_start
from quoteladder.operators.staging import scratch_scope
from quoteladder.policy import PricePolicy
from quoteladder.sources.schemas import RAW_QUOTES, require_schema
from quoteladder.sources.stores import CommitLog

_log = logging.getLogger(__name__)


class LoadJob(ABC):
    """Base job that records committed loads so that all loads can be resubmitted after failure."""

    def __init__(self, spark: SparkSession, path: str, policy: PricePolicy):
        self._policy = policy
        self._finished = CommitLog(spark, f"{path}/finished_loads")

    def apply(self, loads: Mapping[str, DataFrame]) -> None:
        """Merge each named load of raw quotes, skipping those already committed."""
        for load_name, raw_quotes in loads.items():
            if load_name in self._finished:
                _log.info("load %s was merged before", load_name)
                continue
            require_schema(raw_quotes, RAW_QUOTES)
            with scratch_scope():
                self._merge(load_name, raw_quotes)
            self._finished.add(load_name)
            _log.info("merged load %s", load_name)

    @abstractmethod
    def _merge(self, load_name: str, raw_quotes: DataFrame) -> None:
        """Merge one load into the stored tables. Must be idempotent so that it can be retried."""


def split_loads_by_month(raw_quotes: DataFrame) -> dict[str, DataFrame]:
    """Split quotes into one load per calendar month of ``loaded_at``, oldest first."""
    return _split_loads(raw_quotes, month_start("loaded_at"))


def split_loads_by_dates(
    raw_quotes: DataFrame, boundaries: Sequence[date]
) -> dict[str, DataFrame]:
    """Split quotes into loads by ``loaded_at``, starting a new load at each boundary date."""
    start_cases = (
        F.when(F.col("loaded_at") >= boundary, f"{boundary}")
        for boundary in sorted(boundaries, reverse=True)
    )
    return _split_loads(raw_quotes, F.coalesce(*start_cases, F.lit("start")))


def _split_loads(raw_quotes: DataFrame, start_col: Column) -> dict[str, DataFrame]:
    """Return one load per distinct value of ``start_col``, in arrival order.

    Load names include the row count and a checksum of the quote IDs, so a period that gained rows
    after being merged counts as a new load. Spark can't skip row groups on a TIMESTAMP_NTZ filter,
    so each load is also filtered by its ``quote_id`` range.
    """
    load_stats = raw_quotes.groupBy(start_col).agg(
        F.min("loaded_at"),
        F.min("quote_id"),
        F.max("quote_id"),
        F.count("*"),
        F.sum(F.xxhash64("quote_id").cast("decimal(28)")),
    )
    return {
        f"from_{start}_{row_count}_rows_{int(checksum) % 2**64:016x}": raw_quotes.filter(
            (start_col == start) & F.col("quote_id").between(min_id, max_id)
        )
        for start, _, min_id, max_id, row_count, checksum in sorted(
            load_stats.collect(), key=lambda row: row[1]
        )
    }
