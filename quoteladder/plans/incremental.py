"""Incremental refresh of the price tables after each load, without recomputing the full year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.keys import CALL_KEY
from quoteladder.operators.concurrency import run_concurrently
from quoteladder.operators.joins import skew_join
from quoteladder.plans.loads import LoadJob
from quoteladder.plans.refresh import PriceOutputPaths
from quoteladder.policy import PricePolicy
from quoteladder.pricing import calls, current, history, quotes
from quoteladder.sources import sinks
from quoteladder.sources.schemas import (
    CLEAN_QUOTES,
    CURRENT_PRICES,
    PRICE_RANGE,
    schema_of,
)
from quoteladder.sources.stores import BatchLog

_EXCLUDED_QUOTES_SCHEMA = schema_of("quote_id", *CALL_KEY, *calls.METRIC_COLUMNS)


class IncrementalRefresh(LoadJob):
    """Updates the three price tables after each load to match a full refresh of all loads.

    Clean quotes and the few excluded by market validation are both partitioned by round. A quote
    can only affect validation within its own round, so only rounds affected by a load are
    revalidated. Current prices and price ranges are rebuilt only if they depend on those rounds.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: PricePolicy = PricePolicy()
    ):
        super().__init__(spark, path, policy)
        self._spark = spark
        self._outputs = PriceOutputPaths(path)
        self._set_aside_path = f"{path}/quotes_set_aside"
        self._clean = BatchLog(spark, f"{path}/clean_quotes", CLEAN_QUOTES, "round")

    def rejected_calls(self) -> DataFrame:
        """Return the stored rejected calls."""
        return sinks.read_or_empty(
            self._spark, self._outputs.rejected_calls, calls.CALLS_SCHEMA
        )

    def current_prices(self) -> DataFrame:
        """Return the stored current prices."""
        return sinks.read_or_empty(
            self._spark, self._outputs.current_prices, CURRENT_PRICES
        )

    def price_range(self) -> DataFrame:
        """Return the stored price ranges."""
        return sinks.read_or_empty(self._spark, self._outputs.price_range, PRICE_RANGE)

    def _merge(self, load_name: str, raw_quotes: DataFrame) -> None:
        self._clean.append(load_name, quotes.clean(raw_quotes, self._policy))
        # Include rounds from interrupted loads, which may have left unvalidated quotes.
        affected_rounds = sorted(
            map(int, self._clean.partitions(ignoring=self._finished.names()))
        )
        if not affected_rounds:
            return
        self._judge(affected_rounds)

        latest_round = max(map(int, self._clean.partitions()))
        update_tasks = [partial(self._update_rejected_calls, affected_rounds)]
        if affected_rounds[-1] > latest_round - self._policy.history_rounds:
            update_tasks.append(partial(self._update_price_range, latest_round))
        if affected_rounds[-1] == latest_round:
            update_tasks.append(partial(self._update_current_prices, latest_round))
        run_concurrently(self._spark, *update_tasks)

    def _judge(self, rounds: list[int]) -> None:
        affected_quotes = self._clean.read().filter(F.col("round").isin(rounds))
        rated_quotes = calls.rate_quotes(
            affected_quotes.select("quote_id", *CALL_KEY)
        ).union()
        excluded_quotes = rated_quotes.filter(
            calls.verdict(self._policy.limits) != "kept"
        ).select(*_EXCLUDED_QUOTES_SCHEMA.names)
        sinks.overwrite_partitions(
            excluded_quotes, self._set_aside_path, "round", rounds
        )

    def _update_rejected_calls(self, rounds: list[int]) -> None:
        excluded_quotes = self._set_aside().filter(F.col("round").isin(rounds))
        rejected_calls = calls.rejected(excluded_quotes, self._policy.limits)
        sinks.overwrite_partitions(
            rejected_calls, self._outputs.rejected_calls, "round", rounds
        )

    def _update_price_range(self, latest_round: int) -> None:
        rounds = self._policy.history_rounds
        skewed_items = history.find_skewed_items(
            history.recent_quotes(self._clean.read(), latest_round, rounds)
        )
        ranges = history.price_ranges(
            self._reasonable(latest_round, rounds), skewed_items
        )
        sinks.store(ranges, self._outputs.price_range)

    def _update_current_prices(self, latest_round: int) -> None:
        prices = current.current_prices(self._reasonable(latest_round, rounds=1))
        sinks.store(prices, self._outputs.current_prices)

    def _reasonable(self, latest_round: int, rounds: int) -> DataFrame:
        filter_recent = partial(
            history.recent_quotes, latest_round=latest_round, rounds=rounds
        )
        identified_quotes = filter_recent(self._clean.read()).filter(
            quotes.is_identified()
        )
        valid_quotes = skew_join(
            identified_quotes, filter_recent(self._set_aside()), ["quote_id"], "anti"
        )
        return valid_quotes.withColumn("max_call_price", F.array_max("tiers.price"))

    def _set_aside(self) -> DataFrame:
        return sinks.read_or_empty(
            self._spark, self._set_aside_path, _EXCLUDED_QUOTES_SCHEMA
        )
