"""Streaming jobs for the main pricing pipeline: cleaning, outlier screening and current prices."""

import math
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quoteladder.keys import MARKET_KEY
from quoteladder.operators.concurrency import run_concurrently
from quoteladder.operators.crowding import BROADCAST_GROUPS
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage
from quoteladder.policy import PricePolicy
from quoteladder.pricing import calls, current, quotes
from quoteladder.sources.folders import ManagedFolder
from quoteladder.sources.partitioned import write_partitioned
from quoteladder.sources.schemas import CLEAN_QUOTES, CURRENT_PRICES, schema_of
from quoteladder.sources.stores import BatchLog, Snapshot
from quoteladder.streaming.jobs import StreamJob

_BATCH_PRICES_SCHEMA = schema_of(*CURRENT_PRICES.names, "batch", batch=LongType())
_SCREENED_QUOTES_SCHEMA = schema_of(
    *CLEAN_QUOTES.names, "base_price", "ratio", "max_ratio", "verdict"
)


class _CleanQuoteJob(StreamJob):
    """Base class for jobs that clean a stream of raw quotes before processing it."""

    def __init__(self, path: str, policy: PricePolicy):
        super().__init__(path)
        self._policy = policy

    def prepare(self, raw_quotes: DataFrame) -> DataFrame:
        return quotes.clean(raw_quotes, self._policy).selectExpr(*CLEAN_QUOTES.names)


class CleanQuoteStream(_CleanQuoteJob):
    """Appends each clean quote to a table exactly once, no matter how late it is redelivered.

    A duplicate has the same round as its original, so a batch is checked only against IDs from its
    own rounds. Duplicates are detected by ID alone, and all other quotes are written without a
    shuffle. The full batch is shuffled only if it has too many duplicate IDs to broadcast.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: PricePolicy = PricePolicy()
    ):
        super().__init__(path, policy)
        self._stored = BatchLog(spark, f"{path}/clean_quotes", CLEAN_QUOTES, "round")

    def process(self, rows: DataFrame, batch: int) -> None:
        duplicate_ids = stage(self._repeated_ids(rows))
        if duplicate_ids.count() <= BROADCAST_GROUPS:
            unique_quotes = rows.join(F.broadcast(duplicate_ids), "quote_id", "anti")
            batch_duplicates = rows.join(
                F.broadcast(duplicate_ids.filter("NOT is_stored")), "quote_id", "semi"
            )
            new_quotes = unique_quotes.unionByName(
                batch_duplicates.dropDuplicates(["quote_id"])
            )
        else:
            stored_ids = duplicate_ids.filter("is_stored")
            new_quotes = rows.dropDuplicates(["quote_id"]).join(
                stored_ids, "quote_id", "anti"
            )
        self._stored.append(batch, new_quotes)

    def read(self) -> DataFrame:
        return self._stored.read()

    def _repeated_ids(self, rows: DataFrame) -> DataFrame:
        """Return IDs that are duplicated within the batch or already stored (``is_stored``)."""
        incoming_ids = stage(rows.select("quote_id", "round"))
        rounds = incoming_ids.agg(F.collect_set("round")).first()[0]
        stored_quotes = self._stored.read().filter(F.col("round").isin(rounds))
        return (
            incoming_ids.selectExpr("quote_id", "false AS is_stored")
            .union(stored_quotes.selectExpr("quote_id", "true AS is_stored"))
            .groupBy("quote_id")
            .agg(F.count("*").alias("n_rows"), F.max("is_stored").alias("is_stored"))
            .filter("n_rows > 1")
            .drop("n_rows")
        )


class CurrentPriceStream(_CleanQuoteJob):
    """Incrementally maintains the current price table, matching a full recompute over all quotes.

    The latest round's clean quotes are kept as state. A new price ladder can change its market's
    price level, so each batch recomputes and writes only the affected markets. Each also gets a
    tombstone (a null-price row) that supersedes its rows from earlier batches, even if no prices
    remain. Once the table has ``most_pieces`` segments, the next batch compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: PricePolicy = PricePolicy(),
        most_pieces: int = 12,
    ):
        super().__init__(path, policy)
        self._most_pieces = most_pieces
        self._quotes = BatchLog(spark, f"{path}/latest_quotes", CLEAN_QUOTES, "round")
        self._prices = Snapshot(spark, f"{path}/prices_by_batch", _BATCH_PRICES_SCHEMA)

    def process(self, rows: DataFrame, batch: int) -> None:
        incoming_round = rows.agg(F.max("round")).first()[0]
        stored_round = max(
            map(int, self._quotes.partitions(ignoring=[str(batch)])), default=-math.inf
        )
        if (
            incoming_round is None
            or incoming_round < stored_round
            or self._prices.is_from(batch)
        ):
            return
        is_latest = F.col("round") == incoming_round
        affected = self._quotes.append(batch, rows.filter(is_latest)).dropna(
            subset=MARKET_KEY
        )
        market_keys = affected.select(*MARKET_KEY).distinct()
        # This batch's quotes are all in affected markets, so only earlier quotes need the semi join.
        if incoming_round == stored_round:
            stored_quotes = self._quotes.read(ignoring=[str(batch)]).filter(is_latest)
            affected = affected.unionByName(
                stage(skew_join(stored_quotes, market_keys, MARKET_KEY, "semi"))
            )
        reasonable = calls.rate_quotes(affected).map(
            partial(calls.reasonable, limits=self._policy.limits)
        )
        prices = reasonable.map(current.current_prices).union()
        updates = prices.unionByName(market_keys, allowMissingColumns=True)
        updates = updates.withColumn("batch", F.lit(batch).cast("long"))

        if incoming_round > stored_round:
            self._prices.replace(batch, updates)
        elif self._prices.pieces() < self._most_pieces:
            self._prices.add(batch, updates)
        else:
            self._prices.replace(
                batch, _latest_market_prices(self._prices.read().unionByName(updates))
            )

    def read(self) -> DataFrame:
        prices = self._prices.read(reconcile=_latest_market_prices)
        return prices.filter("price IS NOT NULL").drop("batch")


class OutlierScreenStream(_CleanQuoteJob):
    """Screens each incoming quote against its market's stored price level from the previous round.

    Rejected quotes are appended to ``quarantine``, and all others to ``passed``. Each batch is
    screened and written once, to two partition folders that are then moved into those tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        levels: DataFrame,
        policy: PricePolicy = PricePolicy(),
    ):
        super().__init__(path, policy)
        self._path = path
        self._levels = levels
        self.quarantine = BatchLog(spark, f"{path}/quarantine", _SCREENED_QUOTES_SCHEMA)
        self.passed = BatchLog(spark, f"{path}/passed", _SCREENED_QUOTES_SCHEMA)

    def process(self, rows: DataFrame, batch: int) -> None:
        previous_rounds = rows.agg(F.collect_set(F.col("round") - 1)).first()[0]
        baselines = self._levels.filter(F.col("round").isin(previous_rounds))
        screened = (
            calls.rate_against_levels(
                rows, baselines.withColumn("round", F.col("round") + 1)
            )
            .withColumnRenamed("median_part_price", "base_price")
            .withColumn("verdict", calls.verdict(self._policy.limits))
            .withColumn("rejected", F.col("verdict") == "rejected")
        )
        # Stage next to the target tables, since scratch folders may be on a different file system.
        staging_dir = ManagedFolder(
            rows.sparkSession, f"{self._path}/_judged-{uuid.uuid4().hex}"
        )
        try:
            write_partitioned(
                screened, output_path := f"{staging_dir.path}/rows", "rejected"
            )
            run_concurrently(
                rows.sparkSession,
                partial(
                    self.quarantine.append_files, batch, f"{output_path}/rejected=true"
                ),
                partial(
                    self.passed.append_files, batch, f"{output_path}/rejected=false"
                ),
            )
        finally:
            staging_dir.remove()

    def read(self) -> DataFrame:
        return self.passed.read().union(self.quarantine.read())


def _latest_market_prices(prices: DataFrame) -> DataFrame:
    """Return each market's rows from the latest batch that updated it."""
    latest_batches = (
        prices.filter("price IS NULL")
        .groupBy(*MARKET_KEY)
        .agg(F.max("batch").alias("batch"))
    )
    return skew_join(prices, latest_batches, [*MARKET_KEY, "batch"], "semi")
