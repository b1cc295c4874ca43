"""Alerts on large changes in an offer's entry price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.functions.ladders import entry_tier
from quoteladder.keys import OFFER_KEY
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.crowding import SkewedGroups
from quoteladder.operators.running import with_running_aggregates
from quoteladder.operators.staging import stage
from quoteladder.policy import PricePolicy
from quoteladder.pricing import quotes
from quoteladder.sources.schemas import schema_of
from quoteladder.sources.stores import BatchLog, LatestRows, Snapshot
from quoteladder.streaming.jobs import StreamJob

# An offer's observations sort by date, then by arrival; the running max is its last known price.
_OBSERVATION_SCHEMA = schema_of("quote_date", "loaded_at", "quote_id", "price")
_LAST_PRICES_SCHEMA = schema_of(*OFFER_KEY, "sighting", sighting=_OBSERVATION_SCHEMA)
_ALERTS_SCHEMA = schema_of(
    "quote_id",
    *OFFER_KEY,
    "quote_date",
    "previous_price",
    "price",
    "price_ratio",
    "direction",
)


class PriceAlertStream(StreamJob):
    """Appends an alert when the ratio of an entry price to the previous one reaches either threshold.

    Quotes must arrive in ``loaded_at`` order. Duplicates and quotes older than the offer's last
    known price are skipped, since they don't affect the current price.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: PricePolicy = PricePolicy(),
        rise_threshold: float = 1.25,
        drop_threshold: float = 0.8,
    ):
        super().__init__(path)
        self._policy = policy
        self._rise = rise_threshold
        self._drop = drop_threshold
        last_prices = Snapshot(spark, f"{path}/last_prices", _LAST_PRICES_SCHEMA)
        self._last_prices = LatestRows(last_prices, OFFER_KEY, ["sighting"])
        self._alerts = BatchLog(spark, f"{path}/alerts", _ALERTS_SCHEMA)

    def prepare(self, raw_quotes: DataFrame) -> DataFrame:
        identified = quotes.clean(raw_quotes, self._policy).filter(
            quotes.is_identified()
        )
        priced = with_columns_evaluated_once(
            identified, price=entry_tier(F.col("tiers")).price
        )
        observation = F.struct(*_OBSERVATION_SCHEMA.names).alias("sighting")
        return priced.filter("price IS NOT NULL").select(*OFFER_KEY, observation)

    def process(self, rows: DataFrame, batch: int) -> None:
        if self._last_prices.is_from(batch):
            return
        incoming = stage(rows)
        # Each offer's last known price arrived before any row in this batch, so it sorts first.
        observations = incoming.unionByName(self._last_prices.read(incoming))
        aggregates = {"previous": (F.max, F.col("sighting"))}
        arrival_order = ["sighting.loaded_at", "sighting.quote_id"]
        ratio = F.col("price_ratio")
        direction = F.when(ratio >= self._rise, "up").when(ratio <= self._drop, "down")
        alerts = (
            with_running_aggregates(
                observations,
                OFFER_KEY,
                arrival_order,
                aggregates,
                SkewedGroups(incoming, OFFER_KEY),
            )
            .filter("sighting > previous")
            .selectExpr(*OFFER_KEY, "sighting.*", "previous.price AS previous_price")
            .withColumn("price_ratio", F.expr("price / previous_price"))
            .withColumn("direction", direction)
            .filter("direction IS NOT NULL")
        )
        self._alerts.append(batch, alerts)
        self._last_prices.merge(batch, incoming)

    def read(self) -> DataFrame:
        return self._alerts.read()
