"""The offer book: currently available offers, upserted on each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from quoteladder.keys import OFFER_KEY, TERM_COLUMNS
from quoteladder.plans.loads import LoadJob
from quoteladder.policy import PricePolicy
from quoteladder.pricing import quotes
from quoteladder.pricing.offers import RECENCY_COLUMNS
from quoteladder.sources.schemas import schema_of
from quoteladder.sources.stores import LatestRows, Snapshot

_LATEST_QUOTE_SCHEMA = schema_of(
    *OFFER_KEY,
    *RECENCY_COLUMNS,
    *TERM_COLUMNS,
    "buy_url",
    "tiers",
    "usable",
    usable=BooleanType(),
)


class OfferBook(LoadJob):
    """Tracks the latest quote for each offer, which determines its availability and price.

    An unusable latest quote is kept as a tombstone so that a late-arriving older quote can't
    restore the offer. Loads can therefore be applied out of order and replayed safely.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: PricePolicy = PricePolicy()
    ):
        super().__init__(spark, path, policy)
        self._deciding = LatestRows(
            Snapshot(spark, f"{path}/offers", _LATEST_QUOTE_SCHEMA),
            OFFER_KEY,
            RECENCY_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Return the available offers, each with its latest quote."""
        return self._deciding.read().filter("usable").drop("usable")

    def _merge(self, load_name: str, raw_quotes: DataFrame) -> None:
        updates = (
            quotes.normalize(raw_quotes, self._policy.period)
            .filter(quotes.is_identified())
            .withColumn("usable", quotes.is_usable(self._policy.excluded_regions))
            .selectExpr(*_LATEST_QUOTE_SCHEMA.names)
        )
        self._deciding.merge(load_name, updates)
