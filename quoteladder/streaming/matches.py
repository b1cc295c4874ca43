"""Match each buyer request to the first quote with sufficient stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from quoteladder.keys import PART_KEY
from quoteladder.operators.crowding import SkewedGroups
from quoteladder.operators.joins import skew_join
from quoteladder.operators.running import with_running_aggregates
from quoteladder.policy import PricePolicy
from quoteladder.pricing import quotes
from quoteladder.sources.schemas import schema_of
from quoteladder.sources.stores import BatchLog, Snapshot
from quoteladder.sourcing.matching import (
    MATCH_KEYS,
    explode_match_keys,
    filter_valid_requests,
)
from quoteladder.streaming.jobs import StreamJob

# Requests and quotes share one table: ``pieces`` is a request's quantity or a quote's stock.
_EVENTS_SCHEMA = schema_of(
    *("side", *PART_KEY, "day", "pieces", "request_id", "quote_id", "distributor"),
    side=StringType(),
    day=DateType(),
    pieces=LongType(),
)
_MATCHES_SCHEMA = schema_of(
    "request_id", "request_date", "quote_date", "quote_id", "distributor", "stock"
)


class RequestMatchStream(StreamJob):
    """Tracks the first quote with sufficient stock within ``max_wait_days`` after each request.

    Late data on either side can improve a match, so both sides are logged. Each batch recomputes
    matches only for the affected parts, within ``max_wait_days`` of its own date range.
    """

    inputs = ("price_requests", "raw_quotes")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: PricePolicy = PricePolicy(),
        max_wait_days: int = 14,
    ):
        super().__init__(path)
        self._policy = policy
        self._patience = max_wait_days
        self._events = BatchLog(spark, f"{path}/events", _EVENTS_SCHEMA, "side")
        self._answers = Snapshot(
            spark, f"{path}/answers", _MATCHES_SCHEMA, timeline="request_date"
        )

    def prepare(self, requests: DataFrame, raw_quotes: DataFrame) -> DataFrame:
        request_events = filter_valid_requests(requests).selectExpr(
            *("'request' AS side", "part_no", "wanted_manufacturer AS manufacturer"),
            *("request_date AS day", "quantity AS pieces", "request_id"),
        )
        clean_quotes = quotes.clean(raw_quotes, self._policy).filter(
            "part_no IS NOT NULL"
        )
        quote_events = clean_quotes.selectExpr(
            *("'quote' AS side", *PART_KEY, "quote_date AS day", "stock AS pieces"),
            *("quote_id", "distributor"),
        )
        return request_events.unionByName(quote_events, allowMissingColumns=True)

    def process(self, rows: DataFrame, batch: int) -> None:
        incoming = self._events.append(batch, rows)
        start_date, end_date = incoming.agg(
            F.date_sub(F.min("day"), self._patience),
            F.date_add(F.max("day"), self._patience),
        ).first()
        if start_date is None:
            return
        events_in_range = self._events.read().filter(
            F.col("day").between(start_date, end_date)
        )
        affected_events = skew_join(
            events_in_range, incoming.select("part_no").distinct(), ["part_no"], "semi"
        )
        new_matches = self._daily_answers(
            affected_events, SkewedGroups(events_in_range, ["part_no"])
        )

        request_cols = _MATCHES_SCHEMA.names[:2]
        match_struct = F.struct(*_MATCHES_SCHEMA.names[2:])
        candidates = new_matches.unionByName(self._answers.read(since=start_date))
        earliest_matches = candidates.groupBy(*request_cols).agg(
            F.min(match_struct).alias("answer")
        )
        self._answers.replace(
            batch, earliest_matches.select(*request_cols, "answer.*"), since=start_date
        )

    def read(self) -> DataFrame:
        return self._answers.read().select(
            *("request_id", "quote_id", "quote_date", "distributor", "stock"),
            F.datediff("quote_date", "request_date").alias("wait_days"),
        )

    def _daily_answers(
        self, events: DataFrame, skewed_groups: SkewedGroups
    ) -> DataFrame:
        """Return the first quote with sufficient stock for each day of a request's wait period.

        Joining requests to quotes would be quadratic for a hot part. Instead, both are unioned and
        sorted by ``pieces`` descending, so every quote that precedes a request can fulfill it.
        """
        request_days = events.filter("side = 'request'").selectExpr(
            *("part_no", "manufacturer AS wanted_manufacturer", "pieces", "request_id"),
            "day AS request_date",
            f"explode(sequence(date_add(day, 1), date_add(day, {self._patience:d}))) AS day",
        )
        lots = explode_match_keys(events.filter("side = 'quote'")).selectExpr(
            *MATCH_KEYS,
            "day",
            "pieces",
            "struct(quote_id, distributor, pieces AS stock) AS lot",
        )
        combined = request_days.unionByName(lots, allowMissingColumns=True)
        sort_order = [F.desc("pieces"), F.asc_nulls_first("request_id")]
        aggregates = {"first_lot": (F.min, F.col("lot"))}
        return (
            with_running_aggregates(
                combined, [*MATCH_KEYS, "day"], sort_order, aggregates, skewed_groups
            )
            .filter("request_id IS NOT NULL AND first_lot IS NOT NULL")
            .selectExpr(
                "request_id", "request_date", "day AS quote_date", "first_lot.*"
            )
        )
