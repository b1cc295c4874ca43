"""Per-round offer snapshots, used to compare distributors and track prices over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.ladders import entry_tier
from quoteladder.keys import OFFER_KEY, TERM_COLUMNS
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.ranking import last_per_group

# Sort key that orders an offer's quotes from oldest to newest.
RECENCY_COLUMNS = ("quote_date", "quote_id")


def offer_rounds(reasonable: DataFrame) -> DataFrame:
    """Return the latest quote per offer and round, with its entry tier's quantity and price."""
    quotes = reasonable.select(
        *OFFER_KEY, "round", *RECENCY_COLUMNS, *TERM_COLUMNS, "tiers"
    )
    latest = last_per_group(quotes, [*OFFER_KEY, "round"], RECENCY_COLUMNS)
    return with_columns_evaluated_once(
        latest, entry=entry_tier(F.col("tiers"))
    ).selectExpr(
        *latest.columns,
        "entry.quantity AS entry_quantity",
        "entry.price AS entry_price"
    )
