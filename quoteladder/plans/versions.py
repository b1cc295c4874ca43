"""Incrementally maintained version history (SCD Type 2) of each offer's price ladder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteladder.keys import OFFER_KEY
from quoteladder.operators.grouping import sort_aggregate, prepare_group_window
from quoteladder.operators.ranking import last_per_group
from quoteladder.operators.staging import stage_measured
from quoteladder.plans.loads import LoadJob
from quoteladder.policy import PricePolicy
from quoteladder.pricing import quotes
from quoteladder.pricing.offers import RECENCY_COLUMNS
from quoteladder.sources.schemas import schema_of
from quoteladder.sources.stores import Snapshot

_VERSIONS_SCHEMA = schema_of(
    *(*OFFER_KEY, "version_no", "valid_from", "valid_to", "tiers", "readings"),
    readings=ArrayType(schema_of(*RECENCY_COLUMNS)),
)


class LadderVersions(LoadJob):
    """Track versions: date ranges over which an offer's last daily quote had the same ladder.

    Each version stores its ``readings``, at most one per day. These are enough to split or merge
    versions for late-arriving quotes, so earlier loads are never reprocessed. Versions that ended
    before a load's earliest reading are neither read nor rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, policy: PricePolicy = PricePolicy()
    ):
        super().__init__(spark, path, policy)
        self._versions = Snapshot(
            spark, f"{path}/versions", _VERSIONS_SCHEMA, timeline="valid_to"
        )

    def read(self) -> DataFrame:
        """Return all ladder versions. ``valid_to`` is exclusive, and null for the current version."""
        return self._versions.read()

    def _merge(self, load_name: str, raw: DataFrame) -> None:
        normalized = quotes.normalize(raw, self._policy.period)
        is_valid = (
            quotes.is_usable(self._policy.excluded_regions) & quotes.is_identified()
        )
        valid_quotes = normalized.filter(is_valid).select(
            *OFFER_KEY, *RECENCY_COLUMNS, "tiers"
        )
        readings, metrics = stage_measured(
            last_per_group(valid_quotes, [*OFFER_KEY, "quote_date"], ["quote_id"]),
            oldest=F.min("quote_date"),
        )
        if (min_date := metrics["oldest"]) is None:
            return
        updates = readings.select(
            *OFFER_KEY, "tiers", F.array(F.struct(*RECENCY_COLUMNS)).alias("readings")
        )
        combined = self._versions.read(since=min_date).unionByName(
            updates, allowMissingColumns=True
        )
        self._versions.replace(load_name, _build_versions(combined), since=min_date)


def _build_versions(df: DataFrame) -> DataFrame:
    """Group each offer's readings into versions, numbered from its lowest ``version_no``.

    An offer has at most one stored and one new reading per day, so the number of days bounds the
    size of its window partition.
    """
    readings = df.repartition(*OFFER_KEY).select(
        *OFFER_KEY, "version_no", "tiers", F.inline("readings")
    )
    readings, offer_window = prepare_group_window(readings, OFFER_KEY)
    date_window = offer_window.orderBy(*RECENCY_COLUMNS)
    daily = readings.withColumns(
        {
            "first_no": F.coalesce(F.first("version_no").over(date_window), F.lit(1)),
            "next_date": F.lead("quote_date").over(date_window),
        }
    ).filter("next_date IS DISTINCT FROM quote_date")
    flagged = daily.withColumn(
        "changed", F.col("tiers") != F.lag("tiers").over(date_window)
    )
    version_no = F.col("first_no") + F.count_if("changed").over(date_window)
    return sort_aggregate(
        flagged.withColumn("version_no", version_no.cast("int")),
        [*OFFER_KEY, "version_no"],
        F.min("quote_date").alias("valid_from"),
        F.max_by("next_date", "quote_date").alias("valid_to"),
        F.any_value("tiers").alias("tiers"),
        F.sort_array(F.collect_list(F.struct(*RECENCY_COLUMNS))).alias("readings"),
    )
