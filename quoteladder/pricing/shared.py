"""Compute rejected calls, current prices and price ranges with one scan and shuffle of the quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.keys import ITEM_KEY
from quoteladder.operators.crowding import SkewedGroups, Lanes
from quoteladder.operators.grouping import sort_aggregate
from quoteladder.operators.staging import stage, stage_measured
from quoteladder.policy import PricePolicy
from quoteladder.pricing import calls, current, history, quotes
from quoteladder.sources.schemas import CLEAN_QUOTES


class SharedRating:
    """Rate usable quotes by part number and stage one row per item, reusing the same shuffle.

    Each row holds the item's recent ``observations``, used to derive its prices, and an ``aside``
    array of rejected quotes and quotes for skewed parts. The latter are rated in a second pass.
    ``has_latest_round`` indicates whether ``latest_round`` contained a usable quote.
    """

    def __init__(
        self,
        usable: DataFrame,
        skewed_parts: SkewedGroups,
        latest_round: int | None,
        policy: PricePolicy,
    ):
        self.spark = usable.sparkSession
        self._latest_round = latest_round
        self._policy = policy
        latest = F.lit(latest_round).cast("int")
        is_recent = F.col("round") > latest - policy.history_rounds
        is_rejected = calls.is_rejected(policy.limits)
        is_unrated = F.isnotnull("unrated_id")
        is_observation = (
            is_recent
            & quotes.is_identified()
            & calls.is_accepted(policy.limits)
            & ~is_unrated
        )

        rated = quotes.describe_items(calls.rate_unskewed_parts(usable, skewed_parts))
        payload = F.struct(
            *(name for name in rated.columns if name not in (*ITEM_KEY, "unrated_id"))
        )
        rated = rated.withColumn("is_current", F.col("round") == latest)
        items = sort_aggregate(
            rated.filter(is_recent | is_rejected | is_unrated),
            [*ITEM_KEY, "unrated_id"],
            F.collect_list(
                F.when(is_observation, F.struct(*history.OBSERVATION_COLUMNS))
            ).alias("observations"),
            F.collect_list(F.when(is_rejected | is_unrated, payload)).alias("aside"),
            F.max("round").alias("last_round"),
        )
        self._items, metrics = stage_measured(
            items,
            heavy=F.count_if(history.exceeds_tier_limit()),
            last=F.max("last_round"),
        )
        self._has_heavy_items = metrics["heavy"] > 0
        self.has_latest_round = metrics["last"] == latest_round

        rejected_or_unrated = self._items.select(
            *ITEM_KEY, "unrated_id", F.inline("aside")
        )
        self._aside = Lanes(rejected_or_unrated.filter(~is_unrated))
        if skewed_parts.count:
            rated_skewed = calls.rate_quotes(
                rejected_or_unrated.filter(is_unrated).select(*CLEAN_QUOTES.names)
            ).union()
            self._aside = Lanes(
                self._aside.ordinary,
                stage(rated_skewed.filter(is_recent | is_rejected)),
            )

    @property
    def rejected(self) -> DataFrame:
        """The distinct ladders rejected as market outliers in the rated rounds."""
        return self._aside.map(
            lambda rated: calls.rejected(rated, self._policy.limits)
        ).union()

    @property
    def current_prices(self) -> DataFrame:
        """Each item's prices in the latest round."""
        observations = _explode_observations(self._items).withColumn(
            "max_call_price", F.array_max("tiers.price")
        )
        recent = Lanes(observations, self._recent_of_crowded_parts())
        return recent.map(
            lambda df: current.current_prices(df.filter("is_current"))
        ).union()

    @property
    def price_range(self) -> DataFrame:
        """Recent price statistics by item and quantity."""
        small_items = self._items.filter(
            ~history.exceeds_tier_limit() & (F.size("observations") > 0)
        )
        ranges = history.compute_item_ranges(small_items)
        if self._has_heavy_items:
            skewed_observations = _explode_observations(
                self._items.filter(history.exceeds_tier_limit())
            )
            indexed = skewed_observations.withColumn(
                "quote_id", F.monotonically_increasing_id()
            )
            ranges = ranges.union(history.price_ranges(indexed))
        if (skewed_part_quotes := self._recent_of_crowded_parts()) is not None:
            ranges = ranges.union(history.price_ranges(skewed_part_quotes))
        return ranges

    def _recent_of_crowded_parts(self) -> DataFrame | None:
        if self._aside.crowded is None:
            return None
        accepted = calls.reasonable(self._aside.crowded, self._policy.limits)
        return history.recent_quotes(
            accepted, self._latest_round, self._policy.history_rounds
        )


def _explode_observations(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_KEY, F.inline("observations"))
