"""Lazily built price tables, derived from raw quotes under a single pricing policy."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quoteladder.operators.crowding import SkewedGroups, Lanes, Transform
from quoteladder.operators.joins import skew_join
from quoteladder.policy import Period, PricePolicy
from quoteladder.pricing import calls, current, history, offers, quotes
from quoteladder.pricing.shared import SharedRating
from quoteladder.sources.schemas import CLEAN_QUOTES
from quoteladder.sources.tables import read_table


class PriceTables:
    """Derived price tables, exposed as properties whose plans are built on first access.

    Rounds are rated independently, so the current and recent tables read only the dates they
    need. Quotes are shuffled once: by market, or by part number for cross-market tables. All
    downstream steps reuse that partitioning, and skewed groups are processed in a separate
    branch of the plan. If ``parts`` is given, the tables are filtered to its part numbers, but
    the latest round is still determined from all quotes.
    """

    def __init__(
        self,
        raw: DataFrame,
        policy: PricePolicy = PricePolicy(),
        parts: DataFrame | None = None,
    ):
        self.raw = raw
        self.policy = policy
        self._parts = parts

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, policy: PricePolicy = PricePolicy()
    ) -> "PriceTables":
        """Create the price tables from the raw quotes in ``data_dir``."""
        return cls(read_table(spark, data_dir, "raw_quotes"), policy)

    @cached_property
    def latest_round(self) -> int | None:
        """The latest round with a clean quote (outliers included), or None if there is none."""
        return quotes.latest_round(self.raw, self.policy)

    @cached_property
    def normalized(self) -> DataFrame:
        """All quotes in the policy period, normalized."""
        return quotes.describe_items(self._placed)

    @cached_property
    def clean(self) -> DataFrame:
        """Quotes that are purchasable at a stated price."""
        return self.normalized.filter(quotes.is_usable(self.policy.excluded_regions))

    @cached_property
    def crowded_parts(self) -> SkewedGroups:
        """Skewed part numbers, with too many quotes in the period for a single task."""
        return SkewedGroups(self._placed, ["part_no"])

    @cached_property
    def crowded_markets(self) -> SkewedGroups:
        """Skewed markets, with too many quotes for a single task."""
        return calls.crowded_markets(self._placed)

    @cached_property
    def rated(self) -> DataFrame:
        """Clean quotes, each rated against its market's price level."""
        return self._rated.union()

    @cached_property
    def levels(self) -> DataFrame:
        """The median price per market."""
        return calls.compute_market_levels(self.clean, self.crowded_markets)

    @cached_property
    def benchmark(self) -> DataFrame:
        """Distinct ladders, each rated against its market's price level."""
        return self._rated.map(calls.benchmark).union()

    @cached_property
    def rejected(self) -> DataFrame:
        """Distinct ladders rejected as outliers for their market."""
        return self._rated.map(
            partial(calls.rejected, limits=self.policy.limits)
        ).union()

    @cached_property
    def reasonable(self) -> DataFrame:
        """Clean quotes whose ladder passes outlier screening."""
        return calls.reasonable(self.rated, self.policy.limits)

    @cached_property
    def recent(self) -> DataFrame:
        """Screened quotes in the history window, with the latest flagged ``is_current``."""
        return self._recent.union()

    @cached_property
    def candidate_quantities(self) -> DataFrame:
        """The quantities at which each item's history is priced."""
        return self._recent.map(history.candidate_quantities).union()

    @cached_property
    def price_history(self) -> DataFrame:
        """Recent quotes, priced at each of their item's candidate quantities."""
        return self._recent.map(
            history.small_item_history, history.price_history
        ).union()

    @cached_property
    def price_range(self) -> DataFrame:
        """The recent price range per item and quantity."""
        return self._recent.map(history.small_item_ranges, history.price_ranges).union()

    @cached_property
    def current_prices(self) -> DataFrame:
        """Each item's prices in the latest round."""
        return self._latest.map(current.current_prices).union()

    @cached_property
    def offer_rounds(self) -> DataFrame:
        """The latest screened quote per offer and round."""
        return self._offer_rounds.union()

    @cached_property
    def live_offers(self) -> DataFrame:
        """The rows of ``offer_rounds`` in the latest round."""
        return self._latest.map(offers.offer_rounds).union()

    def rate_once(self, *, whole_period: bool = False) -> SharedRating:
        """Scan, shuffle and rate the quotes once, for jobs that need several tables.

        Rates only the history window. Set ``whole_period`` to get the full period's rejected calls.
        """

        def build_rating(end_round: int | None) -> SharedRating:
            recent_df = self._placed_in_last(self.policy.history_rounds, end_round)
            quotes_df = self._placed if whole_period else recent_df
            skewed_parts = history.find_oversized_parts(quotes_df)
            return SharedRating(
                self._usable(quotes_df), skewed_parts, end_round, self.policy
            )

        # The latest round can almost always be inferred from the dates alone. In the rare case
        # that it has no clean quote, the history window has to start earlier.
        rating = build_rating(
            inferred_round := quotes.find_latest_round(self.raw, self.policy.period)
        )
        if rating.has_latest_round or inferred_round == self.latest_round:
            return rating
        return build_rating(self.latest_round)

    def with_few_distributors(self) -> "PriceTables":
        """Validate that the distributor count is small enough to collect or pair; return self."""
        quotes.validate_distributor_count(self.raw)
        return self

    def from_current_prices(self, transform: Transform) -> DataFrame:
        """Apply a strictly per-part ``transform`` to ``current_prices``, saving a shuffle."""
        return self._latest.map(current.current_prices).map(transform).union()

    def from_offer_rounds(self, transform: Transform) -> DataFrame:
        """Apply a strictly per-part ``transform`` to ``offer_rounds``, saving a shuffle."""
        return self._offer_rounds.map(transform).union()

    def from_live_offers(self, transform: Transform) -> DataFrame:
        """Apply a strictly per-part ``transform`` to ``live_offers``, saving a shuffle."""
        return self._latest.map(offers.offer_rounds).map(transform).union()

    @cached_property
    def _placed(self) -> DataFrame:
        return self._placed_in(self.policy.period)

    @cached_property
    def _rated(self) -> Lanes:
        rated = calls.rate_quotes(self._usable(self._placed), self.crowded_markets)
        return rated.map(quotes.describe_items)

    @cached_property
    def _offer_rounds(self) -> Lanes:
        return self._reasonable_by_part(self._placed, self.crowded_parts).map(
            offers.offer_rounds
        )

    @cached_property
    def _latest(self) -> Lanes:
        quotes_df = self._placed_in_last(1, self.latest_round)
        return self._reasonable_by_part(quotes_df, SkewedGroups(quotes_df, ["part_no"]))

    @cached_property
    def _recent(self) -> Lanes:
        rounds = self.policy.history_rounds
        quotes_df = self._placed_in_last(rounds, self.latest_round)
        flag_current = partial(
            history.recent_quotes, latest_round=self.latest_round, rounds=rounds
        )
        return self._reasonable_by_part(
            quotes_df, history.crowded_parts(quotes_df)
        ).map(flag_current)

    def _placed_in_last(self, rounds: int, end_round: int | None) -> DataFrame:
        if end_round is None:
            return self._placed
        return self._placed_in(
            self.policy.period.of_rounds(end_round - rounds + 1, end_round)
        )

    def _placed_in(self, period: Period) -> DataFrame:
        quotes_df = quotes.assign_markets(self.raw, period)
        if self._parts is None:
            return quotes_df
        return skew_join(quotes_df, self._parts.select("part_no"), ["part_no"], "semi")

    def _usable(self, quotes_df: DataFrame) -> DataFrame:
        """Filter to usable quotes. ``item_key`` widens rows, so it is added after the shuffle."""
        usable_df = quotes_df.filter(quotes.is_usable(self.policy.excluded_regions))
        return usable_df.selectExpr(
            *(name for name in CLEAN_QUOTES.names if name != "item_key")
        )

    def _reasonable_by_part(
        self, quotes_df: DataFrame, skewed_parts: SkewedGroups
    ) -> Lanes:
        rated = calls.rate_by_part(self._usable(quotes_df), skewed_parts).map(
            quotes.describe_items
        )
        return rated.map(partial(calls.reasonable, limits=self.policy.limits))
