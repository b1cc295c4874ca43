"""Recent price history for each item at each candidate quantity.

Price breaks change over time, so all of an item's ladders are priced at the same quantities to
make old and new prices comparable. Nearly all items have about a dozen quotes and are processed
in a single task. Items detected as skewed use plans that distribute them across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.ladders import can_order, price_at
from quoteladder.functions.numbers import array_mean_stddev, quantile_of_sorted
from quoteladder.keys import ITEM_KEY, ITEM_ATTRIBUTES, TERM_COLUMNS
from quoteladder.operators.crowding import SkewedGroups, Lanes, WorkLimit
from quoteladder.operators.grouping import (
    sort_aggregate,
    get_shuffle_partitions,
    prepare_group_window,
)
from quoteladder.operators.joins import skew_join
from quoteladder.operators.quantiles import quartile_fractions
from quoteladder.operators.range_statistics import range_statistics
from quoteladder.operators.ranges import ENDPOINT_COLUMNS
from quoteladder.operators.staging import stage
from quoteladder.pricing.tiers import price_orders, sellable_quantity_ranges
from quoteladder.sources.schemas import PRICE_RANGE

# Each tier and stock level can add a quantity at which all of the item's tiers are evaluated, so
# the cost is quadratic. At this limit, a task takes a few seconds in the worst case.
TIERS_PER_ITEM = 3_000
_TIER_COUNT_SQL = "size(tiers.quantity) + 1"
_TIERS_PER_BUCKET = 200
_RAW_ITEM_KEYS = ("distributor", *ITEM_ATTRIBUTES)

# Maximum number of quantities for which an item's prices are held in memory at once.
_QUANTITY_BATCH_SIZE = 256

# An item's quotes are deduplicated on these columns to form observations.
OBSERVATION_COLUMNS = ("round", "is_current", *TERM_COLUMNS, "tiers")
_HISTORY_COLUMNS = (
    "quote_id AS first_quote_id",
    "quantity",
    "round",
    *ITEM_KEY,
    *TERM_COLUMNS,
    "price",
)
_QUOTE_QUANTITIES_SQL = "array_append(tiers.quantity, if(is_current, stock, NULL))"


def recent_quotes(
    reasonable: DataFrame, latest_round: int | None, rounds: int
) -> DataFrame:
    """Return quotes from the last ``rounds`` rounds, flagging the latest round as ``is_current``."""
    latest = F.lit(latest_round).cast("int")
    recent = reasonable.filter(F.col("round") > latest - rounds)
    return recent.withColumn("is_current", F.col("round") == latest)


def candidate_quantities(
    recent: DataFrame, item: tuple[str, ...] = ITEM_KEY
) -> DataFrame:
    """Return each item's distinct price break quantities and current stock levels."""
    quantities = recent.selectExpr(
        *item, f"explode({_QUOTE_QUANTITIES_SQL}) AS quantity"
    )
    return quantities.filter("quantity IS NOT NULL").distinct()


def price_history(recent: DataFrame) -> DataFrame:
    """Return one priced row per observation and orderable candidate quantity."""
    return (
        _split_by_item_size(recent)
        .map(small_item_history, _skewed_item_history)
        .union()
    )


def price_ranges(recent: DataFrame, crowded: SkewedGroups | None = None) -> DataFrame:
    """Compute min, max, exact quartiles, mean and stddev of ``price_history`` by item and quantity."""
    return (
        _split_by_item_size(recent, crowded)
        .map(small_item_ranges, _skewed_item_ranges)
        .union()
    )


def find_skewed_items(quotes: DataFrame) -> SkewedGroups:
    """Find items with too many tiers to price at every candidate quantity in a single task."""
    return SkewedGroups(
        quotes, ["part_no", "item_key"], WorkLimit(TIERS_PER_ITEM, _TIER_COUNT_SQL)
    )


def crowded_parts(quotes: DataFrame) -> SkewedGroups:
    """Find part numbers that are skewed or may contain a skewed item (see ``find_skewed_items``).

    Also accepts quotes that have not been through ``describe_items``.
    """
    return SkewedGroups(
        quotes,
        ["part_no"],
        WorkLimit(TIERS_PER_ITEM, _TIER_COUNT_SQL, per=_RAW_ITEM_KEYS),
    )


def find_oversized_parts(quotes: DataFrame) -> SkewedGroups:
    """Find the subset of ``crowded_parts`` that can be detected without reading ``tiers``.

    For all other parts, each item fits in one row, where ``exceeds_tier_limit`` detects any
    remaining skew.
    """
    return SkewedGroups(
        quotes, ["part_no"], WorkLimit(TIERS_PER_ITEM, per=_RAW_ITEM_KEYS)
    )


def exceeds_tier_limit() -> Column:
    """Return whether an item's ``observations`` have too many tiers for ``compute_item_ranges``."""
    return (
        F.expr("size(flatten(observations.tiers)) + size(observations)")
        > TIERS_PER_ITEM
    )


def small_item_history(recent: DataFrame) -> DataFrame:
    """Compute ``price_history`` for items known to fit in a single task."""
    quotes, item_window = prepare_group_window(recent, ITEM_KEY)
    observation = F.expr(f"struct({', '.join(OBSERVATION_COLUMNS)})")
    dedup_window = item_window.orderBy(*OBSERVATION_COLUMNS, "quote_id")
    observations = (
        quotes.withColumn(
            "repeated", F.lag(observation).over(dedup_window).eqNullSafe(observation)
        )
        .filter("NOT repeated")
        .withColumn(
            "wanted", F.collect_set(F.expr(_QUOTE_QUANTITIES_SQL)).over(item_window)
        )
    )
    orders = observations.selectExpr(
        "*", "explode(array_distinct(flatten(wanted))) AS quantity"
    )
    return price_orders(orders).selectExpr(*_HISTORY_COLUMNS)


def small_item_ranges(recent: DataFrame) -> DataFrame:
    """Compute ``price_ranges`` for items known to fit in a single task."""
    observations = F.collect_list(F.struct(*OBSERVATION_COLUMNS)).alias("observations")
    return compute_item_ranges(sort_aggregate(recent, ITEM_KEY, observations))


def compute_item_ranges(items: DataFrame) -> DataFrame:
    """Compute ``price_ranges`` from one row per item containing all its ``observations``."""
    observations = F.col("observations")
    prices = F.col("prices")

    def get_quantities(observation: Column) -> Column:
        return F.array_append(
            observation.tiers.quantity,
            F.when(observation.is_current, observation.stock),
        )

    def with_prices(quantity: Column) -> Column:
        def get_price(observation: Column) -> Column:
            is_orderable = can_order(
                quantity, observation.min_quantity, observation.stock
            )
            return F.when(is_orderable, price_at(observation.tiers, quantity))

        valid_prices = F.filter(
            F.transform(observations, get_price), lambda price: price > 0
        )
        return F.struct(
            quantity.alias("quantity"), F.sort_array(valid_prices).alias("prices")
        )

    quantities = F.array_distinct(F.flatten(F.transform(observations, get_quantities)))
    quantity_batch = F.expr(f"slice(wanted, start, {_QUANTITY_BATCH_SIZE})")
    return (
        items.withColumn("observations", F.array_distinct(observations))
        .withColumn("wanted", quantities)
        .selectExpr(
            "*", f"explode(sequence(1, size(wanted), {_QUANTITY_BATCH_SIZE})) AS start"
        )
        .select("*", F.inline(F.transform(quantity_batch, with_prices)))
        .filter("size(prices) > 0")
        .withColumn("moments", array_mean_stddev(prices))
        .withColumns(
            {
                "min_price": F.array_min(prices),
                "max_price": F.array_max(prices),
                **{
                    name: quantile_of_sorted(prices, p)
                    for name, p in quartile_fractions("_price").items()
                },
                "mean_price": F.col("moments.mean"),
                "std_price": F.col("moments.stddev"),
            }
        )
        .selectExpr(*PRICE_RANGE.names)
    )


def _split_by_item_size(
    recent: DataFrame, crowded: SkewedGroups | None = None
) -> Lanes:
    """Split the input into quotes for small items and deduplicated observations for skewed items."""
    projected = recent.selectExpr(*ITEM_KEY, *OBSERVATION_COLUMNS, "quote_id")
    quotes = (crowded or find_skewed_items(recent)).split(projected)
    if quotes.crowded is None:
        return quotes
    first_quote_id = F.min("quote_id").alias("quote_id")
    deduplicated = stage(
        sort_aggregate(
            quotes.crowded, [*ITEM_KEY, *OBSERVATION_COLUMNS], first_quote_id
        )
    )
    observations = find_skewed_items(deduplicated).split(deduplicated)
    return Lanes(
        quotes.ordinary.unionByName(observations.ordinary), observations.crowded
    )


def _build_item_index(observations: DataFrame) -> DataFrame:
    """Map each item's composite key to a numeric surrogate key and a salt bucket count."""
    return stage(
        observations.groupBy(*ITEM_KEY).agg(
            F.min("quote_id").alias("item_id"),
            F.ceil(F.sum(F.expr(_TIER_COUNT_SQL)) / _TIERS_PER_BUCKET).alias(
                "n_shares"
            ),
        )
    )


def _skewed_item_history(observations: DataFrame) -> DataFrame:
    """Salt the tier ranges and join them to the item's quantities, replicated to every bucket."""
    indexed = skew_join(observations, _build_item_index(observations), ITEM_KEY)
    join_keys = ["item_id", "share"]
    ranges = sellable_quantity_ranges(indexed, lowest=None).drop("tiers")
    salted = ranges.selectExpr(
        "*", "pmod(xxhash64(quote_id, from_quantity), n_shares) AS share"
    )
    quantities = candidate_quantities(indexed, ("item_id", "n_shares")).selectExpr(
        "item_id", "quantity", "explode(sequence(0, n_shares - 1)) AS share"
    )
    # The join has a high fan-out, so Spark must not coalesce its small input partitions.
    salted = salted.repartition(get_shuffle_partitions(salted), *join_keys).hint(
        "merge"
    )
    matched = quantities.join(salted, join_keys).filter(
        "quantity BETWEEN from_quantity AND to_quantity"
    )
    return matched.withColumnRenamed("unit_price", "price").selectExpr(
        *_HISTORY_COLUMNS
    )


def _skewed_item_ranges(observations: DataFrame) -> DataFrame:
    """Aggregate tiers as quantity ranges to avoid pricing every observation at every quantity."""
    items = _build_item_index(observations)
    indexed = skew_join(observations, items, ITEM_KEY)
    ranges = stage(
        sellable_quantity_ranges(indexed, lowest=None).select(
            "item_id", *ENDPOINT_COLUMNS, "unit_price"
        )
    )
    points = candidate_quantities(indexed, ("item_id",))
    statistics = range_statistics(points, ranges, ["item_id"], "unit_price")
    return skew_join(statistics, items, ["item_id"]).selectExpr(
        *(*ITEM_KEY, "quantity", "stddev AS std_price"),
        *(
            f"{name} AS {name}_price"
            for name in ("min", "max", *quartile_fractions(), "mean")
        ),
    )
