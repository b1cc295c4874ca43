"""Column expressions for price ladders: arrays of (starting quantity, unit price) tiers.

Scraped ladders can be unsorted and contain duplicate quantities or nulls. Among tiers with the
same quantity, the last one in the array takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteladder.functions.binding import let
from quoteladder.functions.numbers import is_valid_price

# Sentinel price for a quantity below the ladder's first tier.
NO_PRICE = -1.0

_SENTINEL_TIER = f"named_struct('quantity', {-(2**63)}L, 'price', {NO_PRICE}D)"


def price_at(tiers: Column, quantity: Column) -> Column:
    """Return the price of the tier with the largest quantity up to ``quantity``, or ``NO_PRICE``.

    Null tier fields are treated as zero. Return null if the ladder or quantity is null.
    """

    def update_best_tier(best: Column, tier: Column) -> Column:
        tier_quantity = _start(tier)
        return F.when(
            (tier_quantity <= quantity) & (tier_quantity >= _start(best)), tier
        ).otherwise(best)

    price = F.aggregate(tiers, F.expr(_SENTINEL_TIER), update_best_tier, _price_or_zero)
    return F.when(quantity.isNotNull(), price)


def sort_tiers(tiers: Column) -> Column:
    """Stable-sort tiers by ascending quantity, treating null as zero."""

    def compare(left: Column, right: Column) -> Column:
        left_qty, right_qty = _start(left), _start(right)
        return (
            F.when(left_qty > right_qty, 1).when(left_qty < right_qty, -1).otherwise(0)
        )

    return F.array_sort(tiers, compare)


def effective_tiers(tiers: Column) -> Column:
    """Return the valid, deduplicated tiers, sorted by ascending quantity.

    Each has a positive quantity, a finite positive price and no later tier with the same quantity.
    """

    def filter_effective(sorted_tiers: Column) -> Column:
        def is_effective(tier: Column, index: Column) -> Column:
            is_superseded = F.get(sorted_tiers, index + 1).quantity.eqNullSafe(
                tier.quantity
            )
            return (tier.quantity > 0) & is_valid_price(tier.price) & ~is_superseded

        return F.filter(sorted_tiers, is_effective)

    return let(sort_tiers(tiers), filter_effective)


def entry_tier(tiers: Column) -> Column:
    """Return the effective tier with the smallest quantity, or null if there is none."""
    return F.get(effective_tiers(tiers), 0)


def median_price(tiers: Column) -> Column:
    """Return the lower median of the ladder's non-null prices, or null if it has none."""
    sorted_prices = F.sort_array(tiers.price)
    first_non_null_pos = F.array_position(
        sorted_prices, F.array_min(sorted_prices)
    ).cast("int")
    return F.element_at(
        sorted_prices, F.shiftright(first_non_null_pos + F.size(sorted_prices), 1)
    )


def array_tail(values: Column) -> Column:
    """Drop an array's first element. Zip the result with the original to pair adjacent elements."""
    return F.slice(values, 2, F.array_size(values))


def can_order(quantity: Column, min_quantity: Column, stock: Column) -> Column:
    """Check whether the quantity is between the minimum order and stock, ignoring null bounds."""
    return quantity.between(
        F.coalesce(min_quantity, quantity), F.coalesce(stock, quantity)
    )


def _start(tier: Column) -> Column:
    return F.coalesce(tier.quantity, F.lit(0))


def _price_or_zero(tier: Column) -> Column:
    return F.coalesce(tier.price, F.lit(0.0))
