"""Validation of price ladders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.binding import let
from quoteladder.functions.ladders import effective_tiers
from quoteladder.functions.numbers import is_valid_price
from quoteladder.operators.columns import with_columns_evaluated_once

# Cheap pre-filter that avoids higher-order functions. Most ladders pass; defective ones never do.
_IS_WELL_FORMED_SQL = """
    sort_array(array_distinct(tiers.quantity)) = tiers.quantity
    AND sort_array(tiers.price, false) = tiers.price
    AND get(tiers, 0).quantity > 0
    AND (coalesce(min_quantity, 0) < 1 OR get(tiers, 0).quantity <= min_quantity)
    AND get(tiers, 0).price < double('inf')
    AND try_element_at(tiers, -1).price > 0"""


def defect_flags(tiers: Column, min_quantity: Column) -> Column:
    """Return a struct with one non-null boolean flag per type of ladder defect."""

    def build_flags(quantities: Column, effective: Column) -> Column:
        checks = {
            "has_null": F.exists(
                tiers, lambda tier: tier.quantity.isNull() | tier.price.isNull()
            ),
            "bad_quantity": F.array_min(quantities) <= 0,
            "bad_price": F.exists(tiers, lambda tier: ~is_valid_price(tier.price)),
            "repeated_quantity": F.array_distinct(quantities) != quantities,
            "unsorted": F.sort_array(quantities) != quantities,
            "rising_price": F.sort_array(effective.price, asc=False) != effective.price,
            "starts_above_minimum": (min_quantity >= 1)
            & (F.get(effective, 0).quantity > min_quantity),
        }
        return F.struct(
            *(flag.eqNullSafe(True).alias(name) for name, flag in checks.items())
        )

    return let(
        F.array_compact(tiers.quantity),
        lambda quantities: let(
            effective_tiers(tiers), lambda x: build_flags(quantities, x)
        ),
    )


def find_defective_ladders(quotes: DataFrame) -> DataFrame:
    """Return one row per quote with a defective ladder. Only those rows are shuffled."""
    candidates = quotes.filter(
        f"size(tiers) > 0 AND ({_IS_WELL_FORMED_SQL}) IS NOT TRUE"
    )
    flagged = with_columns_evaluated_once(
        candidates, flags=defect_flags(F.col("tiers"), F.col("min_quantity"))
    )
    flag_names = flagged.schema["flags"].dataType.names
    return (
        flagged.select(
            "quote_id", "distributor", F.size("tiers").alias("n_tiers"), "flags.*"
        )
        .filter(" OR ".join(flag_names))
        .distinct()
    )
