"""Numeric expressions and aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteladder.functions.binding import let


def is_finite(value: Column) -> Column:
    """Check whether the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column) -> Column:
    """Check whether the value is finite and positive."""
    return (value > 0) & (value < math.inf)


def sample_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for identical values."""
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.stddev_samp(value))


def quantile_of_sorted(values: Column, fraction: float) -> Column:
    """Return the value at rank ceil(fraction * size) in an ascending array, or null if empty."""
    return F.get(values, F.ceil(F.size(values) * fraction).cast("int") - 1)


def array_mean_stddev(values: Column) -> Column:
    """Return a non-empty array's ``mean`` and sample ``stddev`` (null for a single value)."""
    size, first = F.size(values), values[0]

    def with_stddev(mean: Column) -> Column:
        sum_squares = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return F.struct(
            mean.alias("mean"),
            F.sqrt(F.try_divide(sum_squares, size - 1)).alias("stddev"),
        )

    # Sum offsets from the first value so that identical values give a stddev of exactly 0.
    offset_sum = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - first))
    return let(first + offset_sum / size, with_stddev)


def geometric_mean(value: Column | str) -> Column:
    """Return the geometric mean of a group's positive values."""
    return F.exp(F.avg(F.ln(value)))


def floor_power_of_ten(quantity: Column) -> Column:
    """Round a positive integer down to a power of ten."""
    return F.rpad(F.lit("1"), F.length(quantity.cast("string")), "0").cast("bigint")


def round_up(quantity: Column, step: Column) -> Column:
    """Round ``quantity`` up to a multiple of ``step``; return null on 64-bit overflow."""
    return F.try_add(quantity, F.pmod(step - quantity % step, step))


def round_down(quantity: Column, step: Column) -> Column:
    """Round a positive ``quantity`` down to a multiple of ``step``."""
    return quantity - quantity % step


def price_from_log(log_price: Column) -> Column:
    """Exponentiate a natural-log price, clamping it first to avoid double overflow or underflow."""
    return F.exp(F.greatest(F.lit(-700.0), F.least(log_price, F.lit(700.0))))
