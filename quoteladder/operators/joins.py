"""Equi-joins that let Spark split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on keys with matching names and types, allowing AQE to split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from their own shuffle
    and nothing downstream relies on the join's partitioning. Joining a group's aggregate back to
    its rows breaks the first condition, and grouping the result by a finer key breaks the second;
    a single task then processes the entire hot key. Adding a hash of the keys to the join condition
    gives the join a partitioning that nothing else shares, so both conditions hold. It also lets
    the join sort on a number instead of on strings.

    No broadcast is forced: Spark chooses one when a side is below the broadcast threshold.
    ``how`` is 'inner', 'left', 'semi' or 'anti'; the result has the left side's key columns.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    # Equal values of different types have different hashes, and would silently fail to match.
    types = dict(left.dtypes), dict(right.dtypes)
    if mismatched := [key for key in keys if types[0].get(key) != types[1].get(key)]:
        raise TypeError(
            f"join keys must have the same type on both sides: {', '.join(mismatched)}"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    left_keys = [f"`{name}`" for name in aliases]
    right_keys = [f"`{name}`" for name in aliases.values()]
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    conditions += [
        f"{lhs} {equality_op} {rhs}" for lhs, rhs in zip(left_keys, right_keys)
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())
