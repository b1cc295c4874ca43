"""Efficient grouping by long string keys.

Spark sorts rows for windows and for aggregates that hold arrays, structs or strings. The sort is
only fast when the 8-byte prefix of the first key distinguishes the rows, which is not the case
for region or distributor. A hash of all keys is therefore prepended as the first sort key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SORT_PREFIX = "_sort_prefix"

# A task needs about 100 MB to sort or aggregate this many narrow rows.
ROWS_PER_TASK = 500_000


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return F.expr(f"xxhash64({', '.join(f'`{key}`' for key in keys) or 'NULL'})")


def sort_aggregate(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group and aggregate with a leading key hash to speed up sort-based aggregation."""
    return (
        rows.groupBy(key_hash(keys).alias(SORT_PREFIX), *keys)
        .agg(*aggregates)
        .drop(SORT_PREFIX)
    )


def prepare_group_window(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows with a ``SORT_PREFIX`` column, and a window partitioned by group."""
    return rows.withColumn(SORT_PREFIX, key_hash(keys)), Window.partitionBy(
        SORT_PREFIX, *keys
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame, work: int) -> int:
    """Estimate the partitions needed for a step that expands the DataFrame to ``work`` rows.

    Spark sizes partitions by compressed input bytes, regardless of how much the data then expands.
    """
    return max(
        math.ceil(work / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
