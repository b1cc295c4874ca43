"""Per-group top-N selection and sampling, with rows pruned before the shuffle to limit skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteladder.operators.grouping import (
    sort_aggregate,
    key_hash,
    get_shuffle_partitions,
)

_BUCKETS_PER_TASK = 128


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``order`` columns for each group."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return sort_aggregate(rows, keys, last_row).select(*keys, "_last.*")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in ``rank_col``.

    Below ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle.
    For larger limits, this function prunes each group over progressively fewer salt buckets.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= size)

    if size >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_buckets = get_shuffle_partitions(rows)
        while num_buckets > 1:
            rows = rank_and_limit(
                rows, *keys, F.pmod(key_hash(rows.columns), F.lit(num_buckets))
            )
            num_buckets //= _BUCKETS_PER_TASK
    return rank_and_limit(rows, *keys)


def sample_per_group(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows from each group, uniformly and without replacement.

    Duplicate rows are separate candidates. The same seed and input files give the same sample.
    """
    sampled = top_per_group(
        rows.withColumn("_draw", F.rand(seed)), keys, ["_draw"], size, "_place"
    )
    return sampled.drop("_draw", "_place")
