"""Gap filling for tables with one row per group and round."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_missing_rounds(
    df: DataFrame,
    keys: Sequence[str],
    last_round: Column,
    first_round: Column | None = None,
) -> DataFrame:
    """Return one row per group and round through ``last_round``, filling gaps with nulls.

    The range starts at ``first_round``, which defaults to each group's earliest round.
    """
    value_columns = [name for name in df.columns if name not in (*keys, "round")]
    values_by_round = F.map_from_entries(
        F.collect_list(F.struct("round", F.struct(*value_columns)))
    )
    groups = df.groupBy(*keys).agg(
        F.min("round").alias("_first"), values_by_round.alias("_by_round")
    )
    rounds = F.sequence(
        F.col("_first") if first_round is None else first_round, last_round
    )
    return (
        groups.withColumn("_rounds", rounds)
        .withColumn("round", F.explode("_rounds"))
        .withColumn("_values", F.try_element_at("_by_round", "round"))
        .select(*keys, "round", "_values.*")
    )
