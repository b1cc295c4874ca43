"""Detect skewed groups and split them from regular ones, so each gets a suitable plan.

A group known to be small can be sorted, windowed or collected in one task with a single shuffle.
A skewed group, such as one holding a third of all rows, must be distributed across tasks.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.operators.grouping import key_hash
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import stage_and_count

_log = logging.getLogger(__name__)

# Session config for the maximum row count of a group processed in a single task.
MAX_GROUP_ROWS_CONF = "spark.quoteladder.rowsPerGroup"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Groups up to this size are faster to process in one task than to distribute.
SMALL_ROW_COUNT = 20_000

# Maximum number of skewed groups to match with an IN filter, and to broadcast as 8-byte hashes.
# Larger sets fall back to a shuffle join.
LISTED_GROUPS = 1_000
BROADCAST_GROUPS = 4_000_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lanes:
    """A DataFrame split into rows from regular groups and rows from skewed groups, if any."""

    ordinary: DataFrame
    crowded: DataFrame | None = None

    def map(self, plan: Transform, skewed_plan: Transform | None = None) -> "Lanes":
        """Apply a per-group transform, using ``skewed_plan`` for skewed groups if provided."""
        skewed_df = (
            None if self.crowded is None else (skewed_plan or plan)(self.crowded)
        )
        return Lanes(plan(self.ordinary), skewed_df)

    def union(self) -> DataFrame:
        """Union the regular and skewed rows into one DataFrame."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )


@dataclass(frozen=True)
class WorkLimit:
    """The maximum total row ``weight`` in a group, or in each subgroup defined by ``per``."""

    most: int
    weight: str = "1"
    per: Sequence[str] = ()


class SkewedGroups:
    """Groups of ``rows`` that are too large for one task, detected by an exact single-pass count.

    A group is skewed if it exceeds the configured row limit, one core's share of all rows, or
    ``limit``. Without keys, all rows form one group.

    Groups are counted by key hash, so the count shuffles only numbers. A hash collision may
    classify a small group as skewed, which affects performance but not correctness.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], limit: WorkLimit | None = None
    ):
        self._group = key_hash(keys)
        self._listed: list[int] = []
        self._table: DataFrame | None = None

        large_groups = _find_large_groups(rows, self._group, limit).persist()
        try:
            self.count = self._remember(large_groups)
        finally:
            large_groups.unpersist()
        if self.count:
            _log.info(
                "spreading %d crowded groups of (%s)", self.count, ", ".join(keys)
            )

    def split(self, rows: DataFrame) -> Lanes:
        """Split any DataFrame with the same keys into regular and skewed groups."""
        if self._listed:
            is_skewed = self._group.isin(self._listed)
            return Lanes(rows.filter(~is_skewed), rows.filter(is_skewed))
        if self._table is None:
            return Lanes(rows)
        hashed = rows.withColumn("_group", self._group)
        splits = (
            skew_join(hashed, self._table, ["_group"], how) for how in ("anti", "semi")
        )
        return Lanes(*(df.drop("_group") for df in splits))

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Flag rows that belong to skewed groups. Unlike ``split``, this scans the input once."""
        if self._table is None:
            return rows.withColumn(flag_col, self._group.isin(self._listed))
        flags = self._table.withColumn(flag_col, F.lit(True))
        flagged = skew_join(
            rows.withColumn("_group", self._group), flags, ["_group"], "left"
        )
        return flagged.drop("_group").fillna(False, [flag_col])

    def _remember(self, large_groups: DataFrame) -> int:
        top_groups = large_groups.orderBy(F.desc("size")).take(LISTED_GROUPS + 2)
        total_rows = top_groups[0].size if top_groups else 0
        rows_per_core = (
            total_rows / large_groups.sparkSession.sparkContext.defaultParallelism
        )
        if len(top_groups) <= LISTED_GROUPS + 1:
            self._listed = [
                *{row.id for row in top_groups if row.over or row.size > rows_per_core}
                - {None}
            ]
            return len(self._listed)
        ids = large_groups.filter(
            F.col("over") | (F.col("size") > rows_per_core)
        ).selectExpr("id AS _group")
        table, n_skewed = stage_and_count(ids.dropna().distinct())
        if n_skewed:
            self._table = F.broadcast(table) if n_skewed <= BROADCAST_GROUPS else table
        return n_skewed


def _find_large_groups(
    rows: DataFrame, group_hash: Column, limit: WorkLimit | None
) -> DataFrame:
    """Return the ``size`` of groups that are large or ``over`` a limit; null ``id`` is the total."""
    max_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )
    limit = limit or WorkLimit(max_rows)
    levels = ["id", "subgroup"] if limit.per else ["id"]
    exceeds_limit = f"size > {max_rows} OR {levels[-1]} IS NOT NULL AND zeroifnull(work) > {limit.most}"
    return (
        rows.select(group_hash, key_hash(limit.per), F.expr(limit.weight))
        .toDF("id", "subgroup", "weight")
        .rollup(*levels)
        .agg(F.count("*").alias("size"), F.sum("weight").alias("work"))
        .selectExpr("id", "size", f"{exceeds_limit} AS over")
        .filter(f"over OR size > {SMALL_ROW_COUNT}")
    )
