"""Point-in-interval range joins that avoid a Cartesian product on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.operators.crowding import SkewedGroups, WorkLimit
from quoteladder.operators.grouping import SORT_PREFIX, key_hash, estimate_partitions
from quoteladder.operators.joins import skew_join
from quoteladder.operators.staging import drop_staged, stage, stage_measured

# Keys with at most this many points are joined directly to their ranges.
MAX_DIRECT_JOIN_POINTS = 64

# Target number of ranges per salt bucket in the direct join.
RANGES_PER_BUCKET = 2_000

# Lower and upper bounds of a range, both inclusive.
ENDPOINT_COLUMNS = ("from_quantity", "to_quantity")

_BLOCK_KEYS = ("_level", "_index")

# A range spanning n quantities splits into about log2(n) blocks.
_TYPICAL_BLOCK_COUNT = 16


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    apart: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every covering range exactly once, individually or pre-aggregated.

    ``points`` contains the join keys and ``quantity``. ``ranges`` contains the join keys,
    ``ENDPOINT_COLUMNS``, the ``apart`` columns and one column named after each of the
    ``aggregates``. The join is null-safe. Ranges are aggregated together only if their ``apart``
    columns match. Both inputs are scanned more than once, so they should be cheap to read.

    Keys with few points compare every point with every range. That would be quadratic for skewed
    keys, so their ranges are split into aligned power-of-two blocks (dyadic intervals) and
    aggregated per block. Each point then looks up its one enclosing block of each length.
    """
    skewed_groups = SkewedGroups(points, keys, WorkLimit(MAX_DIRECT_JOIN_POINTS))
    point_split = skewed_groups.split(points)
    range_split = skewed_groups.split(ranges)
    direct_matches = _salted_range_join(
        point_split.ordinary, range_split.ordinary, keys
    )
    if point_split.crowded is None:
        return direct_matches
    skewed_ranges = range_split.crowded.repartition(
        estimate_partitions(ranges, range_split.crowded.count() * _TYPICAL_BLOCK_COUNT)
    )
    blocks = (
        _split_into_blocks(skewed_ranges)
        .groupBy(*keys, *_BLOCK_KEYS, *apart)
        .agg(*aggregates)
    )
    lookups = _enclosing_blocks(point_split.crowded)
    # Force a sort-merge join: Spark ignores the row expansion on both sides and might broadcast.
    block_matches = skew_join(
        lookups, blocks.hint("merge"), [*keys, *_BLOCK_KEYS], nulls_match=True
    )
    return direct_matches.unionByName(block_matches.drop(*_BLOCK_KEYS))


def _salted_range_join(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join with bounded task sizes by salting the ranges and replicating points to each bucket."""
    tagged_keys = points.selectExpr(*keys, "true AS _point").union(
        ranges.selectExpr(*keys, "false")
    )
    counts = tagged_keys.groupBy(*keys).agg(
        F.expr("count_if(_point) AS _points"), F.expr("count_if(NOT _point) AS _ranges")
    )
    staged_counts, metrics = stage_measured(
        counts, work=F.expr("sum(_points * _ranges + _points + _ranges)")
    )
    num_buckets = F.ceil(F.col("_ranges") / RANGES_PER_BUCKET).alias("_shares")
    bucket_counts = stage(
        staged_counts.select(*keys, num_buckets).filter("_shares > 1")
    )
    drop_staged(staged_counts)
    join_keys = [SORT_PREFIX, "_cell"]
    num_partitions = estimate_partitions(ranges, metrics["work"] or 0)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            skew_join(df, bucket_counts, keys, "left", nulls_match=True)
            .fillna(1, ["_shares"])
            .withColumn("_share", salt)
            .withColumn(SORT_PREFIX, key_hash([*keys, "_share"]))
            .withColumn("_cell", F.struct(*keys, "_share"))
            .drop("_shares", "_share")
            .repartition(num_partitions, *join_keys)
        )

    salted_points = salt_and_repartition(
        points, F.expr("explode(sequence(0, _shares - 1))")
    )
    salted_ranges = salt_and_repartition(
        ranges, F.pmod(key_hash(ranges.columns), F.col("_shares"))
    ).drop(*keys)
    pairs = salted_points.join(salted_ranges.hint("merge"), join_keys)
    return pairs.filter("quantity BETWEEN from_quantity AND to_quantity").drop(
        *join_keys, *ENDPOINT_COLUMNS
    )


def _split_into_blocks(ranges: DataFrame) -> DataFrame:
    """Split each range into dyadic blocks; block (level, index) starts at index * 2 ** level.

    At each level, only the first and last blocks within a range can lack the sibling needed to
    form a parent block. No block spans both 0 and 1, so the length of a block containing a
    positive quantity never exceeds that quantity.
    """
    other_cols = [name for name in ranges.columns if name not in ENDPOINT_COLUMNS]
    offset_mask = "~shiftleft(-1L, _level)"
    return (
        ranges.selectExpr(
            *other_cols,
            """stack(2, from_quantity, least(to_quantity, 0),
                        greatest(from_quantity, 1), to_quantity) AS (_from, _to)""",
        )
        .filter("_from <= _to")
        .selectExpr("*", _explode_levels_sql("try_add(try_subtract(_to, _from), 1)"))
        .selectExpr(
            *(*other_cols, "_level"),
            f"shiftright(_from, _level) + int(_from & {offset_mask} <> 0) AS _first",
            f"shiftright(_to, _level) - int(_to & {offset_mask} <> {offset_mask}) AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            *other_cols,
            "_level",
            "stack(2, _first, 1, _last, 0) AS (_index, _unpaired)",
        )
        .filter("_index & 1 = _unpaired")
    )


def _enclosing_blocks(points: DataFrame) -> DataFrame:
    levels = points.selectExpr("*", _explode_levels_sql("quantity"))
    return levels.selectExpr("*", "shiftright(quantity, _level) AS _index")


def _explode_levels_sql(length_sql: str) -> str:
    """Build SQL emitting a row per level whose block length is at most ``length_sql``.

    A null or negative length produces all 64 levels.
    """
    return (
        f"explode(sequence(0, length(bin(coalesce({length_sql}, -1))) - 1)) AS _level"
    )
