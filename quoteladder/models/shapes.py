"""K-means clustering of volume discount shapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteladder.functions.ladders import price_at
from quoteladder.operators.columns import with_columns_evaluated_once
from quoteladder.operators.running import with_row_number
from quoteladder.operators.staging import stage_and_count

_QUANTITIES = (1, 10, 100, 1000)
RATIO_COLUMNS = tuple(f"ratio_{quantity}" for quantity in _QUANTITIES[1:])


def ladder_shapes(offers: DataFrame) -> DataFrame:
    """Compute prices at quantities 10, 100 and 1000 relative to 1, for offers with all four."""
    prices = F.transform(
        F.lit(list(_QUANTITIES)), lambda size: price_at(F.col("tiers"), size)
    )
    ratios = (
        f"prices[{index}] / prices[0] AS {name}"
        for index, name in enumerate(RATIO_COLUMNS, 1)
    )
    priced = with_columns_evaluated_once(offers, prices=prices).filter(
        "array_min(prices) > 0"
    )
    return priced.selectExpr("quote_id", "distributor", *ratios)


def cluster_shapes(
    shapes: DataFrame,
    n_clusters: int = 4,
    tolerance: float = 0.001,
    max_steps: int = 1_000,
) -> DataFrame:
    """Assign each shape a ``cluster`` using Lloyd's algorithm.

    Centroids are initialized from equal-sized buckets by discount depth rather than at random. No
    iteration increases the cost (the sum of squared distances), so the result is deterministic and
    never worse than the initial split. Stops once the relative cost improvement falls below
    ``tolerance``, and raises an error if that takes more than ``max_steps`` iterations.
    """
    points, n_points = stage_and_count(shapes)
    if not n_points:
        return points.withColumn("cluster", F.lit(0))
    ranked = with_row_number(points, [], [RATIO_COLUMNS[-1], "quote_id"], "rank")
    centroids, cost = _compute_centroids(
        ranked, _ntile_bucket(F.col("rank") - 1, n_points, n_clusters)
    )
    for _ in range(max_steps):
        previous_cost = cost
        centroids, cost = _compute_centroids(points, _nearest_centroid(centroids))
        if not cost < previous_cost * (1 - tolerance):
            return points.withColumn("cluster", _nearest_centroid(centroids))
    raise RuntimeError(f"the clusters did not converge in {max_steps} steps")


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the mean price ratios and offer count of each cluster."""
    means = (F.avg(name).alias(name) for name in RATIO_COLUMNS)
    return clustered.groupBy("cluster").agg(*means, F.count("*").alias("n_offers"))


def _ntile_bucket(position: Column, size: int, n_buckets: int) -> Column:
    """Map a zero-based position to a bucket. Bucket sizes differ by at most one, largest first."""
    base_size, remainder = divmod(size, n_buckets)
    return F.greatest(
        F.floor(position / (base_size + 1)),
        F.floor((position - remainder) / (base_size or 1)),
    )


def _compute_centroids(
    points: DataFrame, cluster: Column
) -> tuple[list[list[float]], float]:
    """Return the centroids, deepest discount first, and the within-cluster sum of squares."""
    cost = sum(F.var_pop(name) for name in RATIO_COLUMNS) * F.count("*")
    centroid = F.array(*(F.avg(name) for name in RATIO_COLUMNS))
    rows = (
        points.groupBy(cluster)
        .agg(centroid.alias("centre"), cost.alias("cost"))
        .collect()
    )
    centroids = sorted((row.centre for row in rows), key=lambda mean: mean[::-1])
    return centroids, sum(row.cost for row in rows)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - double('{x}'), 2)"
            for name, x in zip(RATIO_COLUMNS, centroid)
        )

    candidates = (
        F.expr(
            f"struct({squared_distance_sql(centroid)} AS distance, {index} AS number)"
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates)).number
