"""A range join spreads a skewed key with few points and many ranges across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteladder.operators.ranges import range_join


@pytest.mark.parametrize("key", ["'AB-1'", "string(NULL)"])
def test_range_join_spreads_skewed_key_across_partitions(spark, key):
    points = spark.range(1, 4).selectExpr(f"{key} AS part_no", "id AS quantity")
    ranges = spark.range(0, 40_000, 1, 1).selectExpr(
        f"{key} AS part_no",
        "1L AS from_quantity",
        "1 + id % 2 AS to_quantity",
        "id AS offer",
    )
    joined_df = range_join(points, ranges, ["part_no"], [F.min("offer").alias("offer")])
    actual = joined_df.select(
        "offer", "quantity", F.spark_partition_id().alias("task")
    ).collect()
    expected = [
        (offer, quantity)
        for offer in range(40_000)
        for quantity in range(1, 2 + offer % 2)
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 0.75 * len(actual)
