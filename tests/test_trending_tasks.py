"""Sliding-window totals are aggregated in partitions of bounded size."""

from pyspark.sql import functions as F

from quoteladder.operators import grouping
from quoteladder.operators.ranking import top_per_group
from quoteladder.streaming import queries, trending
from tests.building import make_click


def test_partition_size_stays_bounded_with_many_parts(answer, monkeypatch):
    partition_sizes = []

    def top_per_group_spy(totals, *args):
        partition_sizes.extend(
            size for _, size in totals.groupBy(F.spark_partition_id()).count().collect()
        )
        return top_per_group(totals, *args)

    monkeypatch.setattr(trending, "top_per_group", top_per_group_spy)
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 250, raising=False)
    clicks = [make_click(n, part_no=f"P-{n}", n_clicks=n) for n in range(1, 1001)]
    rankings = answer(queries.stream_trending_parts, click_log=clicks).collect()
    assert sum(partition_sizes) == 7000 and max(partition_sizes) < 500
    assert len(rankings) == 140 and all(
        row.click_count == 1001 - row.place for row in rankings
    )
