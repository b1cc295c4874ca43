"""Tests that quotes are partitioned by month without a sort, which would spill on large tables."""

from quoteladder.plans.queries import price_refresh_job
from quoteladder.sources.queries import quote_archive_load
from tests import building
from tests.spilling import sorting_at_most

OUT_OF_STOCK_QUOTES = [
    building.make_quote(n, quote_date=f"2024-{n:02d}-05", stock=0) for n in range(1, 14)
] * 25


def test_archive_load_writes_monthly_partitions_and_quarantine_without_sorting(
    spark, answer
):
    with sorting_at_most(spark, 50):
        partitions = answer(quote_archive_load, OUT_OF_STOCK_QUOTES).collect()
    assert [partition.n_rows for partition in partitions] == [25] * 13


def test_price_refresh_sorts_only_eligible_quotes(spark, answer):
    quotes = [*OUT_OF_STOCK_QUOTES, building.make_quote(99, 2.0)]
    with sorting_at_most(spark, 50):
        sheet_rows = answer(
            price_refresh_job, quotes, click_log=[building.make_click(1)]
        ).collect()
    assert sorted((row.quantity, row.price) for row in sheet_rows) == [
        (1, 2.0),
        (500, 2.0),
    ]
