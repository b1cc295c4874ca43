"""Streaming jobs process their input without sorting it, as large sorts would spill to disk."""

from datetime import datetime

import pytest

from quoteladder.sources.partitioned import MAX_OPEN_FILES, write_partitioned
from quoteladder.streaming import queries
from tests import building
from tests.spilling import sorting_at_most


def make_mostly_out_of_stock_quotes():
    """Build 300 out-of-stock and two valid quotes for one offer, the later at twice the price."""
    quote_specs = [
        (1, 1.0, 500),
        (30, 2.0, 500),
        *[(1 + n % 30, 1.0, 0) for n in range(300)],
    ]
    return [
        building.make_quote(
            quote_id, price, loaded_at=datetime(2024, 6, day), stock=stock
        )
        for quote_id, (day, price, stock) in enumerate(quote_specs)
    ]


@pytest.mark.parametrize("own", [None, "3"])
def test_write_handles_more_partitions_than_max_open_files_and_restores_conf(
    spark, tmp_path, own
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        session.conf.set(conf_key, own)
    df = session.range(0, 200, 1, 1).selectExpr(
        "id", f"int(id % {MAX_OPEN_FILES + 3}) AS part"
    )
    write_partitioned(df, path := str(tmp_path / "table"), "part")
    assert sorted(session.read.parquet(path).collect()) == df.collect()
    assert session.conf.get(conf_key, None) == own


def test_outlier_screen_stream_does_not_sort_input(spark, answer):
    with sorting_at_most(spark, 50):
        assert (
            answer(
                queries.stream_outlier_screen, make_mostly_out_of_stock_quotes()
            ).count()
            == 2
        )


def test_request_match_stream_does_not_sort_either_input(spark, answer):
    requests = [building.make_price_request(n, int(n == 0)) for n in range(300)]
    with sorting_at_most(spark, 50):
        matches = answer(
            queries.stream_request_matches,
            make_mostly_out_of_stock_quotes(),
            price_requests=requests,
        )
        assert [(row.request_id, row.quote_id) for row in matches.collect()] == [(0, 0)]


def test_current_price_stream_does_not_sort_input(spark, answer):
    with sorting_at_most(spark, 50):
        assert (
            answer(
                queries.stream_current_prices, make_mostly_out_of_stock_quotes()
            ).count()
            == 4
        )


def test_clean_quote_stream_does_not_sort_input(spark, answer):
    with sorting_at_most(spark, 50):
        assert (
            answer(
                queries.stream_clean_quotes, make_mostly_out_of_stock_quotes()
            ).count()
            == 2
        )


def test_feed_health_stream_does_not_sort_input(spark, answer):
    with sorting_at_most(spark, 50):
        daily_metrics = answer(
            queries.stream_feed_health, make_mostly_out_of_stock_quotes()
        ).collect()
    assert sum(row.n_rows for row in daily_metrics) == 302


def test_price_alert_stream_does_not_sort_input(spark, answer):
    with sorting_at_most(spark, 50):
        alerts = answer(
            queries.stream_price_alerts, make_mostly_out_of_stock_quotes()
        ).collect()
    assert [(alert.quote_id, alert.direction) for alert in alerts] == [(1, "up")]
