"""End-to-end CLI tests, from raw tables to a part's price curve."""

from pathlib import Path

import pytest

from quoteladder.cli import main
from quoteladder.reports import all_queries
from tests.building import (
    make_click,
    make_price_tiers,
    make_quote,
    write_parquet_file,
    write_tables,
)
from tests.checking import assert_same_rows

QUOTES = [
    make_quote(1, tiers=make_price_tiers((1, 4.25), (10, 3.5))),
    make_quote(2, stock_indicator="Asia"),
]
CLICKS = [make_click(1, part_no=" ab-1", website=None)]


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def data(spark, tmp_path):
    return Path(write_tables(tmp_path / "data", raw_quotes=QUOTES, click_log=CLICKS))


def test_daily_pipeline_commands_produce_price_curve(data, tmp_path, capsys):
    run("archive", "quotes", data / "raw_quotes.parquet", tmp_path / "quotes")
    website_args = ("--column", "website", "'site_a'")
    run(
        "archive",
        "clicks",
        data / "click_log.parquet",
        tmp_path / "clicks",
        *website_args,
    )
    run(
        "sample",
        tmp_path / "clicks",
        tmp_path / "out",
        "--month=2024/05",
        "--tidy-part-numbers",
    )
    sample_path = capsys.readouterr().out.splitlines()[-2]
    run("refresh", tmp_path / "quotes", sample_path, tmp_path / "out", "--year", 2024)
    run("sheet", sample_path, tmp_path / "out")
    run(
        "export",
        tmp_path / "out/current_prices",
        tmp_path / "shared",
        "--formats",
        "avro",
        "csv",
    )
    run("curves", tmp_path / "out", "ab-1")

    lines = [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]
    assert "|AB-1|Acme|Alpha|10|2|3.5|3.5|3.5|1|" in lines
    assert len(list((tmp_path / "shared_csv").glob("*.csv"))) == 1


def test_query_applies_options_and_writes_result(spark, data, tmp_path):
    run(
        "query",
        "clean_quotes",
        data,
        "--output",
        tmp_path / "out",
        "--excluded-regions=Americas",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("quote_id"), [(2,)]
    )


def test_query_writes_auxiliary_tables_next_to_result(spark, data, tmp_path):
    run("query", "screening_funnel", data, "--output", tmp_path / "funnel")
    (quarantine_path,) = (tmp_path / "funnel_tables").iterdir()
    assert_same_rows(
        spark.read.parquet(str(quarantine_path)).select("quote_id"), [(2,)]
    )


def test_run_date_is_passed_only_to_queries_that_accept_it(spark, data, tmp_path):
    for name in ("price_range_as_of", "price_release_job"):
        run("query", name, data, "--run-date=2024-05-21", "--output", tmp_path / name)
    assert spark.read.parquet(str(tmp_path / "price_range_as_of")).count() == 3
    reports_df = spark.read.parquet(str(tmp_path / "price_release_job"))
    assert_same_rows(
        reports_df.selectExpr("day(run_date)", "published_rows"), [(21, 3)]
    )
    with pytest.raises(SystemExit, match="takes no run date"):
        run("query", "clean_quotes", data, "--run-date=2024-05-21")


def test_load_and_stream_commands_write_output_tables(spark, data, tmp_path):
    run("load", "prices", "monday", data / "raw_quotes.parquet", tmp_path / "prices")
    assert spark.read.parquet(str(tmp_path / "prices/current_prices")).count() == 3

    write_parquet_file(
        tmp_path / "inbox/raw_quotes/1.parquet", "raw_quotes", QUOTES * 2
    )
    run("stream", "clean-quotes", tmp_path / "inbox", tmp_path / "stream")
    assert spark.read.parquet(str(tmp_path / "stream/clean_quotes")).count() == 1


def test_every_query_is_listed_and_documented(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_queries() if f"`{name}`" not in readme] == []
