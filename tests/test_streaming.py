"""Streaming jobs produce the expected output regardless of micro-batch boundaries and crashes."""

from random import Random

import pytest

from quoteladder.pricing.tables import PriceTables
from quoteladder.sources.stores import BatchLog
from quoteladder.streaming.alerts import PriceAlertStream
from quoteladder.streaming.health import FeedHealthStream
from quoteladder.streaming.jobs import read_file_stream
from quoteladder.streaming.matches import RequestMatchStream
from quoteladder.streaming.quotes import (
    CleanQuoteStream,
    CurrentPriceStream,
    OutlierScreenStream,
)
from quoteladder.streaming.trending import TrendingPartStream
from tests.awkward import generate_edge_case_tables
from tests.building import make_quote, table, write_parquet_file
from tests.checking import assert_matches_reference_sql, assert_same_rows
from tests.stopping import stopped_after

TABLES = generate_edge_case_tables()


def shuffled(rows):
    return Random(6).sample(rows, len(rows))


def as_loaded(rows):
    return sorted(rows, key=lambda row: (row["loaded_at"], row.get("quote_id", 0)))


def run_with_crashes(spark, job, input_dir, order_rows):
    """Run three batches, crashing the second after its first write and the third before commit."""

    def write_input_batch(batch_id):
        for name in job.inputs:
            rows = order_rows(TABLES[name])
            batch_rows = rows[
                batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3
            ]
            write_parquet_file(
                input_dir / name / f"{batch_id}.parquet", name, batch_rows
            )

    def process_available():
        streams = (
            read_file_stream(spark, str(input_dir / name), name) for name in job.inputs
        )
        job.start(*streams).awaitTermination()

    write_input_batch(0)
    process_available()
    for batch_id, crash_point in [
        (1, (BatchLog, "append")),
        (2, (type(job), "process")),
    ]:
        write_input_batch(batch_id)
        with stopped_after(*crash_point):
            process_available()
        process_available()
    return job.read()


@pytest.mark.parametrize(
    ("kind", "arrange", "statement"),
    [
        (CleanQuoteStream, shuffled, "distinct_clean_quotes"),
        (CurrentPriceStream, shuffled, "current_prices"),
        (FeedHealthStream, shuffled, "feed_health"),
        (RequestMatchStream, shuffled, "request_matches"),
        (PriceAlertStream, as_loaded, "price_alerts"),
    ],
)
def test_output_is_exactly_once_across_crashes(
    spark, tmp_path, awkward_dir, kind, arrange, statement
):
    result = run_with_crashes(
        spark, kind(spark, str(tmp_path / "job")), tmp_path, arrange
    )
    if "tiers" in result.columns:
        result = result.selectExpr(
            "* EXCEPT (quote_date, tiers)", "size(tiers) AS n_tiers"
        )
    assert_matches_reference_sql(result, statement, awkward_dir)


def test_outlier_screen_quarantines_exactly_the_rejected_quotes(
    spark, tmp_path, awkward_dir
):
    PriceTables.read(spark, awkward_dir).levels.write.parquet(str(tmp_path / "levels"))
    levels = spark.read.parquet(str(tmp_path / "levels"))
    job = OutlierScreenStream(spark, str(tmp_path / "job"), levels)
    result = run_with_crashes(spark, job, tmp_path, shuffled)
    verdict_columns = ("base_price", "ratio", "max_ratio", "verdict")
    verdicts = result.select(
        "quote_id", "round", "part_no", "distributor", *verdict_columns
    )
    assert_matches_reference_sql(verdicts, "arrival_verdicts", awkward_dir)
    assert {row.verdict for row in job.quarantine.read().collect()} == {"rejected"}
    assert {row.verdict for row in job.passed.read().collect()} == {"kept", "undecided"}


@pytest.mark.parametrize("arrange", [as_loaded, shuffled])
def test_only_clicks_beyond_allowed_lateness_go_to_late_output(
    spark, tmp_path, awkward_dir, arrange
):
    job = TrendingPartStream(spark, str(tmp_path / "job"))
    result = run_with_crashes(spark, job, tmp_path, arrange)
    assert_matches_reference_sql(result, "trending_parts", awkward_dir)
    late_log_ids = {
        row["log_id"]
        for row in TABLES["click_log"]
        if (row["loaded_at"] - row["clicked_at"]).total_seconds() > 72 * 3600
        and row["website"] == "site_a"
        and None not in (row["part_no"], row["manufacturer"])
        and (row["n_clicks"] or 0) > 0
    }
    assert sorted(row.log_id for row in job.too_late.read().collect()) == sorted(
        late_log_ids
    )


def test_batch_writes_only_affected_markets_until_compaction(spark, tmp_path):
    job = CurrentPriceStream(spark, str(tmp_path), most_pieces=3)

    def process_and_get_written_parts(batch_id, *quotes):
        job.process(job.prepare(table(spark, "raw_quotes", quotes)), batch_id)
        (marker,) = tmp_path.glob(f"prices_by_batch/*/_revision+*+{batch_id}+*")
        return {row.part_no for row in spark.read.parquet(str(marker.parent)).collect()}

    def make_part_quote(part_no, quote_id, price=1.0, **overrides):
        return make_quote(quote_id, price, part_no=part_no, stock=1, **overrides)

    assert process_and_get_written_parts(
        0, make_part_quote("A", 1), make_part_quote("B", 2), make_part_quote("C", 3)
    ) == {"A", "B", "C"}
    assert process_and_get_written_parts(1, make_part_quote("A", 4, 0.01)) == {"A"}
    # A price level of zero leaves the market with no current prices.
    assert process_and_get_written_parts(2, make_part_quote("B", 5, 0.0)) == {"B"}
    assert_same_rows(job.read().select("part_no", "price"), [("A", 0.01), ("C", 1.0)])
    assert process_and_get_written_parts(3, make_part_quote("D", 6)) == {
        "A",
        "B",
        "C",
        "D",
    }
    assert_same_rows(job.read().select("part_no"), "ACD")
    assert process_and_get_written_parts(
        4, make_part_quote("E", 7, quote_date="2024-06-01")
    ) == {"E"}
    assert_same_rows(job.read().select("part_no"), "E")
