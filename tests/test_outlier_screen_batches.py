"""Tests that the outlier screen evaluates each batch once and writes both output tables correctly."""

import pytest

from quoteladder.pricing.calls import LEVELS_SCHEMA
from quoteladder.sources import folders
from quoteladder.streaming.quotes import OutlierScreenStream
from tests.building import create_df, make_quote, table
from tests.checking import assert_same_rows
from tests.scanning import RowCounter
from tests.stopping import stopped_after

FAIR = make_quote(1, 2.0)
ABSURD = make_quote(2, 99.0)


@pytest.fixture
def levels(spark):
    return create_df(
        spark, LEVELS_SCHEMA.toDDL(), [("Americas", 9, "AB-1", "Acme", 1.0, 1)]
    )


def process_quote_batch(spark, job, quotes, batch_id=0):
    job.process(job.prepare(table(spark, "raw_quotes", quotes)), batch_id)


def assert_stored(job, expected_passed, expected_quarantined):
    assert_same_rows(job.passed.read().select("quote_id", "verdict"), expected_passed)
    assert_same_rows(
        job.quarantine.read().select("quote_id", "verdict"), expected_quarantined
    )


def test_batch_reads_price_levels_once_for_both_tables(spark, tmp_path, levels):
    counter = RowCounter(spark)
    job = OutlierScreenStream(spark, str(tmp_path), counter.watch(levels))
    process_quote_batch(spark, job, [FAIR, ABSURD])
    assert_stored(job, [(1, "kept")], [(2, "rejected")])
    assert counter.rows == 1


def test_preserves_duplicates_and_quotes_with_nulls(spark, tmp_path, levels):
    job = OutlierScreenStream(spark, str(tmp_path), levels)
    quotes_with_nulls = [
        make_quote(3, part_no=None),
        make_quote(4, manufacturer=None),
        make_quote(5, None),
    ]
    process_quote_batch(spark, job, [FAIR, ABSURD, *quotes_with_nulls] * 2)
    expected_passed = [
        (1, "kept"),
        (3, "undecided"),
        (4, "undecided"),
        (5, "undecided"),
    ]
    assert_stored(job, expected_passed * 2, [(2, "rejected")] * 2)


def test_handles_batches_with_empty_outputs(spark, tmp_path, levels):
    job = OutlierScreenStream(spark, str(tmp_path), levels)
    for batch_id, quotes in enumerate([[], [FAIR], [ABSURD]]):
        process_quote_batch(spark, job, quotes, batch_id)
    assert_stored(job, [(1, "kept")], [(2, "rejected")])


def test_retry_is_idempotent_when_batch_is_interrupted_after_file_move(
    spark, tmp_path, levels
):
    job = OutlierScreenStream(spark, str(tmp_path), levels)
    with stopped_after(folders, "move"):
        process_quote_batch(spark, job, [FAIR, ABSURD])
    assert job.read().count() == 1
    for _ in range(2):
        process_quote_batch(spark, job, [FAIR, ABSURD])
        assert_stored(job, [(1, "kept")], [(2, "rejected")])
    assert {path.name for path in tmp_path.iterdir()} == {"passed", "quarantine"}
