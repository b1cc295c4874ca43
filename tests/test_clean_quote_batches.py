"""Tests that the clean quote stream deduplicates by quote ID and sorts only the duplicates."""

import pytest

from quoteladder.streaming import queries, quotes
from tests.building import make_quote, table
from tests.checking import assert_same_rows
from tests.spilling import sorting_at_most


def test_unique_quotes_are_written_without_sorting(spark, answer):
    rows = [make_quote(quote_id) for quote_id in [*range(300), 7, 7, 8]]
    with sorting_at_most(spark, 50):
        stored_rows = answer(queries.stream_clean_quotes, rows).collect()
    assert sorted(row.quote_id for row in stored_rows) == list(range(300))


@pytest.mark.parametrize("most_ids", [0, 100])
def test_deduplicates_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, most_ids
):
    monkeypatch.setattr(quotes, "BROADCAST_GROUPS", most_ids)
    job = quotes.CleanQuoteStream(spark, str(tmp_path))
    for batch_id, quote_ids in enumerate([(1, 2, 2, 3), (1, 2, 2, 4, 4, 4, 5), (3,)]):
        rows = [make_quote(n, float(n), quote_date=f"2024-0{n}-05") for n in quote_ids]
        job.process(job.prepare(table(spark, "raw_quotes", rows)), batch_id)
    stored_df = job.read().selectExpr("quote_id", "tiers[0].price")
    assert_same_rows(stored_df, [(n, float(n)) for n in range(1, 6)])
