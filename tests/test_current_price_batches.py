"""Tests that the current price stream joins and stages only state from previous batches."""

from quoteladder.operators.staging import stage
from quoteladder.streaming import quotes
from tests.building import make_quote, table
from tests.checking import assert_same_rows


def feed(spark, job, batch_id, *offers):
    rows = [
        make_quote(quote_id, price, part_no=part_no, stock=1)
        for quote_id, part_no, price in offers
    ]
    job.process(job.prepare(table(spark, "raw_quotes", rows)), batch_id)


def test_stages_only_existing_quotes_for_affected_markets(spark, tmp_path, monkeypatch):
    staged_ids = []

    def stage_spy(df):
        staged_ids.extend(row.quote_id for row in df.collect())
        return stage(df)

    monkeypatch.setattr(quotes, "stage", stage_spy)
    job = quotes.CurrentPriceStream(spark, str(tmp_path))
    feed(spark, job, 0, (1, "A", 1.0), (2, "B", 2.0), (3, None, 3.0))
    feed(spark, job, 1, (4, "A", 0.01), (5, "C", 5.0), (6, None, 6.0))
    assert_same_rows(
        job.read().select("part_no", "price"), [("A", 0.01), ("B", 2.0), ("C", 5.0)]
    )
    assert staged_ids == [1]


def test_compacted_table_is_read_without_shuffle(spark, tmp_path, capsys):
    job = quotes.CurrentPriceStream(spark, str(tmp_path), most_pieces=1)
    feed(spark, job, 0, (1, "A", 1.0), (2, "B", 2.0))
    feed(spark, job, 1, (3, "A", 0.01))
    assert_same_rows(job.read().select("part_no", "price"), [("A", 0.01), ("B", 2.0)])
    job.read().explain()
    assert "Exchange" not in capsys.readouterr().out
