"""The version history scans each load once, regardless of its contents."""

from datetime import date

from quoteladder.plans.versions import LadderVersions
from tests.building import make_quote, table
from tests.checking import assert_same_rows
from tests.scanning import RowCounter


def make_dated_quote(day, quote_id, price, **overrides):
    return make_quote(quote_id, price, quote_date=f"{date(2024, 5, day)}", **overrides)


def read_stored_versions(versions):
    columns = (
        "version_no",
        "day(valid_from)",
        "day(valid_to)",
        "tiers[0].price",
        "size(readings)",
    )
    return versions.read().selectExpr(*columns)


def test_load_is_scanned_once(spark, tmp_path):
    versions = LadderVersions(spark, str(tmp_path))
    counter = RowCounter(spark)
    versions.apply(
        {
            "a": counter.watch(
                table(
                    spark,
                    "raw_quotes",
                    [make_dated_quote(1, 1, 1.0), make_dated_quote(2, 2, 2.0)],
                )
            )
        }
    )
    assert_same_rows(
        read_stored_versions(versions), [(1, 1, 2, 1.0, 1), (2, 2, None, 2.0, 1)]
    )
    assert counter.rows == 2


def test_duplicate_and_invalid_quotes_do_not_change_versions(spark, tmp_path):
    invalid_quotes = [
        make_dated_quote(1, 6, 9.0, part_no=None),
        make_dated_quote(2, 7, 9.0, stock=0),
        make_quote(8, quote_date=None),
    ]
    loads = {
        "empty": [],
        "first": [
            make_dated_quote(1, 1, 5.0),
            make_dated_quote(3, 2, None),
            make_dated_quote(5, 3, None),
            make_dated_quote(9, 4, None),
        ]
        * 2,
        "ignored": invalid_quotes,
        "late": [*invalid_quotes, make_dated_quote(7, 5, 2.0)] * 2,
    }
    versions = LadderVersions(spark, str(tmp_path))
    versions.apply(
        {name: table(spark, "raw_quotes", rows) for name, rows in loads.items()}
    )
    assert_same_rows(
        read_stored_versions(versions),
        [
            (1, 1, 3, 5.0, 1),
            (2, 3, 7, None, 2),
            (3, 7, 9, 2.0, 1),
            (4, 9, None, None, 1),
        ],
    )
