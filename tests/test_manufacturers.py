"""Tests for manufacturer name resolution. All company names are fictional."""

from quoteladder.catalog.manufacturers import resolve_names, with_canonical_names
from quoteladder.catalog.queries import unified_price_sheet
from tests.building import make_click, create_df, make_quote, write_tables
from tests.checking import assert_same_rows

MENTIONS_SCHEMA = "part_no string, manufacturer string"


def test_merges_name_variants_but_not_similarly_named_manufacturers(spark):
    def make_mentions(name, *parts):
        return [(part, name) for part in parts]

    rows = [
        *make_mentions("Norvex Devices", "A1", "A2", "A3", "A3"),
        *make_mentions("NORVEX DEVICES, Inc.", "A9"),
        *make_mentions("Norvx Devices", " a1"),
        *make_mentions("Norvex Deivces", "A2"),
        *make_mentions("Norvex", "A3", None),
        *make_mentions("Norvax Devices", "B1", "B2"),
        *make_mentions("Quill Micro", "A1", "A2", "A3"),
        *make_mentions("", "A1"),
        *make_mentions(None, "A1"),
    ]
    resolved_df = resolve_names(create_df(spark, MENTIONS_SCHEMA, rows))
    variants = [
        "NORVEX DEVICES, Inc.",
        "Norvx Devices",
        "Norvex Deivces",
        "Norvex",
        "Norvex Devices",
    ]
    assert_same_rows(
        resolved_df.select("manufacturer", "canonical_manufacturer", "n_spellings"),
        [(name, "Norvex Devices", 5) for name in variants]
        + [(name, name, 1) for name in ("Norvax Devices", "Quill Micro")],
    )

    raw_df = create_df(
        spark, MENTIONS_SCHEMA, [("1", "Norvex"), ("2", "Unheard"), ("3", None)]
    )
    expected = [("1", "Norvex Devices"), ("2", "Unheard"), ("3", None)]
    assert_same_rows(with_canonical_names(raw_df, resolved_df), expected)


def test_merges_names_despite_more_frequent_manufacturer_with_same_first_word(spark):
    parts_by_name = {
        "Acme Power": "P1 P2 P3 P4 P5",
        "Acme Optics": "O1 O2 O3 O4",
        "Acme Micro": "M1 M2 M3",
        "Acme": "M1 M2",
        # Transitive match: "Bolt" matches only the rarer "Bolt Dev", which already matches "Bolt Devices".
        "Bolt Devices": "B1 B2 B3 B4",
        "Bolt": "B5 B6 B7",
        "Bolt Dev": "B1 B5",
        # Sharing 1 of the rarer name's 11 parts is too little overlap, even though it covers all of "Cole Micro".
        "Cole Power": "C1 " * 20,
        "Cole Micro": "D0 " * 15,
        "Cole": " ".join(f"D{n}" for n in range(11)),
    }
    rows = [
        (part, name)
        for name, part_numbers in parts_by_name.items()
        for part in part_numbers.split()
    ]
    canonical_names = {
        "Acme": "Acme Micro",
        "Bolt": "Bolt Devices",
        "Bolt Dev": "Bolt Devices",
    }
    resolved_df = resolve_names(create_df(spark, MENTIONS_SCHEMA, rows))
    assert_same_rows(
        resolved_df.select("manufacturer", "canonical_manufacturer"),
        [(name, canonical_names.get(name, name)) for name in parts_by_name],
    )


def test_unified_price_sheet_aggregates_clicks_and_markets_across_name_variants(
    spark, tmp_path
):
    quotes = [
        make_quote(1, 2.0, stock=1),
        make_quote(
            2,
            3.0,
            stock=1,
            part_no=" ab-1",
            manufacturer="ACME Ltd",
            distributor="Beta",
        ),
        make_quote(3, 900.0, stock=1, manufacturer="acme", distributor="Gamma"),
        make_quote(4, manufacturer=None),
    ]
    clicks = [
        make_click(1),
        make_click(2, part_no="ab-1 ", manufacturer="Acme, Inc."),
        make_click(3, part_no=""),
    ]
    data_dir = write_tables(tmp_path, raw_quotes=quotes, click_log=clicks)
    columns = (
        "manufacturer",
        "distributor",
        "median_price",
        "click_count",
        "number_of_mfr",
    )
    assert_same_rows(
        unified_price_sheet(spark, data_dir).select(*columns),
        [("Acme", "Alpha", 2.0, 2, 1), ("Acme", "Beta", 3.0, 2, 1)],
    )
