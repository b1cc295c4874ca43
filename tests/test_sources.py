"""Tests for archives, exports, crash-safe tables and ingestion of the scraper's JSON responses."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quoteladder.sources import folders, sinks
from quoteladder.sources.archive import Archive
from quoteladder.sources.responses import ingest_responses
from quoteladder.sources.schemas import schema_of
from quoteladder.sources.stores import BatchLog, LatestRows, Snapshot
from tests.building import create_df, make_price_tiers, make_quote, table
from tests.checking import assert_same_rows
from tests.stopping import stopped_after

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a, "b"',
    '""',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
]
TEXTS += ["#comment", "null", "\\N", "Émile 在庫 𝒵", "\ufeffmark", "\ttab", "nul\x00"]
NUMBERS = [
    None,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
    math.inf,
    -math.inf,
    math.nan,
]


def with_injected_failure(df):
    """Return a DataFrame whose evaluation fails at the first non-negative quote_id."""
    return df.filter(F.assert_true(F.col("quote_id") < 0).isNull())


def test_archive_preserves_rows_and_overwrites_only_loaded_months(spark, tmp_path):
    may_quotes = [
        make_quote(1, tiers=make_price_tiers((10, 1.0), None, (1, None))),
        make_quote(2, tiers=[]),
    ] * 2
    other_quotes = [
        make_quote(3, quote_date="2023-12-31"),
        make_quote(4, quote_date="05/06/2024", tiers=None),
    ]
    archive = Archive.of_quotes(spark, str(tmp_path))
    partitions = archive.load(
        table(spark, "raw_quotes", [make_quote(9), *other_quotes])
    )
    assert partitions == ["2023/12", "2024/05", "quarantine"]
    assert archive.load(
        table(spark, "raw_quotes", may_quotes), replace_months=True
    ) == ["2024/05"]

    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "2023",
        "2024",
        "quarantine",
    ]
    assert_same_rows(
        archive.read_year(2024), table(spark, "raw_quotes", may_quotes).collect()
    )
    assert_same_rows(archive.read_month(date(2023, 12, 9)).select("quote_id"), [(3,)])
    assert archive.read_year(2020).isEmpty()


def test_incremental_load_preserves_existing_months_and_quarantine(spark, tmp_path):
    january = [make_quote(n, quote_date="2024-01-05") for n in (1, 2, 2)] + [
        make_quote(3, quote_date="")
    ]
    february = [make_quote(4, quote_date="2024-02-05"), make_quote(5, quote_date=None)]
    late_quotes = [make_quote(6, quote_date="2024-01-31")]
    archive = Archive.of_quotes(spark, str(tmp_path))

    def load_and_read_ids(rows, **load_options):
        archive.load(table(spark, "raw_quotes", rows), **load_options)
        return sorted(row.quote_id for row in archive.read_all().collect())

    assert load_and_read_ids(january) == [1, 2, 2, 3]
    assert load_and_read_ids(february + late_quotes) == [1, 2, 2, 3, 4, 5, 6]
    assert load_and_read_ids(january + february + january[:1]) == [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
    ]
    assert load_and_read_ids(february + late_quotes, replace_months=True) == [
        3,
        4,
        5,
        6,
    ]


def test_archive_add_is_idempotent_after_crash(spark, tmp_path):
    archive = Archive.of_quotes(spark, str(tmp_path))
    archive.load(table(spark, "raw_quotes", [make_quote(1)]))
    batch_df = table(
        spark, "raw_quotes", [make_quote(2), make_quote(3, quote_date="2024-06-01")]
    )
    with stopped_after(folders, "move"):
        archive.add("monday", batch_df)
    for _ in range(2):
        assert archive.add("monday", batch_df) == ["2024/05", "2024/06"]
    assert_same_rows(archive.read_year(2024).select("quote_id"), [(1,), (2,), (3,)])


def test_archive_rejects_schema_mismatch(spark, tmp_path):
    df = table(spark, "raw_quotes", [make_quote(1)]).drop("stock")
    df = df.withColumn(
        "tiers", F.col("tiers").cast("array<struct<quantity:int,price:double>>")
    )
    with pytest.raises(
        ValueError, match="stock should be bigint but is missing; tiers should be"
    ):
        Archive.of_quotes(spark, str(tmp_path)).load(df)


def test_read_year_raises_for_missing_archive_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive.of_quotes(spark, str(tmp_path / "missing")).read_year(2024)


@pytest.mark.parametrize("formats", [["parquet"], ["csv"], ["avro"], ["avro", "csv"]])
def test_export_overwrites_output_and_round_trips_values(spark, tmp_path, formats):
    rows = [(text, number, text, 2**63 - 1) for text in TEXTS for number in NUMBERS]
    rows += [(None, None, text, None) for text in TEXTS]
    source_df = create_df(
        spark, "first string, number double, last string, big bigint", rows
    )
    source_df = source_df.select("first", "number", "big", "last")
    for df in (source_df, source_df.limit(0)):
        paths_by_format = sinks.export(df, str(tmp_path / "prices"), formats)
        assert list(paths_by_format) == formats
        for fmt, path in paths_by_format.items():
            assert_same_rows(
                sinks.read_export(spark, path, fmt, source_df.schema), df.collect()
            )


def test_csv_export_writes_single_file_with_header(spark, tmp_path):
    sinks.export(spark.range(0, 50, 1, 5), str(tmp_path / "sheet"), ["csv"])
    (file,) = (tmp_path / "sheet_csv").glob("*.csv")
    assert file.read_text().splitlines()[0] == "id"


@pytest.mark.parametrize("formats", [[], ["xlsx"], ["parquet", "avro"]])
def test_export_rejects_invalid_formats(spark, tmp_path, formats):
    with pytest.raises(ValueError):
        sinks.export(spark.range(1), str(tmp_path / "prices"), formats)


def test_overwrite_clears_target_partition_with_no_new_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "quote_id bigint, round int"
    initial_df = create_df(spark, schema, [(1, 1), (2, 2), (3, 3)])
    sinks.overwrite_partitions(initial_df, path, "round", [1, 2, 3])
    sinks.overwrite_partitions(
        create_df(spark, schema, [(9, 3)]), path, "round", [2, 3]
    )
    stored_df = sinks.read_or_empty(spark, path, schema_of("quote_id", "round"))
    assert_same_rows(stored_df, [(1, 1), (9, 3)])


def test_read_raises_after_failed_write_until_table_is_rewritten(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = schema_of("quote_id")
    df = create_df(spark, "quote_id bigint", [(-1,), (2,)])
    assert sinks.read_or_empty(spark, path, schema).isEmpty()
    sinks.store(df, path)
    with pytest.raises(Exception, match="is not true"):
        sinks.store(with_injected_failure(spark.range(-1, 2).toDF("quote_id")), path)
    with pytest.raises(OSError, match="run the job that writes it again"):
        sinks.read_or_empty(spark, path, schema)
    sinks.store(df, path)
    assert sinks.read_or_empty(spark, path, schema).count() == 2


def test_batch_log_stores_each_committed_batch_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), schema_of("quote_id"))
    df = create_df(spark, "quote_id bigint", [(-1,), (2,)])
    log.append(0, df)
    log.append(0, df)
    with pytest.raises(Exception, match="is not true"):
        log.append(1, with_injected_failure(df))
    assert_same_rows(log.read(), [(-1,), (2,)])
    with pytest.raises(ValueError):
        log.append("../elsewhere", df)


def test_snapshot_replaces_rows_since_date_and_reuses_directories(spark, tmp_path):
    def make_dated_df(*id_day_pairs):
        rows = [
            (quote_id, day and date(2024, 5, day)) for quote_id, day in id_day_pairs
        ]
        return create_df(spark, "quote_id bigint, quote_date date", rows)

    snapshot = Snapshot(
        spark, str(tmp_path), schema_of("quote_id", "quote_date"), "quote_date"
    )
    snapshot.replace(0, make_dated_df((1, 1), (2, 10), (3, None)))
    for batch_id in range(1, 6):
        snapshot.replace(
            batch_id, make_dated_df((10 * batch_id, 12)), since=date(2024, 5, 10)
        )
    with pytest.raises(Exception, match="is not true"):
        snapshot.replace(6, with_injected_failure(make_dated_df((-1, 1), (7, 1))))

    assert_same_rows(snapshot.read().select("quote_id"), [(1,), (50,)])
    assert snapshot.is_from(5)
    assert len(list(tmp_path.iterdir())) <= 4


def test_merge_keeps_latest_row_per_key_across_appends_and_compaction(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path), schema_of("part_no", "quote_id"))
    latest = LatestRows(snapshot, ["part_no"], ["quote_id"], most_pieces=2)
    batches = [
        [("a", 5), ("b", 1)],
        [("a", 3)],
        [("b", 2), ("b", 2)],
        [("c", 9), ("a", 4)],
    ]
    segment_counts = []
    for batch_id, rows in enumerate(batches):
        latest.merge(
            batch_id, create_df(spark, "part_no string, quote_id bigint", rows)
        )
        segment_counts.append(snapshot.pieces())

    assert segment_counts == [1, 2, 1, 2]
    assert_same_rows(latest.read(), [("a", 5), ("b", 2), ("c", 9)])
    assert_same_rows(
        latest.read(create_df(spark, "part_no string", [("a",), ("x",)] * 2)),
        [("a", 5)],
    )


def test_ingest_extracts_offers_only_from_schema_valid_responses(spark, tmp_path):
    # All response bodies are synthetic, and the invalid ones are deliberately malformed.
    def make_body(**offer):
        return json.dumps({"offers": [offer]})

    tiers = make_price_tiers((1, 2), (9, 1.5e-3), (5, None))
    offers = [
        {"manufacturer": ' É"\n', "stock": 2**63 - 1, "tiers": tiers},
        {"stock": None, "tiers": [], "unknown": [1, {}]},
        {},
    ]
    header = {
        "quote_date": "05/06/2024",
        "part_no": "ab-1",
        "distributor": None,
        "extra": 1,
    }
    valid = [json.dumps({**header, "offers": offers}, indent=2), ' {"offers": []}\n']
    invalid = [
        None,
        "",
        "<html>",
        "[]",
        "null",
        '{"error": 1}',
        '{"offers": null}',
        '{"offers": {}}',
    ]
    invalid += [
        '{"offers": [1]}',
        '{"offers": [null]}',
        '[{"offers": []}]',
        valid[0][:-1],
    ]
    invalid += [
        '{"offers": []} x',
        '{"offers": []}, {}',
        '{"offers": []}]',
        "{'offers': []}",
    ]
    invalid += [
        '{"part_no": 7, "offers": []}',
        make_body(stock="5"),
        make_body(stock=1.5),
        make_body(stock=2**63),
    ]
    invalid += [
        make_body(date_code=2319),
        make_body(buy_url=True),
        make_body(tiers={}),
        make_body(tiers=[None]),
    ]
    invalid += [
        make_body(tiers=[{"price": "1"}]),
        make_body(tiers=[{"price": math.nan}]),
        make_body(tiers=[[1, 2]]),
    ]
    rows = [
        {"response_id": response_id, "loaded_at": datetime(2024, 5, 1), "body": body}
        for response_id, body in enumerate(valid + invalid)
    ]

    report_df = ingest_responses(
        table(spark, "scrape_responses", rows * 2), str(tmp_path)
    )

    columns = ("response_id", "offer_no", "status", "part_no", "manufacturer", "stock")
    assert_same_rows(
        report_df.select(*columns, "n_tiers", "min_price"),
        [
            (0, 1, "ok", "ab-1", ' É"\n', 2**63 - 1, 3, 0.0015),
            (0, 2, "ok", "ab-1", None, None, 0, None),
            (0, 3, "ok", "ab-1", None, None, None, None),
            (1, 0, "empty", *[None] * 5),
            *(
                (response_id, 0, "bad", *[None] * 5)
                for response_id in range(2, len(rows))
            ),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), enumerate(invalid, 2)
    )
    stored_offer = (
        spark.read.parquet(str(tmp_path / "offers")).filter("offer_no = 1").first()
    )
    assert stored_offer.tiers == [(1, 2.0), (9, 0.0015), (5, None)]


def test_ingest_accepts_duplicate_json_key_in_unknown_field(spark, tmp_path):
    # The response body is synthetic.
    body = '{"offers": [{"stock": 1, "meta": {"a": 1, "a": 2}}]}'
    rows = [{"response_id": 1, "loaded_at": datetime(2024, 5, 1), "body": body}]
    report_df = ingest_responses(table(spark, "scrape_responses", rows), str(tmp_path))
    assert_same_rows(report_df.select("status", "stock"), [("ok", 1)])
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
