"""Tests for batch job reruns, crash recovery and out-of-order loads."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from quoteladder.plans import queries
from quoteladder.plans.book import OfferBook
from quoteladder.plans.incremental import IncrementalRefresh
from quoteladder.plans.refresh import refresh_prices
from quoteladder.plans.release import PriceRelease
from quoteladder.plans.samples import draw_samples
from quoteladder.plans.versions import LadderVersions
from quoteladder.policy import SamplePolicy
from quoteladder.sources import sinks
from quoteladder.sources.archive import Archive
from quoteladder.sources.stores import BatchLog, Snapshot
from tests.building import (
    make_click,
    create_df,
    make_quote,
    table,
    write_parquet_file,
    write_tables,
)
from tests.checking import assert_matches_reference_sql, assert_same_rows
from tests.stopping import stopped_after


def create_quote_loads(spark, **named):
    return {name: table(spark, "raw_quotes", rows) for name, rows in named.items()}


def test_refresh_reads_only_target_year_and_removes_stale_rows(spark, tmp_path):
    archive_dir, sample_dir, output_dir = (
        tmp_path / name for name in ("quotes", "sample", "output")
    )
    schema = "part_no string, manufacturer string, click_count bigint"
    create_df(spark, schema, [("AB-1", "Acme", 3)]).write.parquet(str(sample_dir))
    (archive_dir / "2023/12").mkdir(parents=True)
    # Deliberately corrupt file: the job fails if it reads this partition.
    (archive_dir / "2023/12/rows.parquet").write_text("not Parquet")

    def refresh_and_count(quotes):
        write_parquet_file(archive_dir / "2024/05/rows.parquet", "raw_quotes", quotes)
        sheet_df = refresh_prices(
            spark, str(archive_dir), 2024, str(sample_dir), str(output_dir)
        )
        table_names = ("rejected_calls", "current_prices", "price_range")
        return [
            spark.read.parquet(str(output_dir / name)).count() for name in table_names
        ] + [sheet_df.count()]

    assert refresh_and_count([make_quote(1), make_quote(2, 99.0)]) == [1, 2, 2, 2]
    assert spark.read.parquet(str(output_dir / "rejected_calls")).first().tiers == [
        (1, 99.0)
    ]
    assert refresh_and_count([make_quote(1, stock=0)]) == [0, 0, 0, 0]


def test_sampling_rerun_overwrites_only_target_month(spark, tmp_path):
    clicks = [make_click(n, part_no=f"P{n % 5}", n_clicks=n % 5) for n in range(30)]
    clicks += [make_click(30, part_no=None, part_category=None, n_clicks=None)] * 2
    clicks += [make_click(31, website="Site_A", n_clicks=999)]
    clicks += [make_click(32, clicked_at=datetime(2024, 6, 1))]
    Archive.of_clicks(spark, str(tmp_path / "clicks")).load(
        table(spark, "click_log", clicks)
    )

    def run_sampling(**overrides):
        policy = replace(SamplePolicy(top_size=2), **overrides)
        return draw_samples(spark, str(tmp_path / "clicks"), str(tmp_path), policy)

    run_sampling(website="Site_A")
    june_paths = run_sampling(month=date(2024, 6, 1))
    may_paths = run_sampling()

    assert may_paths.top_clicks == f"{tmp_path}/part_samples_202405/top_2_clicks"
    assert (
        may_paths.per_category
        == f"{tmp_path}/part_samples_202405/uniformly_random10_each_category"
    )
    assert_same_rows(
        spark.read.parquet(may_paths.top_clicks),
        [("P4", "Acme", 24), ("P3", "Acme", 18)],
    )
    assert_same_rows(spark.read.parquet(june_paths.top_clicks), [("AB-1", "Acme", 1)])
    sampled_ids = sorted(
        row.log_id for row in spark.read.parquet(may_paths.per_category).collect()
    )
    assert len(set(sampled_ids[:10])) == 10 and sampled_ids[10:] == [30, 30]


def test_late_arriving_stale_quote_does_not_overwrite_or_restore_offer(spark, tmp_path):
    late_overrides = {"quote_date": "2024-05-10"}
    loads = create_quote_loads(
        spark,
        first=[
            make_quote(1, quote_date="2024-05-01"),
            make_quote(2, 2.0, distributor="Beta"),
        ],
        second=[make_quote(3, stock=0)],
        late=[
            make_quote(4, **late_overrides),
            make_quote(5, distributor="Beta", **late_overrides),
        ],
    )
    with stopped_after(OfferBook, "_merge", calls=2):
        OfferBook(spark, str(tmp_path)).apply(loads)
    book = OfferBook(spark, str(tmp_path))
    book.apply({**loads, "replayed": loads["first"]})
    assert [(row.quote_id, row.tiers) for row in book.read().collect()] == [
        (2, [(1, 2.0)])
    ]


def test_late_arriving_quotes_split_and_merge_stored_versions(spark, tmp_path):
    def make_may_quote(day, quote_id, price):
        return make_quote(quote_id, price, quote_date=f"2024-05-{day:02d}")

    def read_versions():
        columns = ("version_no", "day(valid_from)", "day(valid_to)", "tiers[0].price")
        return versions.read().selectExpr(*columns, "size(readings)")

    versions = LadderVersions(spark, str(tmp_path))
    versions.apply(
        create_quote_loads(
            spark,
            first=[
                make_may_quote(1, 1, 5.0),
                make_may_quote(3, 2, 1.0),
                make_may_quote(9, 3, 1.0),
            ],
            empty=[],
        )
    )
    late_load = create_quote_loads(spark, late=[make_may_quote(6, 4, 2.0)])
    with stopped_after(LadderVersions, "_merge"):
        versions.apply(late_load)
    versions.apply(late_load)
    expected_after_split = [
        (1, 1, 3, 5.0, 1),
        (2, 3, 6, 1.0, 1),
        (3, 6, 9, 2.0, 1),
        (4, 9, None, 1.0, 1),
    ]
    assert_same_rows(read_versions(), expected_after_split)

    versions.apply(
        create_quote_loads(
            spark, corrected=[make_may_quote(6, 5, 1.0), make_may_quote(6, 4, 2.0)]
        )
    )
    assert_same_rows(read_versions(), [(1, 1, 3, 5.0, 1), (2, 3, None, 1.0, 3)])


def test_incremental_refresh_matches_full_refresh_after_each_load(spark, tmp_path):
    march_overrides = {"quote_date": "2024-03-01"}
    rows_by_load = {
        "first": [
            make_quote(1, 1.0, **march_overrides),
            make_quote(2, 30.0, **march_overrides),
            make_quote(3, 2.0),
        ],
        "shifts_an_old_median": [make_quote(4, 31.0, **march_overrides)],
        "moves_the_present": [make_quote(5, 3.0, quote_date="2024-06-20", stock=70)],
    }
    job = IncrementalRefresh(spark, str(tmp_path / "prices"))
    loaded_rows = []
    for name, rows in rows_by_load.items():
        load = create_quote_loads(spark, **{name: rows})
        if name == "shifts_an_old_median":
            with stopped_after(IncrementalRefresh, "_judge"):
                job.apply(load)
        job.apply(load)
        loaded_rows += rows
        data_dir = write_tables(tmp_path / name, raw_quotes=loaded_rows)
        assert_matches_reference_sql(
            job.rejected_calls().drop("tiers"), "rejected_calls", data_dir
        )
        assert_matches_reference_sql(job.current_prices(), "current_prices", data_dir)
        assert_matches_reference_sql(job.price_range(), "price_range", data_dir)


def test_next_load_processes_pending_quotes_from_interrupted_load(spark, tmp_path):
    job = IncrementalRefresh(spark, str(tmp_path))
    with stopped_after(BatchLog, "append"):
        job.apply(
            create_quote_loads(spark, stopped=[make_quote(1), make_quote(2, 99.0)])
        )
    job.apply(
        create_quote_loads(spark, of_january=[make_quote(3, quote_date="2024-01-02")])
    )
    assert_same_rows(job.rejected_calls().select("first_quote_id"), [(2,)])
    assert_same_rows(
        job.current_prices().select("quantity", "price"), [(1, 1.0), (500, 1.0)]
    )


def test_rejects_load_with_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="tiers should be"):
        OfferBook(spark, str(tmp_path)).apply(
            {"a": table(spark, "raw_quotes", []).drop("tiers")}
        )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (queries.offer_book_upsert, 2),
        (queries.ladder_versions, 2),
        (queries.incremental_price_refresh, 4),
    ],
)
def test_rerun_with_appended_rows_matches_fresh_run(spark, tmp_path, job, n_rows):
    initial_dir = write_tables(tmp_path / "before", raw_quotes=[make_quote(1)])
    appended_dir = write_tables(
        tmp_path / "grown",
        raw_quotes=[make_quote(1), make_quote(2, distributor="Beta")],
    )
    job(spark, initial_dir, output_dir=str(tmp_path / "stored"))
    rerun_rows = job(spark, appended_dir, output_dir=str(tmp_path / "stored")).collect()
    assert len(rerun_rows) == n_rows
    assert_same_rows(rerun_rows, job(spark, appended_dir).collect())


def make_daily_quotes(day, prices):
    """Build one quote per part, dated and loaded at midnight on the given day of June 2024."""
    overrides = {
        "quote_date": f"2024-06-{day:02d}",
        "loaded_at": datetime(2024, 6, day),
        "stock": 1,
    }
    return [
        make_quote(100 * day + i, prices[part_no], part_no=part_no, **overrides)
        for i, part_no in enumerate(prices)
    ]


RELEASE_QUOTES = [
    *make_daily_quotes(3, {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0}) * 2,
    *make_daily_quotes(16, {"A": 1.0, "B": 2.0}),
    *make_daily_quotes(17, {"E": 1.0, "A": 3.0}),
]


def test_release_is_held_until_part_coverage_reaches_75_percent(spark, tmp_path):
    run_dates = [date(2024, 6, day) for day in (3, 10, 17, 24)]
    data_dir = write_tables(tmp_path / "data", raw_quotes=RELEASE_QUOTES)
    expected = [
        (run_dates[0], "held", 0, 0, 0, 0, 0, 0),
        (run_dates[1], "published", 4, 4, 0, 0, 0, 4),
        (run_dates[2], "held", 2, 0, 2, 1, 1, 4),
        (run_dates[3], "published", 3, 1, 2, 1, 1, 4),
    ]
    for _ in range(2):
        reports_df = queries.price_release_job(
            spark, data_dir, run_dates=run_dates, output_dir=str(tmp_path)
        )
        assert_same_rows(reports_df, expected)
    published_df = PriceRelease(spark, str(tmp_path)).published()
    assert_matches_reference_sql(published_df, "current_prices", data_dir)


def test_interrupted_release_is_atomic_and_completes_on_retry(spark, tmp_path):
    release = PriceRelease(spark, str(tmp_path))
    raw_df = table(spark, "raw_quotes", RELEASE_QUOTES)
    release.run(raw_df, date(2024, 6, 10))
    for failure_point, expected_parts in [
        ((sinks, "store"), "ABCD"),
        ((Snapshot, "replace"), "AABE"),
    ]:
        with stopped_after(*failure_point):
            release.run(raw_df, date(2024, 6, 24))
        assert_same_rows(release.published().select("part_no"), expected_parts)
        assert release.reports().count() == 1
    release.run(raw_df, date(2024, 6, 24))
    assert_same_rows(release.reports().select("n_added", "n_removed"), [(4, 0), (1, 2)])
    with pytest.raises(ValueError, match="would undo"):
        release.run(raw_df, date(2024, 6, 17))
