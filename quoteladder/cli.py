"""Price-quantity analytics on the tiered quotes of component distributors."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteladder.plans import refresh, samples
from quoteladder.plans.book import OfferBook
from quoteladder.plans.incremental import IncrementalRefresh
from quoteladder.plans.versions import LadderVersions
from quoteladder.policy import PricePolicy, SamplePolicy
from quoteladder.pricing.sheet import build_price_curves
from quoteladder.reports import all_queries
from quoteladder.session import build_session
from quoteladder.sources import sinks
from quoteladder.sources.archive import Archive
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

Options = argparse.Namespace

_ARCHIVES = {"quotes": Archive.of_quotes, "clicks": Archive.of_clicks}
_LOAD_JOBS = {
    "prices": IncrementalRefresh,
    "book": OfferBook,
    "versions": LadderVersions,
}
_STREAM_JOBS = {
    "clean-quotes": CleanQuoteStream,
    "current-prices": CurrentPriceStream,
    "outlier-screen": OutlierScreenStream,
    "price-alerts": PriceAlertStream,
    "feed-health": FeedHealthStream,
    "trending-parts": TrendingPartStream,
    "request-matches": RequestMatchStream,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("quoteladder").setLevel(logging.INFO)
        options.run(build_session(f"quoteladder {options.command}"), options)


def _archive(spark: SparkSession, options: Options) -> None:
    """File a Parquet table of quotes or clicks into yyyy/MM folders, beside what they hold."""
    archive = _ARCHIVES[options.kind](spark, options.archive)
    derived = {name: F.expr(expression) for name, expression in options.column}
    rows = spark.read.parquet(options.source).withColumns(derived)
    if options.add:
        print(*archive.add(options.add, rows), sep="\n")
    else:
        print(*archive.load(rows, replace_months=options.replace_months), sep="\n")


def _sample(spark: SparkSession, options: Options) -> None:
    """Store a month's most-clicked parts and a random sample of each category."""
    paths = samples.draw_samples(
        spark, options.archive, options.output, _build_sample_policy(options)
    )
    print(*paths, sep="\n")


def _refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild rejected calls, current prices, price ranges and the sheet from a year of quotes."""
    refresh.refresh_prices(
        spark,
        options.archive,
        options.year,
        options.sample,
        options.output,
        _policy(options),
    )


def _sheet(spark: SparkSession, options: Options) -> None:
    """Rebuild only the sheet, from the price tables that a refresh stored."""
    refresh.write_sheet(spark, options.sample, options.output)


def _curves(spark: SparkSession, options: Options) -> None:
    """Show one part's price-quantity curves from the stored sheet."""
    sheet = refresh.read_sheet(spark, options.output)
    curves = build_price_curves(
        sheet.filter(F.col("part_no") == options.part_no.upper())
    )
    _show(curves.orderBy("manufacturer", "distributor", "quantity"), options)


def _export(spark: SparkSession, options: Options) -> None:
    """Copy a stored Parquet table to other formats."""
    table = spark.read.parquet(options.source)
    written = sinks.export(
        table, options.output, options.formats, single_csv=not options.split_csv
    )
    print(*written.values(), sep="\n")


def _load(spark: SparkSession, options: Options) -> None:
    """Merge one named load of raw quotes into stored tables, unless that is done already."""
    raw = spark.read.parquet(options.source)
    _LOAD_JOBS[options.job](spark, options.output, _policy(options)).apply(
        {options.name: raw}
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a stream job on the files that arrive in INBOX/<table name>."""
    kind = _STREAM_JOBS[options.job]
    settings = {"policy": _policy(options), "website": options.website}
    if kind is OutlierScreenStream:
        if not options.levels:
            raise SystemExit("outlier-screen needs --levels")
        settings["levels"] = spark.read.parquet(options.levels)
    job = kind(spark, options.output, **_filter_supported_kwargs(kind, settings))
    streams = (
        read_file_stream(spark, f"{options.inbox}/{name}", name) for name in job.inputs
    )
    job.start(*streams, interval=options.interval).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run one of the listed queries on a data folder, and show or store its result."""
    query = all_queries()[options.name]
    beside_result = options.output and f"{options.output.rstrip('/')}_tables"
    settings = {"policy": _policy(options), "sampling": _build_sample_policy(options)}
    settings["output_dir"] = options.tables or beside_result
    if options.run_date:
        dates = _filter_supported_kwargs(
            query, {"run_date": options.run_date, "run_dates": [options.run_date]}
        )
        if not dates:
            raise SystemExit(f"{options.name} takes no run date")
        settings |= dates
    result = query(spark, options.data, **_filter_supported_kwargs(query, settings))
    if options.output:
        sinks.store(result, options.output)
    else:
        _show(result, options)


def _show(frame: DataFrame, options: Options) -> None:
    frame.show(options.rows, truncate=False)


def _filter_supported_kwargs(
    function: Callable, settings: dict[str, object]
) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in settings.items() if name in parameters}


def _policy(options: Options) -> PricePolicy:
    policy = PricePolicy().for_year(options.year)
    return replace(
        policy,
        excluded_regions=tuple(options.excluded_regions),
        limits=policy.limits.two_sided() if options.two_sided else policy.limits,
        history_rounds=options.history_rounds,
    )


def _build_sample_policy(options: Options) -> SamplePolicy:
    return SamplePolicy(
        website=options.website,
        month=options.month,
        top_size=options.top_size,
        tidy_part_numbers=options.tidy_part_numbers,
    )


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y/%m").date()


def _build_parser() -> argparse.ArgumentParser:
    pricing = argparse.ArgumentParser(add_help=False)
    pricing.add_argument("--year", type=int, default=PricePolicy.period.year)
    pricing.add_argument(
        "--excluded-regions", nargs="*", default=PricePolicy.excluded_regions
    )
    pricing.add_argument(
        "--history-rounds", type=int, default=PricePolicy.history_rounds
    )
    pricing.add_argument(
        "--two-sided", action="store_true", help="reject very cheap ladders too"
    )
    sampling = argparse.ArgumentParser(add_help=False)
    sampling.add_argument(
        "--month", type=_month, default=SamplePolicy.month, help="as yyyy/MM"
    )
    sampling.add_argument("--website", default=SamplePolicy.website)
    sampling.add_argument("--top-size", type=int, default=SamplePolicy.top_size)
    sampling.add_argument(
        "--tidy-part-numbers", action="store_true", help="ignore case and spaces"
    )
    showing = argparse.ArgumentParser(add_help=False)
    showing.add_argument("--rows", type=int, default=100, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="quoteladder", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries and what each is for.")

    def command(run: Callable, *parents: argparse.ArgumentParser, **positionals):
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
        )
        added.set_defaults(run=run)
        for name, meaning in positionals.items():
            details = (
                {"help": meaning}
                if isinstance(meaning, str)
                else {"choices": list(meaning)}
            )
            added.add_argument(name, **details)
        return added

    table = "a Parquet file or folder"
    archive = "the folder that holds the yyyy/MM folders"
    sample = "a stored sample of the most-clicked parts"
    output = "the job's output folder"
    command(_sample, sampling, archive=archive, output=output)
    command(_refresh, pricing, archive=archive, sample=sample, output=output)
    command(_sheet, sample=sample, output=output)
    command(_curves, showing, output=output, part_no="a part number of the sample")
    command(
        _load,
        pricing,
        job=_LOAD_JOBS,
        name="a name for the load",
        source=table,
        output=output,
    )

    filing = command(_archive, kind=_ARCHIVES, source=table, archive=archive)
    ways = filing.add_mutually_exclusive_group()
    ways.add_argument(
        "--add", metavar="NAME", help="add all rows, once, without comparing them"
    )
    ways.add_argument(
        "--replace-months", action="store_true", help="drop the months' stored rows"
    )
    filing.add_argument(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="derive a required column that the source lacks or names differently",
    )

    export = command(
        _export, source=table, output="the target path; CSV goes there plus '_csv'"
    )
    export.add_argument("--formats", nargs="+", choices=sinks.FORMATS, default=["csv"])
    export.add_argument(
        "--split-csv", action="store_true", help="write many CSV files in parallel"
    )

    stream = command(
        _stream, pricing, job=_STREAM_JOBS, inbox="where files arrive", output=output
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream.add_argument("--website", default=SamplePolicy.website)
    stream.add_argument("--levels", help="the stored result of the query market_levels")

    query = command(
        _query, pricing, sampling, showing, name=all_queries(), data="the data folder"
    )
    query.add_argument("--output", help="store the result at this path as Parquet")
    query.add_argument(
        "--tables", help="where the query's own tables go; OUTPUT_tables by default"
    )
    query.add_argument("--run-date", type=date.fromisoformat, help="as yyyy-MM-dd")
    return parser
