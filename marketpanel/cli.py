"""Command-line interface: ``python -m marketpanel <command> <data folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from marketpanel.catalog import discover_queries
from marketpanel.plans.ingest import ingest_feeds
from marketpanel.plans.refresh import STAGES, run_refresh
from marketpanel.plans.transform import STEPS, run_transform
from marketpanel.quality.assertions import AssertionsFailed
from marketpanel.quality.queries import source_freshness
from marketpanel.session import build_session
from marketpanel.settings import HISTORY_START, LAST_SURVEY_YEAR, Calendar
from marketpanel.sources.feeds import FEEDS, Feed, with_history_start
from marketpanel.storage.warehouse import Warehouse
from marketpanel.streaming import monitors, payloads, rent

log = logging.getLogger(__name__)

STREAMS = {
    "rent_upsert": rent.follow_rent_updates,
    "market_rent": rent.follow_market_rent,
    "burden_alerts": monitors.follow_burden_alerts,
    "disputed_rents": monitors.follow_disputed_rents,
    "load_activity": monitors.follow_load_activity,
    "payload_register": payloads.register_payloads,
}


def _parse_date(text: str) -> date:
    return date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.data_dir, args.output_dir or args.data_dir)


def _build_calendar(args: argparse.Namespace) -> Calendar:
    return Calendar(args.as_of, args.start, args.max_months)


def _configure_feeds(args: argparse.Namespace) -> dict[str, Feed]:
    return with_history_start(FEEDS, args.start, args.last_survey_year)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest, load, rebuild the marts and test them."""
    warehouse = _build_warehouse(spark, args)
    return run_refresh(
        warehouse, _build_calendar(args), args.stage, _configure_feeds(args), args.feed
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Decode and upsert the landed feeds, and report on each."""
    ingest_feeds(_build_warehouse(spark, args), _configure_feeds(args), args.feed).show(
        truncate=80
    )
    return True


def _transform(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the staging views, rebuild the marts, or test both."""
    try:
        run_transform(_build_warehouse(spark, args), args.step, _build_calendar(args))
    except AssertionsFailed as exc:
        log.error("assertions failed: %s", exc)
        return False
    return True


def _refresh_incremental(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh from just the payloads and downloads that are new in a landing folder."""
    return payloads.refresh_incrementally(
        _build_warehouse(spark, args),
        args.landing_dir,
        _build_calendar(args),
        _configure_feeds(args),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job on what is new in a landing folder."""
    STREAMS[args.job](_build_warehouse(spark, args), args.landing_dir)
    return True


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Count the markets whose feeds are fresh, ageing or stale right now."""
    freshness = source_freshness(spark, args.data_dir, datetime.now(timezone.utc))
    counts = sorted(freshness.groupBy("table_name", "status").count().collect())
    for table, status, market_count in counts:
        print(f"{table:12} {status:6} {market_count}")
    return all(status != "error" for _, status, _ in counts)


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a query without changing the data folder, and preview or save its result."""
    options = {"years": tuple(args.years)} if args.years else {}
    result = discover_queries()[args.name](spark, args.data_dir, **options)
    if args.save_to:
        writer = result.write.options(header="true", ignoreNullFields="false")
        writer.format(args.format).save(args.save_to)
    else:
        result.show()
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketpanel")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str,
        handler,
        output_args: bool = False,
        date_args: bool = False,
        feed_args: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        if output_args:
            subparser.add_argument(
                "--output-dir", help="write here and leave data_dir as it is"
            )
        if date_args or feed_args:
            subparser.add_argument(
                "--start",
                type=_parse_date,
                default=HISTORY_START,
                metavar="YYYY-MM[-DD]",
            )
        if date_args:
            subparser.add_argument(
                "--as-of", type=_parse_date, default=date.today(), metavar="YYYY-MM"
            )
            subparser.add_argument(
                "--max-months", type=int, default=Calendar.max_months
            )
        if feed_args:
            subparser.add_argument(
                "--last-survey-year", type=int, default=LAST_SURVEY_YEAR
            )
        return subparser

    refresh = add_command(
        "refresh", _refresh, output_args=True, date_args=True, feed_args=True
    )
    refresh.add_argument("--stage", choices=STAGES)
    refresh.add_argument("--feed", choices=FEEDS)
    add_command("ingest", _ingest, output_args=True, feed_args=True).add_argument(
        "--feed", choices=FEEDS
    )
    add_command("transform", _transform, output_args=True, date_args=True).add_argument(
        "step", choices=STEPS
    )
    catch_up = add_command(
        "catch-up",
        _refresh_incremental,
        output_args=True,
        date_args=True,
        feed_args=True,
    )
    catch_up.add_argument("landing_dir")
    stream = add_command("stream", _stream, output_args=True)
    stream.add_argument("landing_dir")
    stream.add_argument("job", choices=STREAMS)
    add_command("freshness", _check_freshness)
    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    query.add_argument("--save-to", help="a new folder for the whole result")
    query.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if an assertion or a freshness check failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "query" and args.years:
        if "years" not in inspect.signature(discover_queries()[args.name]).parameters:
            parser.error(f"{args.name} takes no --years")
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketpanel").setLevel(logging.INFO)
    return (
        0 if args.run(SparkSession.getActiveSession() or build_session(), args) else 1
    )
