"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import dataclasses
import datetime
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds.run import FeedTables, build_incremental_filter
from tallyhouse.functions.dates import ReportWindow
from tallyhouse.operators.aggregates import AGGREGATES
from tallyhouse.partner.sales import PartnerSales, read_partner_products
from tallyhouse.recruiting.load import RecruitingTables
from tallyhouse.reporting.adhoc import Aggregation, Report, export_report
from tallyhouse.reporting.breakdowns import STOCK_DIMENSIONS, Scope
from tallyhouse.reporting.dashboard import refresh_dashboard
from tallyhouse.reporting.periods import CUSTOM, PRESETS, Period, PeriodChoice
from tallyhouse.seller.daily import run_daily
from tallyhouse.seller.page_store import PageStore
from tallyhouse.seller.settings import SellerSettings
from tallyhouse.session import build_session
from tallyhouse.sources import jdbc
from tallyhouse.sources.datasets import SCHEMAS, read_dataset
from tallyhouse.sources.published import Published
from tallyhouse.sources.table import Table
from tallyhouse.stock.levels import StockLevels, read_stock_constraints
from tallyhouse.streaming.jobs import STREAMS, create_stream_job
from tallyhouse.warehouse import exchange, marts, refresh, staging, star

Arguments = argparse.Namespace

# The packages whose ``queries`` module the query job offers.
QUERY_PACKAGES = (
    """feeds insights models partner products recruiting reporting seller stock
    streaming warehouse""".split()
)


def _staging(spark: SparkSession, args: Arguments) -> Any:
    """Load the three source CSV files into staging tables."""
    load = staging.load_schemaless if args.by_header else staging.load_staging
    return load(spark, args.input_dir, args.staging_dir)


def _warehouse(spark: SparkSession, args: Arguments) -> Any:
    """Add the staging tables to the star schema."""
    return star.load_warehouse(spark, args.staging_dir, args.warehouse_dir)


def _marts(spark: SparkSession, args: Arguments) -> Any:
    """Build the marts from the star schema and publish them."""
    folders = args.warehouse_dir, args.marts_dir
    return marts.publish_marts(
        spark, *folders, args.only, changed_only=args.changed_only
    )


def _refresh(spark: SparkSession, args: Arguments) -> Any:
    """Run staging, warehouse and marts, with a folder for each under the root."""
    return refresh.refresh(spark, args.input_dir, args.root, args.stages)


def _snapshot(spark: SparkSession, args: Arguments) -> Any:
    """Export one day's copy of the 90-day sales and inventory view."""
    return exchange.export_from_warehouse(
        spark, args.warehouse_dir, args.export_dir, args.run_date
    )


def _db_load(spark: SparkSession, args: Arguments) -> Any:
    """Replace a database table's rows by a raw dataset."""
    rows = read_dataset(spark, args.data_dir, args.dataset)
    return jdbc.jdbc_write(rows, args.connection, args.table, args.batch_size)


def _db_extract(spark: SparkSession, args: Arguments) -> Any:
    """Copy a database table or query result to Parquet."""
    return exchange.extract_database(
        spark,
        args.connection,
        args.output_dir,
        table=args.table,
        query=args.query,
        partition_column=args.partition_column,
        fetch_size=args.fetch_size,
    )


def _dashboard(spark: SparkSession, args: Arguments) -> Any:
    """Store the dashboard's KPI row and breakdown tables."""
    scope = Scope(
        **{field.name: getattr(args, field.name) for field in dataclasses.fields(Scope)}
    )
    return refresh_dashboard(spark, args.marts_dir, args.output_dir, scope)


def _report(spark: SparkSession, args: Arguments) -> Any:
    """Export an ad-hoc report on a mart as CSV."""
    if args.group_by and not args.aggregate:
        raise ValueError("--group-by needs --aggregate")
    aggregation = (
        Aggregation(*args.aggregate, args.group_by) if args.aggregate else None
    )
    report = Report(
        args.period, {column: values for column, *values in args.filter}, aggregation
    )
    return export_report(spark, args.marts_dir, args.mart, report, args.output_dir)


def _seller(spark: SparkSession, args: Arguments) -> Any:
    """Run the daily seller feed."""
    settings = SellerSettings(
        ReportWindow(args.offset, args.period), args.barcode_projects
    )
    store = run_daily(spark, args.data_dir, args.root, settings, args.run_dates)
    return store.delivery_counts(args.run_dates)


def _seller_pages(spark: SparkSession, args: Arguments) -> Any:
    """Store the second seller platform's products, daily orders and stock."""
    store = PageStore(spark, args.root, ReportWindow(args.offset, args.period))
    return store.load(read_dataset(spark, args.data_dir, "api_pages"), args.run_dates)


def _feeds(spark: SparkSession, args: Arguments) -> Any:
    """Load the named partner batches, and the stock counts and recruiting records of some dates."""
    counts = FeedTables(spark, args.root).load(
        args.data_dir, build_incremental_filter(args.batches, args.dates)
    )
    return {table: numbers._asdict() for table, numbers in counts.items()}


def _partner(spark: SparkSession, args: Arguments) -> Any:
    """Load the partner's sales batches."""
    lines = _read_feed_input(spark, args, "partner_batch")
    sales = PartnerSales(spark, args.table_dir, args.reject_dir)
    return sales.load(lines, read_partner_products(spark, args.data_dir))


def _stock(spark: SparkSession, args: Arguments) -> Any:
    """Load stock counts under the stock table's constraints."""
    counts = _read_feed_input(spark, args, "stock_levels")
    return StockLevels(spark, args.root).load(
        counts, read_stock_constraints(spark, args.data_dir)
    )


def _recruiting(spark: SparkSession, args: Arguments) -> Any:
    """Load recruiting records into their four tables."""
    records = _read_feed_input(spark, args, "recruiting_records")
    counts = RecruitingTables(spark, args.root).load(
        records, handoff_dir=f"{args.root}/handoff"
    )
    return {entity: numbers._asdict() for entity, numbers in counts.items()}


def _stream(spark: SparkSession, args: Arguments) -> Any:
    """Apply newly landed files to a table. The static datasets come from the data folder."""
    job = create_stream_job(spark, args.stream, args.data_dir, args.root)
    job.start(
        args.landing_dir, every=args.every, max_files=args.max_files
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> Any:
    """Store the result of a ready-made query, such as insights.stockout_runs."""
    return Table(spark, args.output_dir).replace(args.query(spark, args.data_dir))


def _queries(spark: SparkSession, args: Arguments) -> Any:
    """List the ready-made queries and what each returns."""
    return {
        name: query.__doc__.splitlines()[0]
        for name, query in _discover_queries().items()
    }


def _superseded(spark: SparkSession, args: Arguments) -> Any:
    """List the old versions of a stored table or published output that can be removed."""
    root, _, name = args.table_dir.rstrip("/").rpartition("/")
    outputs = Table(spark, args.table_dir), Published(spark, root or ".", name)
    return [folder for output in outputs for folder in output.superseded_folders()]


def _folders(spark: SparkSession, args: Arguments) -> Any:
    """List the folders that hold a stored table's current files, for other tools to read."""
    manifest = Table(spark, args.table_dir).manifest()
    return [f"{args.table_dir}/{folder}" for folder in manifest.folders_of()]


def _read_feed_input(spark: SparkSession, args: Arguments, dataset: str) -> DataFrame:
    """A feed's rows of the batches or dates that were asked for; all of them if none were."""
    rows = read_dataset(spark, args.data_dir, dataset)
    is_new = getattr(build_incremental_filter(args.batches, args.dates), dataset)
    return rows.filter(is_new) if args.batches or args.dates else rows


def _date_or_undated(text: str) -> datetime.date | None:
    return None if text == "undated" else datetime.date.fromisoformat(text)


def _period(text: str) -> PeriodChoice:
    if text in (*PRESETS, CUSTOM):
        return text
    start, end = text.split("..")
    return Period(
        *map(datetime.date.fromisoformat, (start or "0001-01-01", end or "9999-12-31"))
    )


def _connection(path: str) -> jdbc.Database:
    return jdbc.Database(**json.loads(Path(path).read_text()))


def _discover_queries() -> dict[str, Callable]:
    """The functions of every package's ``queries`` module, as ``package.function``."""
    found = {}
    for package in QUERY_PACKAGES:
        module = importlib.import_module(f"tallyhouse.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                found[f"{package}.{name}"] = function
    return found


def _ready_made(name: str) -> Callable:
    if (query := _discover_queries().get(name)) is None:
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; the queries job lists them"
        )
    return query


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets ``job`` to the function that runs it."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def command(job: Callable, *folders: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(job=job)
        for folder in folders:
            added.add_argument(folder)
        return added

    _add_warehouse_commands(command)
    _add_reporting_commands(command)
    _add_feed_commands(command)
    command(_query, "data_dir", "output_dir").add_argument("query", type=_ready_made)
    command(_queries)
    command(_folders, "table_dir")
    command(_superseded, "table_dir")
    return parser


def _add_warehouse_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    job = command(_staging, "input_dir", "staging_dir")
    job.add_argument(
        "--by-header", action="store_true", help="bind columns by name, not position"
    )
    command(_warehouse, "staging_dir", "warehouse_dir")
    job = command(_marts, "warehouse_dir", "marts_dir")
    job.add_argument("--only", nargs="+", choices=marts.MARTS, default=marts.MARTS)
    job.add_argument(
        "--changed-only", action="store_true", help="skip months without new facts"
    )
    job = command(_refresh, "input_dir", "root")
    job.add_argument(
        "--stages", nargs="+", choices=refresh.STAGES, default=refresh.STAGES
    )
    job = command(_snapshot, "warehouse_dir", "export_dir")
    job.add_argument("run_date", type=datetime.date.fromisoformat)

    connection = {
        "type": _connection,
        "required": True,
        "help": "JSON file: url and properties",
    }
    job = command(_db_load, "data_dir")
    job.add_argument("dataset", choices=SCHEMAS)
    job.add_argument("table")
    job.add_argument("--connection", **connection)
    job.add_argument("--batch-size", type=int, default=jdbc.INSERT_BATCH_ROWS)
    job = command(_db_extract, "output_dir")
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--table")
    source.add_argument("--query")
    job.add_argument("--connection", **connection)
    job.add_argument(
        "--partition-column", help="a number or date by which to read in parallel"
    )
    job.add_argument("--fetch-size", type=int, default=jdbc.FETCH_ROWS)


def _add_reporting_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    choices = f"{', '.join(PRESETS)}, {CUSTOM} or [START]..[END]"
    period = {"type": _period, "default": "full", "help": choices}
    job = command(_dashboard, "marts_dir", "output_dir")
    job.add_argument("--period", **period)
    for selection in ("--channels", "--categories", "--regions", "--campaigns"):
        job.add_argument(selection, nargs="+", default=())
    job.add_argument("--campaign-metrics", nargs="+", default=())
    job.add_argument(
        "--stock-breakdowns", nargs="+", choices=STOCK_DIMENSIONS, default=()
    )
    job = command(_report, "marts_dir", "output_dir")
    job.add_argument("mart", choices=marts.MARTS)
    job.add_argument("--period", **period)
    values = {"nargs": "+", "metavar": ("COLUMN", "VALUE")}
    job.add_argument("--filter", action="append", default=[], **values)
    job.add_argument("--aggregate", nargs=2, metavar=("|".join(AGGREGATES), "COLUMN"))
    job.add_argument("--group-by", nargs="+", default=())


def _add_feed_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    for seller_job in (_seller_pages, _seller):
        job = command(seller_job, "data_dir", "root")
        job.add_argument(
            "--run-dates", nargs="+", type=datetime.date.fromisoformat, default=()
        )
        job.add_argument("--offset", type=int, default=ReportWindow.offset)
        job.add_argument("--period", type=int, default=ReportWindow.period)
    job.add_argument("--barcode-projects", nargs="+", default=())

    partner = command(_partner, "data_dir", "table_dir", "reject_dir")
    stock, recruiting, feeds = (
        command(j, "data_dir", "root") for j in (_stock, _recruiting, _feeds)
    )
    for job in (partner, stock, recruiting, feeds):
        job.set_defaults(batches=(), dates=())
    for job in (partner, feeds):
        job.add_argument(
            "--batches", nargs="+", type=int, help="the partner batches to load"
        )
    for job in (stock, recruiting, feeds):
        job.add_argument(
            "--dates", nargs="+", type=_date_or_undated, help="days to load, or undated"
        )
    job = command(_stream, "data_dir", "landing_dir", "root")
    job.add_argument("stream", choices=STREAMS)
    job.add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    job.add_argument("--max-files", type=int, help="the most files in one batch")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and print what it reports, such as rows written, as JSON."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    print(
        json.dumps(
            args.job(build_session(f"tallyhouse {args.command}"), args), indent=2
        )
    )
