"""The command line: one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.merge import queries as merge_queries
from tallyfold.plans.merge import steps as merge_steps
from tallyfold.plans.merge.effects import SALES_TABLES
from tallyfold.plans.merge.inputs import build_merge_plan
from tallyfold.plans.merge.run import merge_salesperson, run_backlog, run_merge
from tallyfold.plans.models import queries as model_queries
from tallyfold.plans.regional import queries as regional_queries
from tallyfold.plans.regional import steps as regional_steps
from tallyfold.plans.regional.exports import export_reports, refresh_dashboard_feed
from tallyfold.plans.regional.locations import LEVELS
from tallyfold.plans.regional.reports import build_regional_report
from tallyfold.plans.regional.run import STAGES, run_regional_reporting
from tallyfold.session import build_session
from tallyfold.sources.csv_files import FORMAT_OPTIONS
from tallyfold.sources.feeds import Feed
from tallyfold.sources.schemas import ADDRESS_FIELDS, LOCATION_TABLES, REGIONAL_TABLES
from tallyfold.sources.store import Snapshot, TableStore
from tallyfold.sources.tables import Tables, read_table, read_tables
from tallyfold.streaming import merge as merge_streams
from tallyfold.streaming import regional as regional_streams
from tallyfold.streaming.batches import read_file_stream

QUERIES = {
    name: function
    for module in (
        regional_queries,
        regional_steps,
        merge_queries,
        merge_steps,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAM_INPUTS = {
    "daily-facts": "epidemiology",
    "reports": "epidemiology",
    "weekly-totals": "epidemiology",
    "first-arrivals": "epidemiology",
    "merge-requests": "merge_requests",
    "order-totals": "order_headers",
}


def regional_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV extracts, purge empty facts and publish the six reports; resumes after a stop."""
    _print_snapshot_summary(
        run_regional_reporting(
            spark, args.extracts, args.output, args.country, args.last_stage
        )
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or write the report of one level."""
    tables = _load_regional_tables(spark, args.tables)
    _write_or_show(
        build_regional_report(
            tables, args.level, args.country, args.state, args.county
        ),
        args,
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the three level reports as Parquet and as CSV, in folders that stay the same from run to run."""
    feed = Feed(spark, args.output)
    exported = export_reports(_load_regional_tables(spark, args.tables), feed)
    print(json.dumps({name: feed.path(name) for name in exported}, indent=2))


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the six dashboard reports as Parquet, in folders that stay the same from run to run."""
    paths = refresh_dashboard_feed(
        _load_regional_tables(spark, args.tables),
        Feed(spark, args.output),
        args.country,
    )
    print(json.dumps(paths, indent=2))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a batch of merge requests, and publish all changed tables or none."""
    requests = spark.read.parquet(args.requests)
    _print_snapshot_summary(
        run_merge(
            args.tables,
            requests,
            args.at or datetime.now(),
            args.output,
            args.legacy,
            args.retry,
        )
    )


def merge_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off merge requests in their order, chains included, and publish all changed tables or none."""
    _print_snapshot_summary(
        run_backlog(
            args.tables,
            spark.read.parquet(args.requests),
            args.at or datetime.now(),
            args.output,
        )
    )


def merge_one(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold one salesperson into another, with an address for the target should it lack that type."""
    store = TableStore(spark, args.output)
    store.start_from(args.tables, SALES_TABLES)
    address = [getattr(args, name) for name in ADDRESS_FIELDS]
    _print_snapshot_summary(
        merge_salesperson(
            store, args.from_id, args.to_id, *address, args.address_type_id
        )
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files that arrive in an inbox; resumes after a stop."""
    rows = read_file_stream(
        spark, args.inbox, STREAM_INPUTS[args.job], args.files_per_batch
    )
    store = TableStore(spark, args.output)
    trigger = {"interval": args.interval}
    match args.job:
        case "daily-facts":
            index = read_table(spark, args.tables, "location_index")
            running = regional_streams.append_daily_facts(
                rows, index, args.output, **trigger
            )
        case "reports":
            locations = read_tables(spark, args.tables, LOCATION_TABLES)
            running = regional_streams.maintain_reports(
                rows, locations, store, **trigger
            )
        case "weekly-totals":
            running = regional_streams.maintain_weekly_totals(rows, store, **trigger)
        case "first-arrivals":
            running = regional_streams.append_first_arrivals(rows, store, **trigger)
        case "merge-requests":
            store.start_from(args.tables, SALES_TABLES)
            running = merge_streams.apply_requests(rows, store, **trigger)
        case "order-totals":
            pairs = build_merge_plan(spark, args.tables).pairs
            running = merge_streams.maintain_order_totals(rows, pairs, store, **trigger)
    running.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or write the result of a named query."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a store's current tables, and the folders that are no longer read."""
    store = TableStore(spark, args.store)
    _print_snapshot_summary(store.current(), superseded=store.superseded_folders())


def _load_regional_tables(spark: SparkSession, folder: str) -> Tables:
    """The four regional tables from a folder of tables, or from what `regional-run` has published."""
    published = TableStore(spark, folder).current()
    return (
        published.tables(REGIONAL_TABLES)
        if published.version
        else read_tables(spark, folder, REGIONAL_TABLES)
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.options(**FORMAT_OPTIONS[args.format]).save(
            args.output, args.format
        )
    else:
        result.show(args.rows, truncate=False)


def _print_snapshot_summary(snapshot: Snapshot, **more) -> None:
    tables = {name: snapshot.paths(name) for name in snapshot.names}
    print(
        json.dumps(
            {
                "version": snapshot.version,
                "tables": tables,
                "notes": snapshot.notes,
                **more,
            },
            indent=2,
        )
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Each sets `run` to its function."""
    parser = argparse.ArgumentParser(
        "tallyfold", description="Regional reporting and salesperson merging."
    )
    commands = parser.add_subparsers(required=True)

    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--tables",
        required=True,
        help="folder with one <table>.parquet per input table",
    )
    publishing = argparse.ArgumentParser(add_help=False)
    publishing.add_argument("--output", required=True, help="folder to publish in")
    requests = argparse.ArgumentParser(add_help=False)
    requests.add_argument(
        "--requests", required=True, help="Parquet file or folder of merge requests"
    )
    requests.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the time to stamp on changed rows; by default now",
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="new folder for the whole result; without it, rows are shown"
    )
    result.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    result.add_argument("--rows", type=int, default=20, help="how many rows to show")

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    option = command(regional_run, publishing)
    option("--extracts", required=True, help="folder with one <table>.csv per extract")
    option("--country", required=True, help="the country of the three filtered reports")
    option("--last-stage", choices=STAGES, default=STAGES[-1])

    option = command(report, tables, result)
    option("level", choices=LEVELS)
    for name in ("--country", "--state", "--county"):
        option(name, default="", help="blank means all")

    command(export, tables, publishing)
    command(dashboard, tables, publishing)(
        "--country", required=True, help="the country of the filtered reports"
    )

    command(merge_backlog, tables, publishing, requests)
    option = command(merge, tables, publishing, requests)
    option(
        "--retry",
        action="store_true",
        help="give the refused requests of a finished batch another attempt",
    )
    option(
        "--legacy",
        action="store_true",
        help="drop the sources' quotas, as earlier merges did",
    )

    option = command(merge_one, tables, publishing)
    option("from_id", type=int, help="the source, who goes")
    option("to_id", type=int, help="the target, who stays")
    option("--address-type-id", type=int, required=True)
    for name, kind in ADDRESS_FIELDS.items():
        option(f"--{name.replace('_', '-')}", type=int if kind == "bigint" else str)

    option = command(stream, publishing)
    option("job", choices=STREAM_INPUTS)
    option(
        "--tables",
        default=".",
        help="folder with the static tables, for the jobs that join any",
    )
    option("--inbox", required=True, help="folder in which Parquet files arrive")
    option(
        "--interval",
        help="such as '1 minute'; without it, the job stops once the inbox is done",
    )
    option("--files-per-batch", type=int)

    command(query, tables, result)(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    command(status)("store", help="a folder that a job has published in")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
