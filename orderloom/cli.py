"""Order consolidation and delivery analytics on Spark."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom import filesystem, schema
from orderloom.catalog import discover_queries
from orderloom.errors import OrderloomError
from orderloom.operators.selection import ReportFilter
from orderloom.plans.backfill import backfill_year
from orderloom.plans.build import STAGES, MartBuild
from orderloom.plans.extract import (
    ORDER_PARTITIONING,
    OrderSources,
    read_history,
    read_lookup_tables,
)
from orderloom.plans.load import load, load_final_csv
from orderloom.plans.release import MIN_VOLUME_RATIO, release_mart
from orderloom.plans.star_schema import StarSchema
from orderloom.plans.transform import read_staging, transform_files
from orderloom.reports.dashboard import report
from orderloom.session import build_session
from orderloom.sources.csv_tables import export_csv
from orderloom.sources.database import Database, Partitioning
from orderloom.sources.mart import open_mart
from orderloom.sources.store import TableStore
from orderloom.sources.workbooks import workbook_source
from orderloom.streaming import intake, kpis, live_mart, overdue, sheet_mart, volumes
from orderloom.streaming.feeds import read_parquet_stream

log = logging.getLogger("orderloom")

Arguments = argparse.Namespace

# Streaming jobs with a Parquet source: name -> (job function, input schema).
_PARQUET_STREAMS = {
    "live-mart": (live_mart.track_mart, schema.CHANGES),
    "sheet-into-mart": (sheet_mart.track_sheet_orders, schema.SHEET),
    "live-kpis": (kpis.track_kpis, schema.CHANGES),
    "monthly-volume": (volumes.track_monthly_volume, schema.RAW_STAGE),
    "top-customers": (volumes.track_top_customers, schema.RAW_STAGE),
    "overdue-orders": (overdue.track_overdue_orders, schema.CHANGES),
}
STREAMS = ("workbook-intake", *_PARQUET_STREAMS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on an `OrderloomError`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master), args)
    except OrderloomError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run_build(spark: SparkSession, given: Arguments) -> None:
    """Extract, transform and load into FOLDER/raw, FOLDER/staging and FOLDER/mart."""
    build = MartBuild(spark, given.folder)
    sources = _sources_from_args(given) if given.tables or given.jdbc_url else None
    if given.resume:
        build.resume(sources)
    else:
        build.run(sources, given.stage or STAGES)
    build.ledger().show()


def _run_backfill(spark: SparkSession, given: Arguments) -> None:
    """Rebuild one year of FOLDER/mart from the sources."""
    backfill_year(
        spark,
        _sources_from_args(given),
        MartBuild(spark, given.folder).path("load"),
        given.year,
    )


def _run_transform(spark: SparkSession, given: Arguments) -> None:
    """Transform raw-stage CSV files into staging and quarantine invalid records."""
    transform_files(spark, given.csv_files, given.staging, given.rejects)


def _run_load(spark: SparkSession, given: Arguments) -> None:
    """Publish staging as the mart."""
    load(spark, given.staging, given.mart, given.format)


def _run_publish(spark: SparkSession, given: Arguments) -> None:
    """Publish staging as plain CSV files in FOLDER, overwriting the previous run's output."""
    load_final_csv(spark, given.staging, given.folder)


def _run_release(spark: SparkSession, given: Arguments) -> None:
    """Write staging to HOLDING and publish it as the mart unless any month's volume drops below the threshold."""
    if not release_mart(
        read_staging(spark, given.staging), given.mart, given.holding, given.share
    ).released:
        raise OrderloomError(f"the mart at {given.mart} was not replaced")


def _run_star(spark: SparkSession, given: Arguments) -> None:
    """Load staging into the fact and dimension tables in FOLDER."""
    StarSchema(spark, given.folder).load(
        read_staging(spark, given.staging), given.load_id
    )


def _run_report(spark: SparkSession, given: Arguments) -> None:
    """Write every dashboard view for a period and status."""
    dashboard = report(spark, given.mart, given.folder, _selection_from_args(given))
    dashboard.period.show()
    dashboard.kpis.show()


def _run_export(spark: SparkSession, given: Arguments) -> None:
    """Export orders filtered by period and status to a new directory as CSV."""
    filtered_orders = _selection_from_args(given).apply(open_mart(spark, given.mart))
    export_csv(
        filtered_orders, _require_new_folder(spark, given.folder), given.single_file
    )
    log.info("exported to %s", given.folder)


def _run_stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job that updates the tables in FOLDER from new files in INBOX."""
    if given.job == "workbook-intake":
        intake.watch_inbox(
            spark, given.inbox, given.folder, given.every, given.max_files
        ).awaitTermination()
        return
    job, input_schema = _PARQUET_STREAMS[given.job]
    inputs = [read_parquet_stream(spark, given.inbox, input_schema, given.max_files)]
    if given.job == "live-mart":
        if not given.sheet_inbox:
            raise OrderloomError("this job needs --sheet-inbox")
        inputs.append(
            read_parquet_stream(spark, given.sheet_inbox, schema.SHEET, given.max_files)
        )
    if given.job in ("live-mart", "sheet-into-mart", "live-kpis"):
        inputs.append(read_history(spark, _sources_from_args(given)))
    if given.job in ("live-mart", "sheet-into-mart"):
        inputs.extend(read_lookup_tables(spark, _sources_from_args(given)))
    job(*inputs, given.folder, given.every).awaitTermination()


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """Run a predefined query over a directory of Parquet tables."""
    queries = discover_queries()
    if given.name not in queries:
        raise OrderloomError(
            f"there is no query {given.name}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[given.name](spark, given.tables)
    if given.output:
        result.write.parquet(_require_new_folder(spark, given.output))
    else:
        result.show()


def _run_folders(spark: SparkSession, given: Arguments) -> None:
    """List an output's current data directories for use by external tools."""
    store = TableStore(spark, given.output)
    current_folders = [
        folder for table in store.tables() for folder in store.segments(table)
    ]
    for folder in store.obsolete_folders() if given.obsolete else current_folders:
        print(folder)


def _require_new_folder(spark: SparkSession, path: str) -> str:
    if filesystem.exists(spark, path):
        raise OrderloomError(f"{path} exists; choose a new folder")
    return path


def _sources_from_args(given: Arguments) -> OrderSources:
    if given.jdbc_url:
        options = (
            json.loads(given.jdbc_options.read_text()) if given.jdbc_options else {}
        )
        partitioning = Partitioning(given.split_on, given.connections)
        sources = OrderSources.from_database(
            Database(given.jdbc_url, options), *given.jdbc_tables, partitioning
        )
    elif given.tables:
        sources = OrderSources.from_tables(given.tables)
    else:
        raise OrderloomError("this job needs --tables or --jdbc-url")
    if given.workbooks:
        rejects_path = filesystem.join(given.folder, "rejected_workbooks")
        sources = replace(sources, sheet=workbook_source(given.workbooks, rejects_path))
    return sources


def _selection_from_args(given: Arguments) -> ReportFilter:
    return ReportFilter(given.start, given.end, given.status)


def _source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables", help="folder with the inputs as Parquet tables"
    )
    source_group.add_argument("--jdbc-url", help="address of the SQL database")
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )
    parser.add_argument(
        "--jdbc-tables",
        nargs=3,
        metavar=("CUSTOMERS", "EMPLOYEES", "ORDERS"),
        default=("Customers", "Employees", "Orders"),
        help="the three tables, or aliased subqueries in their place",
    )
    parser.add_argument(
        "--split-on",
        default=ORDER_PARTITIONING.column,
        help="integer column by which to split the orders",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=ORDER_PARTITIONING.connections,
        help="parallel reads of orders",
    )
    parser.add_argument(
        "--workbooks", help="XLSX file, or folder of them, with the recent orders"
    )
    return parser


def _selection_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--start", type=date.fromisoformat, help="first day, as yyyy-mm-dd"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="last day, as yyyy-mm-dd"
    )
    parser.add_argument(
        "--status", choices=(schema.ALL_STATUSES, schema.DELIVERED, schema.UNDELIVERED)
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        positionals: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for arg_name in positionals.split():
            subparser.add_argument(arg_name, metavar=arg_name.upper())
        return subparser

    build_group = add_command(
        "build", _run_build, "folder", _source_options()
    ).add_mutually_exclusive_group()
    build_group.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    build_group.add_argument(
        "--resume",
        action="store_true",
        help="run only what an earlier run left unfinished",
    )
    add_command("backfill", _run_backfill, "folder", _source_options()).add_argument(
        "--year", type=int, required=True
    )
    add_command("transform", _run_transform, "csv_files staging rejects")
    add_command("load", _run_load, "staging mart").add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    add_command("publish", _run_publish, "staging folder")
    release = add_command("release", _run_release, "staging mart holding")
    release.add_argument(
        "--share",
        type=float,
        default=MIN_VOLUME_RATIO,
        help="part of its orders a month must keep",
    )
    add_command("star", _run_star, "staging folder").add_argument(
        "--load-id", required=True, help="loaded only once"
    )
    add_command("report", _run_report, "mart folder", _selection_options())
    export = add_command("export", _run_export, "mart folder", _selection_options())
    export.add_argument(
        "--single-file",
        action="store_true",
        help="write one file; for small selections only",
    )
    stream = add_command("stream", _run_stream, "inbox folder", _source_options())
    stream.add_argument("--job", choices=STREAMS, required=True)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="files per batch")
    stream.add_argument(
        "--sheet-inbox",
        help="where worksheet rows arrive for live-mart, whose INBOX gets the changes",
    )
    query = add_command("query", _run_query, "name tables")
    query.add_argument("--output", help="write Parquet to this new folder")
    query.epilog = "\n".join(
        f"{name}: {func.__doc__.splitlines()[0]}"
        for name, func in discover_queries().items()
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    folders = add_command("folders", _run_folders, "output")
    folders.add_argument(
        "--obsolete", action="store_true", help="list those of earlier runs instead"
    )
    return parser
