"""Operate a warehouse of property sales. The exit status is 1 if a file or a data test fails."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedflow.functions.dates import to_naive_utc, utc_now
from deedflow.operators.checks import Check, ChecksFailed
from deedflow.plans.directory import discover_queries
from deedflow.schemas import ANNUAL, AUDIT_UPDATE_SCHEMA, MONTHLY, RAW_SCHEMA
from deedflow.session import build_session
from deedflow.sources.inputs import read_input
from deedflow.sources.landing import LandingFolder
from deedflow.streaming import loads
from deedflow.streaming.refresh import follow_archive
from deedflow.streaming.sinks import drain
from deedflow.warehouse.arrivals import delivery_from_file
from deedflow.warehouse.catalog import AUDIT_TABLE, RAW_TABLE, Warehouse
from deedflow.warehouse.data_tests import get_data_tests, run_data_tests
from deedflow.warehouse.loads import Load, LoadReport
from deedflow.warehouse.marts import rebuild_marts
from deedflow.warehouse.restatement import restate_years

_MAX_DISPLAY_ROWS = 200


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        return options.command(spark, options) or 0
    except ChecksFailed as failed:
        print(f"FAILED data tests, so the marts were not published: {failed}")
        return 1


def setup(spark: SparkSession, options: Namespace) -> None:
    """Create the layers, tables and views that are missing, and list them."""
    warehouse = _create_warehouse(spark, options)
    if options.seed:
        raw, audit = (
            read_input(spark, options.seed, name) for name in (RAW_TABLE, AUDIT_TABLE)
        )
        warehouse.seed(raw, audit)
    warehouse.summarise().show(truncate=False)


def describe(spark: SparkSession, options: Namespace) -> None:
    """List the columns of all tables and views."""
    _create_warehouse(spark, options).describe().show(_MAX_DISPLAY_ROWS, truncate=False)


def load_file(spark: SparkSession, options: Namespace) -> int:
    """Load one downloaded CSV file: the annual file of a year, or else a monthly change file."""
    delivery = delivery_from_file(spark, options.file, utc_now(), options.year)
    return _report_check_results(_create_load(spark, options).run(delivery))


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Load the new deliveries of a data folder."""
    load = _create_load(spark, options)
    deliveries = read_input(spark, options.data, "file_deliveries")
    lines = read_input(spark, options.data, "delivery_lines")
    if options.only == ANNUAL or options.year is not None:
        return _report_check_results(
            load.refresh_annual(deliveries, lines, options.year)
        )
    if options.only == MONTHLY:
        return _report_check_results(load.refresh_monthly(deliveries, lines))
    return _report_check_results(load.run(deliveries, lines))


def resume(spark: SparkSession, options: Namespace) -> int:
    """Finish a load that was stopped, and try the given failed files again."""
    return _report_check_results(_create_load(spark, options).retry(options.retry))


def reload(spark: SparkSession, options: Namespace) -> int:
    """Load a landed file once more: the annual file of a year, or any file by its name."""
    load = _create_load(spark, options)
    if options.year is not None:
        return _report_check_results(load.reload_year(options.year))
    return _report_check_results(load.reload_named(options.name))


def restate(spark: SparkSession, options: Namespace) -> int:
    """Replace whole years by the staged annual files of a data folder, and rebuild the marts."""
    warehouse = _create_warehouse(spark, options)
    rows = read_input(spark, options.data, "annual_rows")
    applied = restate_years(warehouse.raw, rows, options.now)
    if applied:
        rebuild_marts(
            warehouse, options.now, required_tests=_get_required_checks(options)
        )
    return _report_check_results(LoadReport(applied, {}))


def follow(spark: SparkSession, options: Namespace) -> int:
    """Stream the files that are new in a folder into the warehouse, audit them, and then stop."""
    load = _create_load(spark, options)
    if options.feed == "archive" and not options.together:
        return _report_check_results(follow_archive(load))
    warehouse, now = load.warehouse, options.now
    table = warehouse.audit if options.feed == "audit" else warehouse.raw

    def staged(schema: StructType) -> DataFrame:
        return spark.readStream.schema(schema).parquet(
            options.landing, recursiveFileLookup=True
        )

    match options.feed:
        case "archive":
            job = loads.merge_archive(load)
        case "changes":
            job = loads.merge_change_files(staged(RAW_SCHEMA), table, now)
        case "annual":
            job = loads.merge_annual_files(staged(RAW_SCHEMA), table, now)
        case "audit":
            job = loads.track_audit(staged(AUDIT_UPDATE_SCHEMA), table)
    # After a restore or truncation the folder is read again, and the table knows what it lacks.
    drain(
        spark,
        warehouse.root / f"checkpoints/{options.feed}-{table.current().generation}",
        job,
    )
    if options.feed == "audit":
        return 0
    if options.feed == "archive":
        return _report_check_results(load.resume())
    rejected = load.audit_streamed()
    return _report_check_results(LoadReport(load.publish(), rejected))


def build_marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the marts from the raw table."""
    warehouse = _create_warehouse(spark, options)
    rebuild_marts(
        warehouse, options.now, options.audit_id, _get_required_checks(options)
    )


def test(spark: SparkSession, options: Namespace) -> int:
    """Run the data tests on the published views and marts."""
    models = _create_warehouse(spark, options).published_models()
    report = run_data_tests(models, options.as_of or options.now.date())
    report.results.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if report.passed else 1


def back_up(spark: SparkSession, options: Namespace) -> None:
    """Keep the state of all tables under a label."""
    _create_warehouse(spark, options).back_up(options.label)


def restore(spark: SparkSession, options: Namespace) -> None:
    """Return all tables to a backup."""
    _create_warehouse(spark, options).restore(options.label)


def truncate(spark: SparkSession, options: Namespace) -> None:
    """Empty the raw, audit and mart tables."""
    _create_warehouse(spark, options).truncate()


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the data folders that no table or backup needs any more."""
    for folder in _create_warehouse(spark, options).unused_folders():
        print(folder)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query over a data folder; show its first rows, or store all of them as Parquet."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("--warehouse", required=True, help="root folder of the tables")
    stored.add_argument(
        "--prefix", default="", help="start of the layers' database names"
    )
    stored.add_argument(
        "--now", type=_moment, default=utc_now(), help="time of the run, in UTC"
    )
    stored.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="also read dates such as dd/MM/yyyy",
    )
    publishing = argparse.ArgumentParser(add_help=False, parents=[stored])
    publishing.add_argument(
        "--require-tests",
        action="store_true",
        help="publish only marts that pass the data tests",
    )
    reading = argparse.ArgumentParser(add_help=False, parents=[publishing])
    reading.add_argument(
        "--crlf", action="store_true", help="assume Windows line ends everywhere"
    )
    reading.add_argument(
        "--strip-bom", action="store_true", help="drop a file's byte order mark"
    )
    reading.add_argument(
        "--quoted-breaks", action="store_true", help="fields may hold line ends"
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[reading])
    loading.add_argument(
        "--landing", required=True, help="folder that keeps the landed files"
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=run)
        return added

    command(setup, stored).add_argument(
        "--seed", help="data folder with the first rows"
    )
    command(describe, stored)

    one_file = command(load_file, loading)
    one_file.add_argument("file")
    one_file.add_argument("--year", type=int)

    deliveries = command(refresh, loading)
    deliveries.add_argument("data")
    which = deliveries.add_mutually_exclusive_group()
    which.add_argument("--only", type=str.upper, choices=(ANNUAL, MONTHLY))
    which.add_argument("--year", type=int, help="only the annual file of this year")

    landed = command(reload, loading).add_mutually_exclusive_group(required=True)
    landed.add_argument("--year", type=int)
    landed.add_argument(
        "--name", help="a file's name, or its path within the landing folder"
    )

    command(restate, publishing).add_argument("data")

    ids = {"type": int, "nargs": "+", "default": [], "metavar": "AUDIT_ID"}
    command(resume, loading).add_argument("--retry", **ids)
    command(build_marts, publishing).add_argument(
        "--audit-id", help="files to mark LOADED", **ids
    )
    command(test, stored).add_argument("--as-of", type=date.fromisoformat)
    command(back_up, stored).add_argument("label")
    command(restore, stored).add_argument("label")
    command(truncate, stored)
    command(unused_folders, stored)

    stream = command(follow, reading)
    stream.add_argument("feed", choices=("archive", "changes", "annual", "audit"))
    stream.add_argument(
        "landing",
        metavar="folder",
        help="landing folder for `archive`, else a Parquet folder",
    )
    stream.add_argument(
        "--together",
        action="store_true",
        help="build the marts once for all archived files",
    )

    report = command(query)
    report.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    report.add_argument("data")
    report.add_argument("--output", help="new folder for the result")
    return parser


def _moment(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix, options.date_format)


def _create_load(spark: SparkSession, options: Namespace) -> Load:
    manner = (
        "\r\n" if options.crlf else None,
        options.strip_bom,
        options.quoted_breaks,
    )
    landing = LandingFolder(spark, options.landing, *manner)
    return Load(
        _create_warehouse(spark, options),
        landing,
        options.now,
        _get_required_checks(options),
    )


def _get_required_checks(options: Namespace) -> list[Check]:
    return get_data_tests(options.now.date()) if options.require_tests else []


def _report_check_results(report: LoadReport) -> int:
    for path in report.loaded:
        print(f"LOADED {path}")
    for path, reason in report.failed.items():
        print(f"FAILED {path}: {reason}")
    if not report.loaded and not report.failed:
        print("No new files.")
    return 1 if report.failed else 0
