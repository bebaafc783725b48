"""Command-line interface: one subcommand per schedulable job, plus the built-in queries."""

import argparse
import csv
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.plans.catalog import METRIC_SPECS, Results
from skytally.plans.catch_up import CatchUpJob
from skytally.plans.compaction import CompactedHistory
from skytally.plans.etl import run_flight_etl
from skytally.plans.history import RUN, IndicatorHistory
from skytally.plans.publish import Publisher
from skytally.plans.release import Release
from skytally.runtime import files
from skytally.schemas import ARRIVAL_FIELDS, FEED_FIELDS, build_schema
from skytally.session import build_session
from skytally.sources.feed import read_feed_lines, read_flights
from skytally.sources.legacy_archive import (
    import_legacy_archive,
    with_archived_row_counts,
)
from skytally.sources.lookups import Lookups
from skytally.storage.database import Database

_QUERY_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "analytics",
    "network",
    "models",
)
_LOOKUP_FILES = ("airports", "planes", "airlines")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    return args.run(spark or build_session(args.master), args) or 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"skytally.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    query = discover_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result = query(
        spark, args.data, **({"output": args.output} if accepts_output else {})
    )
    if args.output:
        result.write.parquet(f"{args.output}/results/{args.name}", mode="overwrite")
    else:
        _print_tsv(result)


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive one snapshot and write its seven indicators."""
    inputs = (args.flights, args.airports, args.planes, args.airlines)
    outputs = (args.raw_zone, args.indicators)
    _print_results(
        run_flight_etl(
            spark, *inputs, *outputs, _flight_schema(args), args.format, args.at
        )
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update ROOT/history with the records received since the last pass."""
    flights = read_flights(spark, args.flights, _flight_schema(args))
    job = CatchUpJob(spark, args.root, flights.schema)
    job.run_pass(
        flights, _load_lookups(spark, args), args.pass_no, args.received_before
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute indicators from delivered feed lines and write them to staging."""
    lines = read_feed_lines(spark, args.feed_lines)
    _build_release(spark, args).stage_delivery(lines, _load_lookups(spark, args))


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the staged runs. Exit with status 1 if any run is blocked from release."""
    failures = _build_release(spark, args).check().filter("n_failures > 0")
    _print_tsv(failures.orderBy("run_passes", RUN))
    return 0 if failures.filter("NOT run_passes").isEmpty() else 1


def _promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the staged runs that passed validation to production."""
    _build_release(spark, args).promote(
        IndicatorHistory(spark, args.production, _flight_schema(args))
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored history, or selected days, to a database."""
    history = _open_history(spark, args)
    publisher = Publisher(Database(spark, args.url), _flight_schema(args))
    publisher.publish(history.read(args.day), history.runs.read(args.day))


def _at(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export the stored indicators for one UTC hour."""
    results = _open_history(spark, args).at(args.day, args.hour)
    if not args.output:
        _print_results(results)
        return
    for name, df in results.items():
        df.write.parquet(f"{args.output}/{name}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a date range of the text archive into deduplicated Parquet."""
    history = CompactedHistory(spark, args.target, _flight_schema(args))
    history.compact(_require_path(spark, args.raw_zone), args.first_day, args.last_day)


def _import_legacy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a legacy archive into the raw zone and report guessed dates and count mismatches."""
    archive = _require_path(spark, args.archive)
    report = import_legacy_archive(spark, archive, args.raw_zone, args.time_zone)
    reconciliation = with_archived_row_counts(report, args.raw_zone)
    if args.output:
        reconciliation.write.parquet(args.output)
    _print_tsv(reconciliation.filter("dated_by = 'guess' OR n_archived != n_rows"))


def _feed_schema(args: argparse.Namespace) -> StructType:
    extra_fields = [StructType.fromDDL(args.extra_fields)] if args.extra_fields else []
    return build_schema(FEED_FIELDS, *extra_fields)


def _flight_schema(args: argparse.Namespace) -> StructType:
    return build_schema(ARRIVAL_FIELDS, _feed_schema(args))


def _build_release(spark: SparkSession, args: argparse.Namespace) -> Release:
    return Release(spark, args.staging, _feed_schema(args))


def _open_history(spark: SparkSession, args: argparse.Namespace) -> IndicatorHistory:
    return IndicatorHistory(
        spark, _require_path(spark, args.history), _flight_schema(args)
    )


def _require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or exit if it is missing. Missing tables read as empty, hiding typos."""
    if not files.exists(spark, path):
        raise SystemExit(f"{path} does not exist")
    return path


def _load_lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    return Lookups.from_files(spark, args.airports, args.planes, args.airlines)


def _print_results(results: Results) -> None:
    for name, df in results.items():
        print(name)
        _print_tsv(df.orderBy(*METRIC_SPECS[name].report_order()))


def _print_tsv(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(
        df.selectExpr(*[f"string(`{name}`)" for name in df.columns]).toLocalIterator()
    )
    print()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Air traffic analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--extra-fields", help='further feed fields, such as "receiver STRING"'
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Callable, *required_options: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser.add_argument

    add_arg = add_command("query", _query, "data")
    add_arg("name", choices=discover_queries(), metavar="NAME")
    add_arg(
        "--output", help="keep the query's tables here, and its result in results/NAME"
    )

    add_arg = add_command(
        "etl", _etl, "flights", *_LOOKUP_FILES, "raw-zone", "indicators"
    )
    add_arg("--format", default="parquet", choices=("parquet", "json", "orc"))
    add_arg(
        "--at",
        type=datetime.fromisoformat,
        help="capture time of records that carry none",
    )

    add_arg = add_command("catch-up", _catch_up, "flights", *_LOOKUP_FILES, "root")
    add_arg("--pass-no", type=int, required=True)
    add_arg("--received-before", type=datetime.fromisoformat)

    add_command("stage", _stage, "feed-lines", *_LOOKUP_FILES, "staging")
    add_command("check", _check, "staging")
    add_command("promote", _promote, "staging", "production")

    add_arg = add_command("publish", _publish, "history", "url")
    add_arg("--day", type=date.fromisoformat, action="append")

    add_arg = add_command("at", _at, "history")
    add_arg("--day", type=date.fromisoformat, required=True)
    add_arg("--hour", type=int, choices=range(24), metavar="HOUR", required=True)
    add_arg("--output", help="a new folder for one Parquet table per indicator")

    add_arg = add_command("compact", _compact, "raw-zone", "target")
    add_arg("--first-day", type=date.fromisoformat)
    add_arg("--last-day", type=date.fromisoformat)

    add_arg = add_command("import-legacy", _import_legacy, "archive", "raw-zone")
    add_arg(
        "--time-zone",
        default="UTC",
        help="the zone of the machine that wrote the archive",
    )
    add_arg("--output", help="a new folder for the report on all captures, as Parquet")
    return parser
