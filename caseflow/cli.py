"""Enrich event logs and find what goes with an outcome."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caseflow.config import ConfigError, RunConfig
from caseflow.operators.cohorts import EmptyCohortError, run_sql
from caseflow.operators.quality import KeyAlignmentError
from caseflow.plans.analysis import read_reduced_table, results_store, run_analysis
from caseflow.plans.export import export_cases
from caseflow.plans.feeds import refresh_snapshot
from caseflow.plans.snapshots import (
    LoadedSnapshot,
    Snapshot,
    InvalidEventTimesError,
    load_or_build,
)
from caseflow.runtime import build_session
from caseflow.sources.configured import open_source
from caseflow.sources.csv_tables import write_csv
from caseflow.sources.database import import_source
from caseflow.sources.mock import generate_seed_rows
from caseflow.sources.store import TableStore

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    debug = "config" in arguments and arguments.config.debug
    logging.getLogger("caseflow").setLevel(logging.DEBUG if debug else logging.INFO)
    try:
        arguments.command(SparkSession.getActiveSession() or build_session(), arguments)
    except (
        ConfigError,
        EmptyCohortError,
        KeyAlignmentError,
        InvalidEventTimesError,
    ) as error:
        parser.exit(1, f"caseflow: {error}\n")


def _run_analysis(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the configured analysis on the day's snapshot, and store its results."""
    report = run_analysis(
        spark, arguments.config, arguments.store, arguments.day, arguments.data
    )
    _write_or_show(report.models)
    _write_or_show(report.coefficients)


def _matrix(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Deliver the features that survived the day's stored analysis of one target, as a wide table."""
    store = results_store(
        Snapshot(spark, arguments.store, arguments.config, arguments.day)
    )
    _write_or_show(read_reduced_table(store, arguments.target), arguments.output)


def _run_snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build the day's snapshot unless it is complete, and describe its columns."""
    _write_or_show(_load_or_build_log(spark, arguments).snapshot.describe())


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run SQL over the snapshot's cases p and events t."""
    parameters = dict(pair.split("=", 1) for pair in arguments.parameter)
    _write_or_show(
        run_sql(
            _load_or_build_log(spark, arguments).log, arguments.statement, parameters
        ),
        arguments.output,
    )


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export the snapshot's cases as CSV files, and print their folder."""
    log = _load_or_build_log(spark, arguments).log
    print(export_cases(log.cases, log.spec, arguments.output))


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply a case feed and an event feed to the day's snapshot."""
    snapshot = _load_or_build_log(spark, arguments).snapshot
    load_source = partial(open_source, spark, arguments.config, arguments.data)
    case_feed = spark.read.parquet(arguments.case_feed)
    event_feed = spark.read.parquet(arguments.event_feed)
    refresh_snapshot(snapshot, load_source, case_feed, event_feed, arguments.event_id)


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Copy the configured database tables into a store."""
    import_source(arguments.config, TableStore(spark, arguments.store))


def _write_mock_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write seeded CSV files for mock mode."""
    write_csv(
        generate_seed_rows(
            spark.range(arguments.rows), arguments.seed, arguments.base_time
        ),
        arguments.output,
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a ready-made query, such as mining.trace_variants."""
    query = pkgutil.resolve_name(f"caseflow.queries.{arguments.name}")
    _write_or_show(query(spark, arguments.data), arguments.output)


def _load_or_build_log(
    spark: SparkSession, arguments: argparse.Namespace
) -> LoadedSnapshot:
    load_source = partial(open_source, spark, arguments.config, arguments.data)
    return load_or_build(
        spark, arguments.config, arguments.store, arguments.day, load_source
    )


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _load_config(path: str) -> RunConfig:
    try:
        return RunConfig.parse(Path(path).read_text(encoding="utf-8"))
    except (ConfigError, OSError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "config", type=_load_config, help="the JSON configuration file"
    )
    store_args.add_argument(
        "--store", required=True, help="the folder for stored tables and the run log"
    )
    snapshot_args = argparse.ArgumentParser(add_help=False, parents=[store_args])
    snapshot_args.add_argument(
        "--data", help="the folder of source tables, or of CSV files in mock mode"
    )
    snapshot_args.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="the snapshot's day",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing some",
    )

    add_command("analyse", _run_analysis, snapshot_args)
    add_command("matrix", _matrix, snapshot_args, output_args).add_argument(
        "target", help="the label of one of the targets"
    )
    add_command("snapshot", _run_snapshot, snapshot_args)
    sql_parser = add_command("sql", _run_sql, snapshot_args, output_args)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--parameter", action="append", default=[], metavar="NAME=TEXT"
    )
    add_command("export", _run_export, snapshot_args).add_argument(
        "--output", required=True, help="the folder of exports"
    )
    refresh_parser = add_command("refresh", _run_refresh, snapshot_args)
    refresh_parser.add_argument(
        "--case-feed", required=True, help="a Parquet table of case deliveries"
    )
    refresh_parser.add_argument(
        "--event-feed", required=True, help="a Parquet table of event deliveries"
    )
    refresh_parser.add_argument(
        "--event-id", default="event_id", help="the column that identifies an event"
    )
    add_command("import", _run_import, store_args)
    mock_parser = add_command("mock-files", _write_mock_files)
    mock_parser.add_argument("output", help="the folder to add the files to")
    mock_parser.add_argument("--rows", type=int, default=240_000)
    mock_parser.add_argument("--seed", type=int, default=42)
    mock_parser.add_argument(
        "--base-time", type=float, default=1.68e9, help="in seconds since 1970"
    )
    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument(
        "name", help="a module of caseflow.queries and one of its functions"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of source tables"
    )
    return parser
