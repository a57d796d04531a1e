"""Command-line interface. Failures exit with a traceback and a non-zero status."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

import loanlens
from loanlens.plans.stages.extracts import Extracts
from loanlens.plans.stages.jobs import read_published_book
from loanlens.plans.stages.restore import restore_snapshot
from loanlens.plans.stages.run import Stage, onboard, run_all, run_stage
from loanlens.plans.stages.workspace import Workspace
from loanlens.registry import all_queries
from loanlens.session import session_builder
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.tables import JdbcTables, ParquetTables
from loanlens.streaming.ingest import ingest_loan_files

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _database(spark: SparkSession, arguments: argparse.Namespace) -> JdbcTables | None:
    if arguments.jdbc_options is None:
        return None
    return JdbcTables(
        spark, arguments.jdbc_schema, json.loads(arguments.jdbc_options.read_text())
    )


def _run(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    tables = _database(spark, arguments)
    run_time = arguments.run_time
    logger.info("Run time: %s", run_time.isoformat(timespec="seconds"))
    if arguments.stage:
        stage = Stage[arguments.stage.upper()]
        workspace = Workspace(spark, arguments.output_dir, tables)
        with temporary_tables(spark) as store:
            extracts = Extracts.of_raw_zone(workspace, arguments.input_dir, store)
            run_stage(stage, extracts, workspace, run_time)
    else:
        outputs_df = run_all(
            spark, arguments.input_dir, arguments.output_dir, run_time, tables
        )
        outputs_df.orderBy("stage_no", "output_name").show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def _onboard(arguments: argparse.Namespace) -> None:
    workspace = Workspace(_get_spark_session(), arguments.output_dir)
    with temporary_tables(workspace.spark) as store:
        extracts = Extracts.of_files(workspace, dict(arguments.datasets), store)
        results_df = onboard(extracts, workspace, datetime.now(UTC))
    results_df.filter("NOT success").orderBy(results_df.columns[:3]).show(
        _MAX_DISPLAY_ROWS, truncate=60
    )


def _named_path(argument: str) -> tuple[str, str]:
    name, separator, path = argument.partition("=")
    if not (name and separator and path):
        raise argparse.ArgumentTypeError(f"{argument!r} is not NAME=PATH")
    return name, path


def _ingest(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    loan_book = read_published_book(
        Workspace(spark, arguments.output_dir, _database(spark, arguments))
    )
    arrivals_dir = f"{arguments.output_dir}/arrivals"
    marts = ParquetTables(spark, f"{arrivals_dir}/tables")
    records_df = ingest_loan_files(
        spark, arguments.landing_dir, arrivals_dir, loan_book, marts
    )
    print(f"{records_df.count()} records stored")


def _restore(arguments: argparse.Namespace) -> None:
    restore_snapshot(_get_spark_session(), arguments.snapshot_dir, arguments.output_dir)


def _query(arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.name]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{arguments.name} takes no --output-dir")
    result_df = query(_get_spark_session(), arguments.snapshot_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanlens", description=loanlens.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file of Spark JDBC options"
    )
    jdbc_parser.add_argument(
        "--jdbc-schema", default="loans", help="schema of the published tables"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[jdbc_parser], help="take raw files through the stages"
    )
    run_parser.add_argument("input_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--stage", choices=[stage.name.lower() for stage in Stage], help="only this"
    )
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="identifies the run; give a stopped run's time to resume it",
    )
    run_parser.set_defaults(command=_run)

    onboard_parser = subparsers.add_parser(
        "onboard", help="catalog, profile and check any CSV datasets"
    )
    onboard_parser.add_argument("output_dir")
    onboard_parser.add_argument(
        "datasets", nargs="+", type=_named_path, metavar="NAME=PATH"
    )
    onboard_parser.set_defaults(command=_onboard)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[jdbc_parser], help="take in new loan files"
    )
    ingest_parser.add_argument("landing_dir")
    ingest_parser.add_argument("output_dir", help="the output folder of an earlier run")
    ingest_parser.set_defaults(command=_ingest)

    restore_parser = subparsers.add_parser(
        "restore", help="turn a snapshot into a folder to run on"
    )
    restore_parser.add_argument("snapshot_dir")
    restore_parser.add_argument("output_dir")
    restore_parser.set_defaults(command=_restore)

    query_parser = subparsers.add_parser("query", help="run one query over a snapshot")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("snapshot_dir")
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--output-dir", help="where a query that keeps tables or state puts them"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(loanlens.__name__).setLevel(logging.INFO)
    arguments.command(arguments)
