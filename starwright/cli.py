"""Command-line interface to list and run jobs, and to inspect or compact published tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from starwright.catalog import JOBS, JOBS_BY_TOPIC
from starwright.errors import StarwrightError
from starwright.operators.incremental import compact
from starwright.session import get_or_create_session
from starwright.sources.scratch import scratch_scope
from starwright.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. On a failed check or an invalid path, print the error and exit with status 1."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        with scratch_scope():
            arguments.command(parser, arguments)
    except (StarwrightError, AnalysisException) as error:
        parser.exit(1, f"starwright: {error}\n")


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def writes_tables(job: Callable) -> bool:
    """Return whether a job publishes tables to an output directory."""
    return "output" in inspect.signature(job).parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starwright", description="Audit, remodel and load a data warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_cmd = commands.add_parser(
        "run", help="run a job and print the start of its result"
    )
    run_cmd.set_defaults(command=_run)
    run_cmd.add_argument("job", help="a name from 'starwright list'")
    run_cmd.add_argument("--source", required=True, help="folder of the staging tables")
    run_cmd.add_argument(
        "--output", help="folder to publish to; required for jobs that write tables"
    )
    run_cmd.add_argument(
        "--result", help="new folder in which to save the whole result as Parquet"
    )

    show_cmd = commands.add_parser(
        "show", help="list the tables of an output folder, or print the start of one"
    )
    show_cmd.set_defaults(command=_show)
    show_cmd.add_argument("output", help="folder that a job has published to")
    show_cmd.add_argument("table", nargs="?")
    show_cmd.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that no table uses any more",
    )

    compact_cmd = commands.add_parser(
        "compact",
        help="fold appended files and amendments into the tables of an output folder",
    )
    compact_cmd.set_defaults(command=_compact)
    compact_cmd.add_argument("output", help="folder that a job has published to")
    compact_cmd.add_argument("tables", nargs="*", help="default: all")

    for command in (run_cmd, show_cmd):
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: 20)"
        )
    for command in (run_cmd, show_cmd, compact_cmd):
        command.add_argument(
            "--master", help="Spark master, if not started by spark-submit"
        )
    return parser


def _list(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__ + '*' * writes_tables(job):28}{summary(job)}")
    print("* needs --output")


def _run(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    job = JOBS.get(arguments.job)
    if job is None:
        parser.error(f"there is no job {arguments.job}; see 'starwright list'")
    if writes_tables(job) and not arguments.output:
        parser.error(f"{arguments.job} writes tables and needs --output")
    if arguments.output and not writes_tables(job):
        parser.error(
            f"{arguments.job} writes no tables; use --result to save what it returns"
        )
    spark = get_or_create_session(arguments.master)
    result = (
        job(spark, arguments.source, arguments.output)
        if arguments.output
        else job(spark, arguments.source)
    )
    if arguments.result:
        result.write.parquet(arguments.result)
        result = spark.read.parquet(arguments.result)
    _print_rows(result, arguments)


def _show(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    store = Store(get_or_create_session(arguments.master), arguments.output)
    if arguments.superseded:
        for path in store.superseded_paths():
            print(path)
    elif arguments.table:
        _print_rows(store.read(arguments.table), arguments)
    else:
        print("\n".join(store.tables) or f"Nothing is published in {store.path}")


def _compact(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    tables = compact(
        Store(get_or_create_session(arguments.master), arguments.output),
        arguments.tables,
    )
    print(f"Compacted {', '.join(tables)}" if tables else "Nothing to compact")


def _print_rows(df: DataFrame, arguments: argparse.Namespace) -> None:
    df.show(arguments.rows, truncate=60)
