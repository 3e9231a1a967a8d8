"""Command-line interface. Options and help text come from each job's signature and docstring."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from inkweave.jobs import books as book_jobs
from inkweave.jobs import exports, ingest, spam
from inkweave.jobs import friends as friend_jobs
from inkweave.jobs import search as search_jobs
from inkweave.jobs import streams as stream_jobs
from inkweave.plans.staging import temporary_stages
from inkweave.queries import books, feeds, friends, messages, search, streams
from inkweave.session import build_session
from inkweave.sources.store import TableStore

Command = Callable[..., DataFrame]


def collect_public_functions(*modules: ModuleType) -> dict[str, Command]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = collect_public_functions(
    book_jobs, search_jobs, friend_jobs, spam, ingest, exports, stream_jobs
)
QUERIES = collect_public_functions(books, search, friends, messages, streams, feeds)


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a named query on a data directory and save the result as a table of the same name."""
    with temporary_stages(spark):
        return (
            TableStore(spark, output)
            .commit({name: QUERIES[name](spark, data)})
            .read(name)
        )


def show_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Print the first rows of a table in an output directory."""
    return TableStore(spark, folder).read(table)


def export_table(
    spark: SparkSession, folder: str, table: str, output: str
) -> DataFrame:
    """Export the current snapshot of a stored table to a new directory as plain Parquet."""
    df = TableStore(spark, folder).read(table)
    df.write.parquet(output)
    return spark.read.schema(df.schema).parquet(output)


COMMANDS = {**JOBS, "query": run_query, "show": show_table, "export": export_table}


def _get_docstring_summary(function: Command) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if command is run_query and parameter.name == "name":
            parser.add_argument("name", choices=QUERIES, metavar="NAME")
        elif default is parameter.empty:
            parser.add_argument(option, required=True)
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        else:
            option_type = str if default is None else type(default)
            parser.add_argument(
                option, type=option_type, default=default, help=f"default: {default}"
            )
    parser.set_defaults(command=command)


def build_parser(jobs: Mapping[str, Command] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `jobs` (default: `COMMANDS`)."""
    parser = argparse.ArgumentParser(prog="inkweave")
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="result rows to print (default: 20)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in (jobs or COMMANDS).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_docstring_summary(command).replace("%", "%%"),
            description=inspect.getdoc(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if command is run_query:
            subparser.epilog = "\n".join(
                f"{key}: {_get_docstring_summary(query)}"
                for key, query in QUERIES.items()
            )
        _add_options(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Command] | None = None
) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    command, master, n_rows = (
        options.pop(name) for name in ("command", "master", "rows")
    )
    result = command(build_session(master), **options)
    if n_rows:
        result.show(n_rows, truncate=60)
