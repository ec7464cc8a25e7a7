"""Run one of the ready-made jobs and reports over a data folder, and write its result as a Parquet table."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicloom.cli.common import run_command, managed_spark_session
from topicloom.queries import arrivals, corpus, models, scoring, training, vocabulary
from topicloom.sources.files import validate_paths, overwrite_table

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`topicloom.queries`, keyed by name."""
    return {
        name: function
        for module in (corpus, vocabulary, training, scoring, models, arrivals)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _write_result(options: argparse.Namespace) -> None:
    with managed_spark_session(f"topicloom {options.query}") as spark:
        validate_paths(spark, [options.data_dir], [options.output_dir])
        overwrite_table(options.function(spark, options.data_dir), options.output_dir)


def build_query_parser(
    prog: str, description: str, queries: Mapping[str, Query]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query, using each query's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog=prog, description=description, allow_abbrev=False
    )
    parser.set_defaults(command=_write_result)
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, function in queries.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=docstring, allow_abbrev=False
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the tables"
        )
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="the result, which replaces an earlier one",
        )
        subparser.set_defaults(function=function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``topicloom-query`` CLI."""
    run_command(
        build_query_parser("topicloom-query", __doc__, discover_queries()), argv
    )
