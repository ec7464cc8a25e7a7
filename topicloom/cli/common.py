"""Shared CLI helpers for Spark sessions, logging, exit codes and printing topics."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from topicloom.errors import SettingsError, TopicloomError

EXIT_FAILURE = 1
EXIT_USAGE_ERROR = 2


def managed_spark_session(app_name: str) -> AbstractContextManager[SparkSession]:
    """Return a context manager that reuses the active Spark session, or provides a new one and stops it on exit."""
    try:
        return nullcontext(SparkSession.active())
    except PySparkRuntimeError:
        return SparkSession.builder.appName(app_name).getOrCreate()


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` and run the selected ``command``. User errors exit with a message instead of a traceback."""
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except TopicloomError as error:
        parser.exit(
            EXIT_USAGE_ERROR if isinstance(error, SettingsError) else EXIT_FAILURE,
            f"{parser.prog}: error: {error}\n",
        )


def print_topics(top_terms: DataFrame) -> None:
    """Print a ``TOPIC i`` header for each topic, followed by its terms and weights in rank order."""
    for row in top_terms.orderBy("topic", "rank").toLocalIterator():
        if row.rank == 1:
            print(f"\nTOPIC {row.topic}")
        print(f"{row.term}\t{row.weight}")
