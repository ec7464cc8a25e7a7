"""Find the topics of a folder tree of text files, each of which is one document."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace

from topicloom.cli.common import run_command, managed_spark_session
from topicloom.errors import require
from topicloom.plans.whole_files import (
    BATCHES_PER_PASS,
    FILE_SETTINGS,
    WORDS_PER_TOPIC,
    find_file_topics,
)
from topicloom.sources.files import validate_paths
from topicloom.sources.text_files import read_whole_files
from topicloom.sources.text_formats import format_topic_listings


def _find_topics(options: argparse.Namespace) -> None:
    require(options.batches_per_pass > 0, "batches_per_pass must be positive")
    schedule = {
        "max_iterations": options.passes,
        "batch_fraction": 1 / options.batches_per_pass,
    }
    settings = replace(FILE_SETTINGS, k=options.k, seed=options.seed, **schedule)
    with managed_spark_session("topicloom files") as spark:
        validate_paths(spark, [options.input_dir], [options.listing_dir])
        files = read_whole_files(spark, options.input_dir, options.skip_hidden)
        top_terms = find_file_topics(
            files, options.listing_dir, settings, options.words_per_topic
        )
        for topic in (
            format_topic_listings(top_terms).orderBy("topic").toLocalIterator()
        ):
            print(topic.listing)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``topicloom-files`` CLI."""
    parser = argparse.ArgumentParser(
        prog="topicloom-files", description=__doc__, allow_abbrev=False
    )
    parser.set_defaults(command=_find_topics)
    parser.add_argument(
        "--input-dir", required=True, help="a folder tree, or a single file"
    )
    parser.add_argument(
        "--listing-dir",
        required=True,
        help="gets one line per topic, replacing an earlier listing",
    )
    parser.add_argument(
        "--skip-hidden",
        action="store_true",
        help="leave out names that start with _ or a dot",
    )
    for option, default, help_text in (
        ("--k", FILE_SETTINGS.k, "number of topics"),
        ("--passes", FILE_SETTINGS.max_iterations, "how often every file is seen"),
        (
            "--batches-per-pass",
            BATCHES_PER_PASS,
            "number of mini-batches that the files are dealt into",
        ),
        ("--words-per-topic", WORDS_PER_TOPIC, "number of top words"),
        ("--seed", FILE_SETTINGS.seed, "fixes the random draws"),
    ):
        parser.add_argument(
            option, type=int, default=default, help=f"{help_text} (default: {default})"
        )
    run_command(parser, argv)
