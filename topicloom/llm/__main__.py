"""Apply one training-data operator to a data folder, and write its report as a Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from topicloom.cli.common import run_command
from topicloom.cli.query import build_query_parser
from topicloom.llm import queries

REPORTS = (
    queries.secret_scan,
    queries.personal_data,
    queries.quality_scores,
    queries.simhash_groups,
    queries.fuzzy_line_dedup,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.token_counts,
    queries.source_mix,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    run_command(
        build_query_parser(
            "python -m topicloom.llm",
            __doc__,
            {report.__name__: report for report in REPORTS},
        ),
        argv,
    )


if __name__ == "__main__":
    main()
