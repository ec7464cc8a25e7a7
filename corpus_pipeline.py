"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the data directory. Documents are projected to
``COLUMNS`` to avoid name collisions with extra columns; missing columns are filled with null. Every stage accepts
nulls in any column and texts of any length, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cli.common import run_command, managed_spark_session
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.line_dedup import remove_repeated_lines
from topicloom.llm.mixing import mix_sources, weight_round_robin
from topicloom.llm.quality import score_quality
from topicloom.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, quality_model, read_table
from topicloom.llm.simhash import drop_near_duplicates
from topicloom.llm.stages import run_stages
from topicloom.runtime import new_run_dir

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Input tables that the stages read in addition to the documents.
TABLES = ("labels", "benchmark")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    columns = {
        name: F.col(name) if name in docs.columns else F.lit(None) for name in COLUMNS
    }
    return docs.select(
        *(column.cast(COLUMNS[name]).alias(name) for name, column in columns.items())
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_QUALITY`` under the model trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    scored_df = score_quality(
        _select_document_columns(docs), quality_model(spark, sf_dir)
    )
    return _select_document_columns(scored_df.filter(F.col("score") >= MIN_QUALITY))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars`` for modified documents.

    Matching uses only edit similarity, so a copy with a small edit in every line is removed entirely.
    Documents that become blank are dropped; those that were already null or blank are kept. Duplicate rows
    retain the same lines.
    """
    is_modified = F.size("removed_lines") > 0
    deduped_df = remove_repeated_lines(_select_document_columns(docs)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    return _select_document_columns(
        deduped_df.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts with no words form a single group."""
    return drop_near_duplicates(_select_document_columns(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word n-gram from a benchmark item. Null texts and texts with no words are kept."""
    contamination_df = find_contamination(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _select_document_columns(contamination_df.filter(F.col("n_hit") == 0))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning one row per document copy with its ``copy_no`` and sampling statistics.

    Null is treated as a separate source. Duplicate rows get the same number of copies.
    """
    return mix_sources(
        _select_document_columns(docs), weight_round_robin(SOURCE_WEIGHTS)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    reports = run_stages(spark, STAGES, sf_dir, new_run_dir(spark, "pipeline"), TABLES)
    return spark.read.parquet(reports[-1].table)


def _run_pipeline(options: argparse.Namespace) -> None:
    with managed_spark_session("topicloom corpus pipeline") as spark:
        for report in run_stages(
            spark, STAGES, options.data_dir, options.run_dir, TABLES
        ):
            print(
                f"{report.stage}: {report.n_rows} rows with {report.n_bytes} bytes of text in {report.table}"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        prog="corpus_pipeline.py",
        description=__doc__.splitlines()[0],
        allow_abbrev=False,
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--run-dir",
        required=True,
        help="gets each stage's table; name it again to go on after a stop",
    )
    parser.set_defaults(command=_run_pipeline)
    run_command(parser, argv)


if __name__ == "__main__":
    main()
