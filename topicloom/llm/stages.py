"""Multi-stage document pipelines that resume from the last completed stage after an interruption.

Each stage attempt writes its table to a new path, then publishes a small report that points to it. A stage is
therefore only marked complete once its table is fully written, and nothing is ever overwritten or moved.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.storage import stored
from topicloom.runtime import materialize_with_metrics
from topicloom.sources import files
from topicloom.sources.parallelism import spread

log = logging.getLogger(__name__)

PLAN_FILE = "plan.json"

# Takes the Spark session, the previous stage's output documents and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageReport(NamedTuple):
    """Output metadata for a completed stage: its Parquet ``table`` path, row count and text size in bytes."""

    stage: str
    table: str
    n_rows: int
    n_bytes: int


def _hash_file_listing(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash the path, size and modification time of every file under ``paths`` without opening any of them."""
    listing = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _register_or_validate_run(
    spark: SparkSession, run_dir: str, stage_names: list[str], input_paths: list[str]
) -> None:
    """Write the run plan to ``run_dir``, or validate that the existing plan matches this run."""
    for path in input_paths:
        require(files.exists(spark, path), f"{path} does not exist")
        require(
            not files.paths_overlap(spark, run_dir, path),
            f"the output {run_dir} overlaps {path}",
        )
    plan = {"stages": stage_names, "inputs": _hash_file_listing(spark, input_paths)}
    path = f"{run_dir}/{PLAN_FILE}"
    if not files.exists(spark, path):
        files.publish_json(spark, path, plan)
    require(
        files.read_json(spark, path) == plan,
        f"{run_dir} holds a run with other stages or inputs",
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    run_dir: str,
    extra_tables: Sequence[str] = (),
) -> list[StageReport]:
    """Run the named stages on the ``documents`` table in ``data_dir``. The last report points to the final output.

    Stages already completed in ``run_dir`` are skipped. The directory is rejected if the stage names, the document
    files or the files of the ``extra_tables`` that the stages read have changed since its run started.
    """
    input_paths = [
        f"{data_dir}/{table}.parquet" for table in ("documents", *extra_tables)
    ]
    _register_or_validate_run(spark, run_dir, [name for name, _ in stages], input_paths)
    reports: list[StageReport] = []
    for stage_no, (name, stage) in enumerate(stages, 1):
        prefix = f"{files.qualify_path(spark, run_dir)}/{stage_no}-{name}"
        if not files.exists(spark, f"{prefix}.json"):
            output_df = stage(
                spark,
                spread(
                    spark.read.parquet(reports[-1].table if reports else input_paths[0])
                ),
                data_dir,
            )
            output_path = f"{prefix}-{uuid.uuid4().hex[:12]}"
            _, metrics = materialize_with_metrics(
                output_df,
                partial(stored, path=output_path),
                n_rows=F.count("*"),
                n_bytes=F.sum(F.octet_length("text")),
            )
            files.publish_json(
                spark,
                f"{prefix}.json",
                StageReport(name, output_path, **metrics)._asdict(),
            )
        reports.append(StageReport(**files.read_json(spark, f"{prefix}.json")))
        log.info("finished %s", reports[-1])
    return reports
