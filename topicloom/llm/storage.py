"""Materialize intermediate tables so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.joins import ENTRY_BYTES
from topicloom.runtime import (
    checkpoint,
    fits_broadcast,
    new_run_dir,
    materialize_with_metrics,
)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a Parquet table at an unused ``path``, or in the shared directory by default.

    Upstream shuffle files are not read again after the write, so Spark is told to clean them up immediately. A job
    then needs disk space for its largest step rather than for all steps. Spark can also split skewed join keys
    against a materialized table, which it cannot do when that side comes directly from an aggregation.
    """
    spark = frame.sparkSession
    path = path or new_run_dir(spark, "step")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` with :func:`stored` and return it with its row count."""
    table = stored(frame)
    return table, table.count()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size fits the broadcast budget."""
    row_bytes = F.octet_length(F.to_json(F.struct(*frame.columns))) + ENTRY_BYTES
    table, metrics = materialize_with_metrics(
        frame, checkpoint, n_bytes=F.sum(row_bytes)
    )
    return (
        F.broadcast(table)
        if fits_broadcast(frame.sparkSession, metrics["n_bytes"])
        else table
    )
