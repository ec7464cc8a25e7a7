"""Spark runtime helpers for shared storage, broadcast limits and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.errors import require
from topicloom.functions.blocks import Batches

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.topicloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
UNIX_SOCKETS_KEY = "spark.python.unix.domain.socket.enabled"
MAX_HELD_BYTES = 128 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Materializes a DataFrame as a checkpoint or table and returns a DataFrame that reads the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Uses ``fallback`` if the session has no checkpoint directory, then a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir or fallback
    if not shared_dir:
        require(
            is_local_mode(spark),
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share",
        )
        shared_dir = tempfile.mkdtemp(prefix="topicloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path for a run under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, materialize: Materializer, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass, avoiding a second scan."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    metrics = observation.get
    return materialized_df, {name: metrics.get(name) or 0 for name in aggregates}


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether a lookup table of this size is within the broadcast limit. Larger tables are joined instead."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _buffer_batches(batches: Batches, burst_bytes: int) -> Batches:
    """Yield batches unchanged, buffering about ``burst_bytes`` at a time. Buffers over ``BATCH_BYTES`` spill to disk."""
    batches = iter(batches)
    for first_batch in batches:
        with tempfile.SpooledTemporaryFile(BATCH_BYTES) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                n_bytes = 0
                for batch in chain([first_batch], batches):
                    writer.write_batch(batch)
                    n_bytes += batch.nbytes
                    if n_bytes >= burst_bytes:
                        break
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)


def map_batches(
    frame: DataFrame,
    work: Callable[[Batches], Batches],
    schema: StructType | str,
    held_bytes: int | None = None,
) -> DataFrame:
    """Run ``mapInArrow`` with bounded memory for a function whose output grows with its input.

    Rows can hold entire documents or document blocks, so this lowers the session's Arrow batch byte limit unless
    the user has configured one.

    By default, Spark communicates with Python over loopback TCP, which can deadlock on some Linux kernels when the
    buffers in both directions are full. To avoid this, each task buffers up to ``held_bytes`` of output while it reads
    its input. Unix domain sockets avoid the problem entirely, so output is streamed directly when they are enabled.
    """
    conf = frame.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
    if conf.get(UNIX_SOCKETS_KEY, "false") == "true":
        return frame.mapInArrow(lambda batches: iter(work(batches)), schema)
    return frame.mapInArrow(
        lambda batches: _buffer_batches(work(batches), held_bytes or MAX_HELD_BYTES),
        schema,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid running a Python task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
