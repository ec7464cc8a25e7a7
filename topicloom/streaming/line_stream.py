"""Shared logic for streaming jobs: the file source, deduplication and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.blocks import Batches
from topicloom.operators.corpus import rejected_lines
from topicloom.runtime import map_batches, is_local_mode
from topicloom.sources import files
from topicloom.sources.tables import SCHEMAS

LINE_SCHEMA = SCHEMAS["incoming_lines"]
# State is partitioned for peak load. Smaller batches are coalesced to one task and file per this many lines.
MIN_TASK_LINES = 2000

# Keep deduplication state in RocksDB on disk instead of on the executor heap, unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so that a query picks them up at startup."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _deduplicate_within_batches(batches: Batches) -> Batches:
    for batch in batches:
        _, first_indices = np.unique(batch["line_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _deduplicate_lines(lines: DataFrame, watermark_delay: str | None) -> DataFrame:
    """Deduplicate on ``line_id``, first within each task so that a heavily duplicated line can't skew the shuffle."""
    lines = map_batches(lines, _deduplicate_within_batches, lines.schema)
    if watermark_delay is None:
        return lines.dropDuplicates(["line_id"])
    watermarked_lines = lines.withColumn(
        "read_at", F.current_timestamp()
    ).withWatermark("read_at", watermark_delay)
    return watermarked_lines.dropDuplicatesWithinWatermark(["line_id"]).drop("read_at")


class LineStream(ABC):
    """Base class for streaming jobs over incoming lines, with checkpoints and output tables under ``folder``.

    Spark replays the last batch after a failure, so :meth:`process` must be idempotent. This lets the job
    stop and restart without losing or duplicating data.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of lines, already deduplicated against earlier batches."""

    def start(
        self,
        input_path: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
        redelivery_horizon: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on the Parquet files in ``input_path``.

        Args:
            input_path: The directory to monitor for new files.
            every: Trigger interval for a long-running query, such as ``"1 minute"``. By default the job
                processes all available files and then stops.
            max_files_per_batch: Limits the batch size when there is a backlog.
            redelivery_horizon: How long to retain deduplication state, such as ``"7 days"``, which bounds its size.
                It is measured from when each line was read, so late data is never dropped. By
                default state is retained indefinitely, with an 8-byte key per line.
        """
        reader = self.spark.readStream.schema(LINE_SCHEMA)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            _deduplicate_lines(reader.parquet(input_path), redelivery_horizon)
            .writeStream.foreachBatch(self._take_in)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Counting the whole batch also commits its IDs to the state store, even if a retry skips processing.
            num_partitions = 1 + batch_df.count() // MIN_TASK_LINES
            self.process(batch_df.coalesce(num_partitions), batch_id)
        finally:
            batch_df.unpersist()

    def append(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the batch's partition of a table, overwriting it on retry, and return the stored rows."""
        return files.store_table(df, f"{self.folder}/{table}/batch={batch_id}")

    def appended(
        self, table: str, schema: str, batches: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the rows written by :meth:`append` with their ``batch`` column, optionally limited to ``batches``."""
        path = f"{self.folder}/{table}"
        schema = f"{schema}, batch bigint"
        if batches is None:
            return files.read_table(self.spark, path, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(f"{path}/batch={n}" for n in batches))
        )

    def set_aside_invalid(self, raw_lines: DataFrame, batch_id: int) -> None:
        """Append a batch's invalid lines to the quarantine table."""
        self.append("quarantine", rejected_lines(raw_lines), batch_id)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their raw text and rejection ``reason``."""
        return self.appended("quarantine", f"{LINE_SCHEMA}, reason string")
