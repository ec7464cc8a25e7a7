"""Increase parallelism for inputs with too few splits to use all cores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 2**19
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
# With a full row group per core, the scan has enough splits without repartitioning.
AMPLE_BYTES_PER_CORE = 128 * 2**20


def _count_nonempty_partitions(df: DataFrame) -> int:
    """Count the non-empty partitions. For Parquet, this reads only the footers."""
    return df.select(F.spark_partition_id()).distinct().count()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input if its scan would leave most cores idle. Large inputs are never shuffled.

    Tokenizing text costs far more than reading it. Without repartitioning, parallelism would be
    limited to the number of compressed files or row groups.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = min(n_cores, math.ceil(n_bytes / MIN_TASK_BYTES))
    if n_tasks <= 1 or n_bytes >= n_cores * AMPLE_BYTES_PER_CORE:
        return df
    has_enough_splits = (
        n_bytes > MIN_SPLIT_BYTES * n_tasks / 2
        and _count_nonempty_partitions(df) > n_tasks / 2
    )
    return df if has_enough_splits else df.repartition(n_tasks)
