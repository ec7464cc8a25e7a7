"""Ranking and row numbering without sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.runtime import checkpoint

# Up to this rank threshold, Spark applies the per-group limit within each task before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Above the threshold, each group is first ranked within this many salt buckets.
SALTS = 256
# monotonically_increasing_id() starts at a multiple of this value in each partition.
IDS_PER_PARTITION = 2**33


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``. ``order`` must not produce ties."""

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= n)

    if n > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        rows = take_top_n(
            rows, *group_cols, F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS))
        )
    return take_top_n(rows, *group_cols)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, **sum_cols: Column
) -> DataFrame:
    """Add consecutive 0-based row numbers and a running total for each of ``sum_cols``.

    ``order`` must not produce ties. Rows are range-partitioned, numbered and summed within each partition,
    then offset by the totals of the preceding partitions. The checkpoint keeps the partition boundaries
    stable, since Spark chooses them by sampling.
    """
    with_sum_cols = rows.withColumns(
        {col: expr.cast("bigint") for col, expr in sum_cols.items()}
    )
    sorted_rows = with_sum_cols.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "range_no": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(sorted_rows.withColumns(id_cols))
    agg_exprs = (F.count("*").alias(name), *(F.sum(col).alias(col) for col in sum_cols))
    totals = (
        partitioned.groupBy("range_no").agg(*agg_exprs).toArrow().sort_by("range_no")
    )
    offsets = {
        f"{col}_before": pc.subtract(pc.cumulative_sum(totals[col]), totals[col])
        for col in (name, *sum_cols)
    }
    partition_offsets = rows.sparkSession.createDataFrame(
        pa.table({"range_no": totals["range_no"], **offsets})
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(name)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_values = {name: F.col(name) % IDS_PER_PARTITION} | {
        col: F.sum(col).over(running_window) for col in sum_cols
    }
    return partitioned.join(F.broadcast(partition_offsets), "range_no").select(
        *rows.columns,
        *(
            (F.col(f"{col}_before") + value).alias(col)
            for col, value in local_values.items()
        ),
    )
