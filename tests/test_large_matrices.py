"""Test that tasks and the driver receive only the required portions of a broadcast matrix and its sums."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicloom.matrix import broadcast
from topicloom.matrix.base import BlockSums, Documents


def measure_collected_row_sizes(spark, monkeypatch, n_terms, n_topics, tasks):
    """Return the number of terms in each aggregated row collected to the driver.

    Each task counts every even term ID once.
    """
    collected = []
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls,
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    vectors_df = spark.range(tasks, numPartitions=tasks).selectExpr(
        f"sequence(0L, {n_terms - 1}L, 2L) AS term_ids",
        f"array_repeat(1L, {n_terms // 2}) AS term_counts",
    )
    matrix = broadcast.BroadcastMatrix(
        spark,
        [n_terms],
        np.arange(n_terms * n_topics, dtype=float).reshape(-1, n_topics),
    )
    result = matrix.sweep(
        Documents(vectors_df), lambda block, rows: BlockSums(rows, np.ones(1)), tasks
    )
    even_mask = np.arange(n_terms)[:, None] % 2 == 0
    np.testing.assert_array_equal(
        result.term_sums.counts, tasks * matrix.counts * even_mask
    )
    assert result.tallies.tolist() == [tasks]
    return [len(terms) for table in collected for terms in table["terms"]]


def test_large_matrix_converts_to_multi_partition_dataframe(spark):
    counts = np.arange(120_000 * 20, dtype=float).reshape(-1, 20)
    matrix_df = (
        broadcast.BroadcastMatrix(spark, [len(counts)], counts)
        .frame()
        .filter("topic_counts[3] = 20 * term_id + 3")
    )
    partition_sizes = [
        row["count"]
        for row in matrix_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(counts) and max(partition_sizes) < len(counts) / 2
    )


@pytest.mark.parametrize("fan_in", [2, 32])
def test_partial_sums_are_aggregated_by_term_range(spark, monkeypatch, fan_in):
    monkeypatch.setattr(broadcast, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(broadcast, "TREE_FAN_IN", fan_in)
    row_sizes = measure_collected_row_sizes(spark, monkeypatch, 120_000, 20, tasks=3)
    assert sum(row_sizes) == 60_000 and max(row_sizes) < 30_000


@pytest.mark.parametrize("tasks", [12, 24])
def test_collected_size_does_not_grow_with_task_count(spark, monkeypatch, tasks):
    assert measure_collected_row_sizes(spark, monkeypatch, 10_000, 10, tasks) == [5000]
