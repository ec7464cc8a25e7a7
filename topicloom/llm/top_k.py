"""Exact top-k maximum inner product search, using one M-tree per shard of the vector table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.mtree import NO_SCORE, MTree
from topicloom.llm.storage import materialize_and_count
from topicloom.operators.ranking import top_per_group

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384
MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def _select_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Drop rows with a null id, vector or component, deduplicate by id, and return the result and its row count."""
    valid_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = valid_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize_and_count(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _dealt(
    vectors: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each vector's id into ``bucket_col``, then replicate the row for each value of ``replica_col``."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
    return vectors.withColumn(bucket_col, bucket).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    positions = np.arange(max(row_lengths.max() for row_lengths in lengths))
    matrices = [
        np.zeros((len(row_lengths), len(positions)), np.int64)
        for row_lengths in lengths
    ]
    for matrix, column, row_lengths in zip(matrices, columns, lengths, strict=True):
        matrix[positions < row_lengths[:, None]] = column.flatten().to_numpy()
    return matrices


def highest_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the
    smaller id. Each block of about ``block_rows`` queries searches the tree of each shard of about ``shard_rows``
    vectors, so memory per task is bounded and nothing is broadcast. Both inputs are hash-partitioned by id, so
    duplicate vectors don't cause skew.

    Rows with a null id, vector or component are dropped. Scores saturate at the 64-bit limits. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    require(
        min(k, shard_rows, block_rows) > 0,
        "k, shard_rows and block_rows must be positive",
    )
    (vectors, n_vectors), (queries, n_queries) = _select_valid_vectors(
        vectors
    ), _select_valid_vectors(queries)
    n_shards = math.ceil(n_vectors / shard_rows) or 1
    n_blocks = math.ceil(n_queries / block_rows) or 1

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )
        shard_matrix, query_matrix = _to_padded_matrices(shard, block)
        query_ids = block["vec_id"].to_numpy()
        ids, scores = MTree(shard["vec_id"].to_numpy(), shard_matrix).search(
            query_ids, query_matrix, k
        )
        found = scores != NO_SCORE
        return pa.table(
            {
                "query_id": query_ids.repeat(found.sum(axis=1)),
                "vec_id": ids[found],
                "score": scores[found],
            }
        )

    # Each (shard, block) pair is small but CPU-heavy, so set the partition count to stop Spark coalescing by size.
    group_keys = ["shard", "block"]
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = _dealt(vectors, "shard", n_shards, "block", n_blocks).repartition(
        n_partitions, *group_keys
    )
    blocks = _dealt(queries, "block", n_blocks, "shard", n_shards).repartition(
        n_partitions, *group_keys
    )
    matches = (
        shards.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(search_shard, MATCHES_SCHEMA)
    )
    top_matches = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")
