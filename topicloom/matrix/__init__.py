"""A model's term-topic matrix and the strategies for joining it to documents.

Training and scoring both need the matrix rows for the terms in each block of documents.
A matrix within the broadcast budget is broadcast, which avoids shuffling the documents.
A larger one stays a DataFrame and is joined to the blocks. The two factory functions here choose
the implementation by size, and callers use the same interface for both.

One matrix may hold several models stacked horizontally (same terms, more columns) or several term
groups stacked vertically (same columns, separate totals per group).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import IncompleteModelError
from topicloom.functions.blocks import Batches, lists_to_matrix
from topicloom.matrix.base import TERMS_SCHEMA, TopicMatrix, term_rows
from topicloom.matrix.broadcast import BroadcastMatrix
from topicloom.matrix.joined import JoinedMatrix
from topicloom.runtime import fits_broadcast

CELL_BYTES = 8
SHARD_TERMS = 16_384


def _check_complete(n_rows: int, n_terms: int, vocab_size: int) -> None:
    if not n_rows == n_terms == vocab_size > 0:
        raise IncompleteModelError(
            f"the model has {n_rows} whole rows for {n_terms} of its {vocab_size} terms"
        )


def load_matrix(terms: DataFrame, vocab_size: int, k: int) -> TopicMatrix:
    """Load a matrix from ``term_id`` and ``topic_counts``, requiring exactly one row of ``k`` counts per term."""
    spark = terms.sparkSession
    valid_df = terms.filter(
        f"term_id >= 0 AND term_id < {vocab_size} AND size(topic_counts) = {k}"
    )
    valid_df = valid_df.selectExpr("bigint(term_id) AS term_id", "topic_counts")
    if not fits_broadcast(spark, CELL_BYTES * vocab_size * k):
        _check_complete(
            *valid_df.agg(F.count("*"), F.count_distinct("term_id")).first(), vocab_size
        )
        return JoinedMatrix(valid_df, [vocab_size], k)
    table = valid_df.toArrow().sort_by("term_id")
    _check_complete(len(table), len(table["term_id"].unique()), vocab_size)
    return BroadcastMatrix(
        spark,
        [vocab_size],
        lists_to_matrix(table["topic_counts"].combine_chunks(), k),
        valid_df,
    )


def random_matrix(
    spark: SparkSession,
    group_sizes: Sequence[int],
    models: Sequence[tuple[int, int]],
    shape: float,
    mean: float,
) -> TopicMatrix:
    """Sample gamma-distributed counts for horizontally stacked models, each given as (number of topics, seed).

    Counts are sampled per shard, so both matrix implementations get identical values.
    """
    n_terms = int(sum(group_sizes))
    width = sum(k for k, _ in models)

    def sample_shard(start: int) -> np.ndarray:
        n_rows = min(SHARD_TERMS, n_terms - start)
        generators = ((k, np.random.default_rng([seed, start])) for k, seed in models)
        return np.hstack(
            [
                generator.gamma(shape, mean / shape, (n_rows, k))
                for k, generator in generators
            ]
        )

    def sample_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in batch["id"].to_pylist():
                counts = sample_shard(start)
                yield term_rows(start + np.arange(len(counts)), counts)

    if fits_broadcast(spark, CELL_BYTES * n_terms * width):
        return BroadcastMatrix(
            spark,
            group_sizes,
            np.vstack(
                [sample_shard(start) for start in range(0, n_terms, SHARD_TERMS)]
            ),
        )
    return JoinedMatrix(
        spark.range(0, n_terms, SHARD_TERMS).mapInArrow(sample_partition, TERMS_SCHEMA),
        group_sizes,
        width,
    )
