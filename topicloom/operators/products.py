"""Sums of outer products of two array columns, used for cosine similarity, correlation and flow between topics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.blocks import lists_to_matrix

PARTIAL_SCHEMA = "topic_a int, topic_b int, n_rows bigint, product double, square_a double, square_b double"


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_rows = products = squares_a = squares_b = 0
    for batch in batches:
        a, b = (lists_to_matrix(column, len(column[0])) for column in batch.columns)
        n_rows += len(batch)
        products += a.T @ b
        squares_a += (a * a).sum(axis=0)
        squares_b += (b * b).sum(axis=0)
    if n_rows:
        topic_a, topic_b = np.indices(products.shape, dtype=np.int32).reshape(2, -1)
        yield pa.record_batch(
            {
                "topic_a": topic_a,
                "topic_b": topic_b,
                "n_rows": np.full(products.size, n_rows),
                "product": products.ravel(),
                "square_a": squares_a[topic_a],
                "square_b": squares_b[topic_b],
            }
        )


def product_sums(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Sum ``col_a[topic_a] * col_b[topic_b]`` over all rows as ``product``, for each pair of array indices.

    Also returns ``n_rows`` and the ``cosine`` similarity, which is null if either element is always 0. Each task
    pre-aggregates by matrix multiplication, so topic pairs are emitted once per task rather than once per row.
    """
    norms = F.sqrt(F.sum("square_a")) * F.sqrt(F.sum("square_b"))
    cosine = F.when(
        norms > 0,
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.sum("product") / norms)),
    )
    return (
        df.select(F.col(col_a).alias("a"), F.col(col_b).alias("b"))
        .mapInArrow(_partial_products, PARTIAL_SCHEMA)
        .groupBy("topic_a", "topic_b")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("product").alias("product"),
            cosine.alias("cosine"),
        )
    )
