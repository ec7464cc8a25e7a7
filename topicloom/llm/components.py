"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.storage import stored
from topicloom.runtime import checkpoint, materialize_with_metrics


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along edges ``(left, right)`` and return each node's minimum connected node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two columns of any orderable type. Each iteration redirects a node's edge to its
    minimum neighbour to that neighbour's own minimum, and moves every other edge to the minimum neighbours of both
    endpoints, until only star graphs remain (Liu and Tarjan, 2019). Path lengths halve in each iteration, the edge
    count never grows, and no task collects a node's adjacency list.
    """
    edge_cols = links.columns
    links = stored(
        links.select(
            F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("root")
        ).distinct()
    )
    while True:
        min_neighbours = checkpoint(
            links.groupBy("node").agg(F.min("root").alias("low"))
        )
        joined = links.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "above"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(
            F.col("low")
        )
        dst = F.coalesce("above", "root")
        next_links = (
            joined.select(
                F.greatest(src, dst).alias("node"),
                F.least(src, dst).alias("root"),
                ((F.col("root") != F.col("low")) | F.col("above").isNotNull()).alias(
                    "moved"
                ),
            )
            .filter(F.col("node") != F.col("root"))
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        # Write to storage for accurate size statistics; a checkpoint would keep an estimate that every join multiplies.
        next_links, metrics = materialize_with_metrics(
            next_links, stored, n_moved=F.count_if("moved")
        )
        links = next_links.drop("moved")
        if not metrics["n_moved"]:
            return links


def label_by_component(
    rows: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with the component root of each ``node`` as ``label``, and ``links`` reduced to star graphs."""
    roots = smallest_reachable(links)
    labelled = rows.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    return labelled.drop("root"), roots.toDF(*links.columns)
