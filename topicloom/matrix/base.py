"""The term-topic matrix interface used by training and scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.functions.blocks import Batches, Block, BatchTransform, matrix_to_lists

TERMS_SCHEMA = "term_id bigint, topic_counts array<double>"


class BlockSums(NamedTuple):
    """One block's partial aggregates in a sweep: per-term sums, scalar totals and any updated state columns."""

    term_sums: np.ndarray
    tallies: np.ndarray
    state: dict[str, pa.Array] | None = None


class Documents(NamedTuple):
    """The input to a sweep: count vectors or packed blocks, with optional updated block ``state`` stored separately."""

    rows: DataFrame
    state: DataFrame | None = None

    def current(self) -> DataFrame:
        """Return the rows, joined with their state if there is any."""
        return (
            self.rows
            if self.state is None
            else self.rows.join(self.state.hint("merge"), "block_id")
        )


class Sweep(NamedTuple):
    """:class:`BlockSums` aggregated over all blocks. ``tallies`` is empty if there are no documents."""

    term_sums: TopicMatrix
    tallies: np.ndarray
    documents: Documents


# Document blocks, each paired with the matrix rows for its terms.
BlocksWithRows = Iterable[tuple[Block, np.ndarray]]
Task = Callable[[BlocksWithRows], Batches]
BlockSumsFn = Callable[[Block, np.ndarray], BlockSums]
PersistFn = Callable[[DataFrame], DataFrame]
RescaleFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def term_rows(term_ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Convert matrix rows to a record batch matching ``TERMS_SCHEMA``."""
    return pa.record_batch(
        {"term_id": term_ids, "topic_counts": matrix_to_lists(counts)}
    )


class TopicMatrix(ABC):
    """A matrix with one row of ``width`` values per zero-based term id. ``group_sizes`` splits the rows into groups."""

    def __init__(
        self, spark: SparkSession, group_sizes: Sequence[int], width: int
    ) -> None:
        self.spark = spark
        self.group_sizes = np.asarray(group_sizes, dtype=np.int64)
        self.group_starts = np.cumsum(self.group_sizes) - self.group_sizes
        self.n_terms = int(self.group_sizes.sum())
        self.width = width

    @abstractmethod
    def frame(self) -> DataFrame:
        """Return the matrix as a DataFrame of ``term_id`` and ``topic_counts``."""

    @abstractmethod
    def columns(self, topics: slice) -> TopicMatrix:
        """Select one model's topic columns from horizontally stacked models."""

    @abstractmethod
    def totals(self) -> np.ndarray:
        """Return the column totals, one row per group."""

    @abstractmethod
    def rescaled(self, rescale_fn: RescaleFn, width: int | None = None) -> TopicMatrix:
        """Apply ``rescale_fn(rows, totals, sizes)``, passing the column totals and size of each row's group."""

    @abstractmethod
    def blended(
        self, decay: float, other: TopicMatrix, weight: float, constant: float
    ) -> TopicMatrix:
        """Return ``decay * self + weight * other + constant``, where ``other`` comes from a sweep with this matrix."""

    @abstractmethod
    def placed(self, blocks: DataFrame) -> DataFrame:
        """Partition packed blocks so that, once they are cached, sweeps don't shuffle or rewrite them."""

    @abstractmethod
    def sweep(
        self,
        documents: Documents,
        block_fn: BlockSumsFn,
        tasks: int,
        persist_fn: PersistFn | None = None,
    ) -> Sweep:
        """Apply ``block_fn(block, rows)`` to every block and sum the results. ``tasks`` is the input partition count.

        ``persist_fn`` caches or checkpoints the output, so that the next state of the blocks is computed
        in the same pass as the sums.
        """

    @abstractmethod
    def _run(
        self,
        documents: DataFrame,
        task: Task,
        schema: StructType,
        finish: BatchTransform | None = None,
    ) -> DataFrame:
        """Pair each block of ``documents`` with its matrix rows and pass the pairs to ``task``."""

    def map_blocks(
        self,
        documents: DataFrame,
        block_fn: Callable[[Block, np.ndarray], dict],
        schema: StructType,
        finish: BatchTransform | None = None,
    ) -> DataFrame:
        """Apply ``block_fn(block, rows)``, which returns a dict of columns, to count vectors or packed blocks.

        If given, ``finish`` first converts each batch of ``documents`` to count vectors, within the same task.
        """
        column_names = schema.fieldNames()

        def process_blocks(blocks: BlocksWithRows) -> Batches:
            return (
                pa.record_batch(block_fn(block, rows)).select(column_names)
                for block, rows in blocks
            )

        return self._run(documents, process_blocks, schema, finish)
