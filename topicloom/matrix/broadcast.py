"""A term-topic matrix small enough to broadcast, which avoids shuffling the documents."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.functions.blocks import (
    Batches,
    BatchTransform,
    matrix_to_lists,
    to_lists,
)
from topicloom.matrix.base import (
    TERMS_SCHEMA,
    BlocksWithRows,
    BlockSumsFn,
    Documents,
    PersistFn,
    RescaleFn,
    Sweep,
    Task,
    TopicMatrix,
    term_rows,
)
from topicloom.matrix.rows import (
    SWEEP_SCHEMA,
    block_row,
    iter_blocks,
    read_sums,
    sums_row,
)
from topicloom.runtime import map_batches

# Partial sums are merged on the executors, this many at a time, until the result is small enough to collect.
TREE_FAN_IN = 32
MAX_COLLECTED_BYTES = 4 * 2**20
# Chunk size that keeps arithmetic within the CPU cache.
PIECE_CELLS = 16_384
# Shard size used when converting the matrix to a DataFrame.
SHARD_CELLS = 90_000
# Matrices above this size are aggregated and converted to a DataFrame with one task per term range.
RANGE_CELLS = 2**20


def _range_terms(width: int) -> int:
    return math.ceil(RANGE_CELLS / width)


class _SumsAccumulator:
    """Accumulates per-term sums and tallies. Sums only use memory for terms that have been seen."""

    def __init__(self, shape: tuple[int, int]) -> None:
        self._sums = np.zeros(shape)
        self._places = np.full(shape[0], -1)
        self._n_seen = 0
        self.tallies = np.zeros(0)

    @classmethod
    def of(cls, batches: Batches, shape: tuple[int, int]) -> _SumsAccumulator:
        """Build an accumulator from batches of partial sums."""
        acc = cls(shape)
        for terms, sums, tallies in read_sums(batches, shape[1]):
            acc.add(terms, sums, tallies)
        return acc

    def add(self, terms: np.ndarray, sums: np.ndarray, tallies: np.ndarray) -> None:
        """Add partial sums and tallies. ``terms`` must not contain duplicates."""
        new_terms = terms[self._places[terms] < 0]
        self._places[new_terms] = self._n_seen + np.arange(len(new_terms))
        self._n_seen += len(new_terms)
        self._sums[self._places[terms]] += sums
        self.tallies = self.tallies + tallies if len(self.tallies) else tallies

    def rows(self) -> Batches:
        """Yield one row per non-empty term range, or none if nothing was added. Only the first carries the tallies."""
        if len(self.tallies):
            terms = np.flatnonzero(self._places >= 0)
            boundaries = (
                np.flatnonzero(np.diff(terms // _range_terms(self._sums.shape[1]))) + 1
            )
            for i, term_ids in enumerate(np.split(terms, boundaries)):
                yield sums_row(
                    term_ids,
                    self._sums[self._places[term_ids]],
                    np.zeros_like(self.tallies) if i else self.tallies,
                )

    def matrix(self) -> np.ndarray:
        """Return the sums in term id order. Unseen terms index the last buffer row, which is then still all zeros."""
        return self._sums.take(self._places, axis=0)


def _tree_aggregate(
    partial_sums: DataFrame, tasks: int, shape: tuple[int, int], bytes_per_task: int
) -> _SumsAccumulator:
    """Tree-aggregate partial sums separately per term range, so no task aggregates all of a large matrix."""
    terms_per_range = _range_terms(shape[1])
    n_ranges = math.ceil(shape[0] / terms_per_range)
    branch_expr = "spark_partition_id()"
    while tasks > 1 and tasks * bytes_per_task > MAX_COLLECTED_BYTES:
        tasks = math.ceil(tasks / TREE_FAN_IN)
        target_expr = f"int(({branch_expr}) % {tasks} * {n_ranges} + coalesce(get(terms, 0), 0) div {terms_per_range}) AS target"
        repartitioned = partial_sums.selectExpr("*", target_expr).repartitionById(
            tasks * n_ranges, "target"
        )
        partial_sums = repartitioned.mapInArrow(
            lambda batches: _SumsAccumulator.of(batches, shape).rows(), SWEEP_SCHEMA
        )
        branch_expr = f"spark_partition_id() div {n_ranges}"
    return _SumsAccumulator.of(partial_sums.toArrow().to_batches(), shape)


class BroadcastMatrix(TopicMatrix):
    """A matrix backed by the in-memory array ``counts``. A sweep is one stage that emits partial sums per task.

    ``source`` is the DataFrame the counts were loaded from, if any.
    """

    def __init__(
        self,
        spark: SparkSession,
        group_sizes: Sequence[int],
        counts: np.ndarray,
        source: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, group_sizes, counts.shape[1])
        self.counts = counts
        self._frame = source

    def _with(self, counts: np.ndarray) -> BroadcastMatrix:
        return BroadcastMatrix(self.spark, self.group_sizes, counts)

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.counts)

    def _frame_by_ranges(self) -> DataFrame:
        broadcast_counts = self._shared
        terms_per_range = _range_terms(self.width)

        def read_ranges(batches: Batches) -> Batches:
            for start in (
                start for batch in batches for start in batch["id"].to_pylist()
            ):
                counts = broadcast_counts.value[start : start + terms_per_range]
                yield term_rows(start + np.arange(len(counts)), counts)

        range_starts = self.spark.range(
            0, self.n_terms, terms_per_range, math.ceil(self.n_terms / terms_per_range)
        )
        # With so few input rows, Spark would underestimate the output size and choose a broadcast join.
        return range_starts.mapInArrow(read_ranges, TERMS_SCHEMA).hint("merge")

    def frame(self) -> DataFrame:
        if self._frame is None and self.counts.size > RANGE_CELLS:
            self._frame = self._frame_by_ranges()
        elif self._frame is None:
            # Literal rows are embedded in the query plan, so pass a few shards and explode them on the executors.
            shard_starts = np.arange(
                0, self.n_terms, math.ceil(SHARD_CELLS / self.width)
            )
            shards = to_lists(
                matrix_to_lists(self.counts), np.diff(shard_starts, append=self.n_terms)
            )
            self._frame = (
                self.spark.createDataFrame(
                    pa.table({"first": shard_starts, "shard": shards})
                )
                .selectExpr("first", "posexplode(shard)")
                .selectExpr("first + pos AS term_id", "col AS topic_counts")
            )
        return self._frame

    def columns(self, topics: slice) -> TopicMatrix:
        return self._with(np.ascontiguousarray(self.counts[:, topics]))

    def totals(self) -> np.ndarray:
        return np.stack(
            [
                group.sum(axis=0)
                for group in np.split(self.counts, self.group_starts[1:])
            ]
        )

    def rescaled(self, rescale_fn: RescaleFn, width: int | None = None) -> TopicMatrix:
        chunks = []
        for group in np.split(self.counts, self.group_starts[1:]):
            totals, n_chunks = group.sum(axis=0, keepdims=True), math.ceil(
                group.size / PIECE_CELLS
            )
            chunks += [
                rescale_fn(rows, totals, len(group))
                for rows in np.array_split(group, n_chunks)
            ]
        return self._with(np.vstack(chunks))

    def blended(
        self, decay: float, other: BroadcastMatrix, weight: float, constant: float
    ) -> TopicMatrix:
        return self._with(decay * self.counts + weight * other.counts + constant)

    def placed(self, blocks: DataFrame) -> DataFrame:
        return blocks

    def _run(
        self,
        documents: DataFrame,
        task: Task,
        schema: StructType,
        finish: BatchTransform | None = None,
    ) -> DataFrame:
        broadcast_counts, width = self._shared, self.width

        def process_partition(batches: Batches) -> Batches:
            blocks = (
                block
                for batch in batches
                for block in iter_blocks(batch, width, finish)
            )
            return task(
                (block, broadcast_counts.value[block.terms]) for block in blocks
            )

        return map_batches(documents, process_partition, schema)

    def sweep(
        self,
        documents: Documents,
        block_fn: BlockSumsFn,
        tasks: int,
        persist_fn: PersistFn | None = None,
    ) -> Sweep:
        shape = self.counts.shape

        def aggregate_partition(blocks: BlocksWithRows) -> Batches:
            acc = _SumsAccumulator(shape)
            for block, rows in blocks:
                block_sums = block_fn(block, rows)
                acc.add(block.terms, block_sums.term_sums, block_sums.tallies)
                if block_sums.state:
                    yield block_row(block.with_columns(**block_sums.state))
            yield from acc.rows()

        output = self._run(documents.current(), aggregate_partition, SWEEP_SCHEMA)
        output = persist_fn(output) if persist_fn else output
        totals = _tree_aggregate(
            output.filter("sums IS NOT NULL"), tasks, shape, self.counts.nbytes
        )
        # This only drops the executors' copies, so a retried task can fetch the broadcast again.
        self._shared.unpersist()
        blocks = output.filter("documents IS NOT NULL").selectExpr("terms", "documents")
        return Sweep(self._with(totals.matrix()), totals.tallies, Documents(blocks))
