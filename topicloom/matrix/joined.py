"""A term-topic matrix too large to broadcast. It stays a DataFrame, and only its column totals are collected."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from topicloom.functions.blocks import (
    Batches,
    Block,
    BatchTransform,
    lists_to_matrix,
    serialize_batch,
)
from topicloom.matrix.base import (
    TERMS_SCHEMA,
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
    block_of,
    pack_documents,
    read_sums,
    sums_row,
)
from topicloom.operators.joins import map_with_entries, assign_block_ids
from topicloom.runtime import checkpoint

BLOCK_SUMS_SCHEMA = StructType(
    [
        *SWEEP_SCHEMA,
        StructField("block_id", LongType()),
        StructField("state", BinaryType()),
    ]
)


def _unpack_block_with_rows(
    packed: pa.StructScalar, entries: pa.Table, width: int
) -> tuple[Block, np.ndarray]:
    return block_of(packed), lists_to_matrix(
        entries["topic_counts"].combine_chunks(), width
    )


def _find_group_indices(term_ids: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(group_starts, term_ids, side="right") - 1


class JoinedMatrix(TopicMatrix):
    """A matrix backed by a DataFrame. Each document block is joined with the matrix rows for its terms."""

    def __init__(
        self, terms: DataFrame, group_sizes: Sequence[int], width: int
    ) -> None:
        super().__init__(terms.sparkSession, group_sizes, width)
        self._terms = terms

    def _with(self, terms: DataFrame, width: int | None = None) -> JoinedMatrix:
        return JoinedMatrix(terms, self.group_sizes, width or self.width)

    def _summed_by_id(self, df: DataFrame) -> DataFrame:
        sum_exprs = ", ".join(
            f"sum(topic_counts[{topic}])" for topic in range(self.width)
        )
        return df.groupBy("term_id").agg(
            F.expr(f"array({sum_exprs})").alias("topic_counts")
        )

    def totals(self) -> np.ndarray:
        starts, width = self.group_starts, self.width

        def sum_by_group(batches: Batches) -> Batches:
            totals = np.zeros((len(starts), width))
            for batch in batches:
                groups = _find_group_indices(batch["term_id"].to_numpy(), starts)
                np.add.at(totals, groups, lists_to_matrix(batch["topic_counts"], width))
            yield term_rows(starts, totals)

        group_totals = self._summed_by_id(
            self._terms.mapInArrow(sum_by_group, TERMS_SCHEMA)
        )
        return lists_to_matrix(
            group_totals.toArrow().sort_by("term_id")["topic_counts"].combine_chunks(),
            width,
        )

    def frame(self) -> DataFrame:
        # Spark can't estimate the width of these rows and might otherwise choose a broadcast join.
        return self._terms.hint("merge")

    def columns(self, topics: slice) -> TopicMatrix:
        width = topics.stop - topics.start
        counts = F.slice("topic_counts", topics.start + 1, width)
        return self._with(self._terms.withColumn("topic_counts", counts), width)

    def rescaled(self, rescale_fn: RescaleFn, width: int | None = None) -> TopicMatrix:
        totals = self.totals()
        starts = self.group_starts
        sizes = self.group_sizes

        def rescale_partition(batches: Batches) -> Batches:
            for batch in batches:
                term_ids = batch["term_id"].to_numpy()
                groups = _find_group_indices(term_ids, starts)
                rows = lists_to_matrix(batch["topic_counts"], totals.shape[1])
                yield term_rows(
                    term_ids, rescale_fn(rows, totals[groups], sizes[groups, None])
                )

        return self._with(
            self._terms.mapInArrow(rescale_partition, TERMS_SCHEMA), width
        )

    def blended(
        self, decay: float, other: TopicMatrix, weight: float, constant: float
    ) -> TopicMatrix:
        joined = self._terms.join(
            other.frame().withColumnRenamed("topic_counts", "added"), "term_id"
        )
        counts = F.zip_with(
            "topic_counts",
            "added",
            lambda old, new: decay * old + weight * new + constant,
        )
        return self._with(
            checkpoint(joined.select("term_id", counts.alias("topic_counts")))
        )

    def placed(self, blocks: DataFrame) -> DataFrame:
        return assign_block_ids(blocks).repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), "block_id"
        )

    def _numbered(
        self, documents: DataFrame, finish: BatchTransform | None = None
    ) -> DataFrame:
        is_packed = finish is None and "term_ids" not in documents.columns
        return (
            documents
            if is_packed
            else assign_block_ids(pack_documents(documents, self.width, finish))
        )

    def _run(
        self,
        documents: DataFrame,
        task: Task,
        schema: StructType,
        finish: BatchTransform | None = None,
    ) -> DataFrame:
        blocks = self._numbered(documents, finish)
        width = self.width
        return map_with_entries(
            blocks,
            self._terms,
            "term_id",
            lambda *args: task([_unpack_block_with_rows(*args, width)]),
            schema,
        )

    def sweep(
        self,
        documents: Documents,
        block_fn: BlockSumsFn,
        tasks: int,
        persist_fn: PersistFn | None = None,
    ) -> Sweep:
        """Run a sweep, checkpointing only what changes (per-term sums and block state), which also truncates lineage."""
        width = self.width

        def aggregate_block(packed: pa.StructScalar, entries: pa.Table) -> Batches:
            block, rows = _unpack_block_with_rows(packed, entries, width)
            block_sums = block_fn(block, rows)
            state = pa.array(
                [
                    block_sums.state
                    and serialize_batch(pa.record_batch(block_sums.state))
                ],
                pa.binary(),
            )
            sums = sums_row(block.terms, block_sums.term_sums, block_sums.tallies)
            yield sums.append_column(
                "block_id", pa.repeat(packed["block_id"], 1)
            ).append_column("state", state)

        def explode_term_sums(batches: Batches) -> Batches:
            return (
                term_rows(terms, sums) for terms, sums, _ in read_sums(batches, width)
            )

        blocks = self._numbered(documents.current())
        output = map_with_entries(
            blocks, self._terms, "term_id", aggregate_block, BLOCK_SUMS_SCHEMA
        ).persist()
        try:
            # This materializes the cache, so its actual size replaces an estimate that would multiply with each sweep.
            tallies = (
                output.select(F.posexplode("tallies"))
                .groupBy("pos")
                .agg(F.sum("col"))
                .collect()
            )
            partial_sums = output.select("terms", "sums", "tallies").mapInArrow(
                explode_term_sums, TERMS_SCHEMA
            )
            zeros = self.spark.range(self.n_terms).select(
                "id", F.array_repeat(F.lit(0.0), width)
            )
            sums = checkpoint(self._summed_by_id(partial_sums.union(zeros)))
            state = (
                checkpoint(output.select("block_id", "state")) if persist_fn else None
            )
        finally:
            output.unpersist()
        totals = np.array([total for _, total in sorted(tallies)])
        return Sweep(self._with(sums), totals, documents._replace(state=state))
