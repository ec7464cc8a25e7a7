"""Prefilter a table of distinct lines to near-duplicate candidates, with no false negatives.

Lines are ordered by length and split into partitions. Each task indexes one partition and probes it with a shard of
the lines that could be shorter matches, so task memory is bounded by the partition size. Every line must probe all
partitions in its length range, and their number grows with the table. Tasks therefore run in sequential waves, each
of which shuffles roughly the table's size and releases its shuffle files before the next starts. A wave outputs its
matches without their text, so disk usage does not grow when most lines have a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.blocks import Batches
from topicloom.llm.batches import find_run_starts
from topicloom.llm.piece_index import PieceIndex
from topicloom.llm.piece_table import compute_max_edits
from topicloom.llm.storage import broadcast_if_small, stored
from topicloom.runtime import map_batches, create_small_dataframe

# Length buckets (steps) per unit of log(length), which gives at most a few thousand buckets.
STEPS_PER_LOG = 256
# Maximum ratio between the longest and shortest line in a partition.
MAX_LENGTH_RATIO = 1.25
# Probe shard size as a multiple of the partition size. Also the lower bound on the target wave size.
SHARE_PARTS = 8
TASKS_PER_CORE = 4
MIN_TASK_BYTES = 2**20
# A line's role in a cell (index side, both or probe side), in the order a task reads them.
ROLES = INDEXED, BOTH, PASSING = range(3)
ROUTES_SCHEMA = (
    "step bigint, step_start bigint, step_bytes bigint, task int, cell int, "
    "part_start bigint, part_end bigint, share_start bigint, share_end bigint"
)


class _Cell(NamedTuple):
    """An index partition and one of its probe shards, as byte ranges over the length-ordered lines."""

    part_start: int
    part_end: int
    share_start: int
    share_end: int

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the union of the two ranges."""
        overlap = max(
            min(self.part_end, self.share_end) - max(self.part_start, self.share_start),
            0,
        )
        return (
            self.part_end
            - self.part_start
            + self.share_end
            - self.share_start
            - overlap
        )


def _screen_cell(runs: Batches, min_similarity: float) -> Batches:
    index_batches, probe_batches = [], []
    for batch in runs:
        if batch["role"][0].as_py() == PASSING:
            probe_batches = chain([batch], runs)
            break
        index_batches.append(batch)
    if index_batches:
        partition = pa.concat_batches(index_batches)
        index_batches.clear()
        index = PieceIndex(partition["line"], min_similarity)
        overlap = slice(np.searchsorted(partition["role"], BOTH), None)
        yield partition[overlap].filter(
            index.screen(partition["line"][overlap], index.bags[overlap])
        )
        for batch in probe_batches:
            yield batch.filter(index.screen(batch["line"]))
        yield partition.filter(index.paired)


def _screen_cells(batches: Batches, min_similarity: float) -> Batches:
    def split_by_cell_and_role() -> Batches:
        for batch in batches:
            starts = find_run_starts(batch["cell"].to_numpy(), batch["role"].to_numpy())
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, cell_runs in groupby(
        split_by_cell_and_role(), lambda run: run["cell"][0].as_py()
    ):
        yield from (
            candidates.select(["node"])
            for candidates in _screen_cell(cell_runs, min_similarity)
            if len(candidates)
        )


class SimilarityScreener:
    """Find near-duplicate candidates in materialized ``lines`` with ``node``, ``line``, ``length`` and ``n_bytes``."""

    def __init__(self, lines: DataFrame, min_similarity: float, partition_bytes: int):
        self.lines = lines.withColumn("step", F.floor(F.log("length") * STEPS_PER_LOG))
        self.min_similarity = min_similarity
        self.part_bytes = partition_bytes
        step_stats = (
            self.lines.groupBy("step")
            .agg(F.min("length"), F.max("length"), F.sum("n_bytes"))
            .collect()
        )
        self.steps, self.shortest, self.longest, self.sizes = (
            np.array(sorted(step_stats), np.int64).reshape(-1, 4).T
        )
        self.starts = np.append(0, np.cumsum(self.sizes))
        self.wave_bytes = max(int(self.starts[-1]), SHARE_PARTS * partition_bytes)

    def _steps_in(self, start: int, end: int) -> range:
        return range(
            np.searchsorted(self.starts, start, side="right") - 1,
            np.searchsorted(self.starts, end),
        )

    def _cells(self) -> Iterator[_Cell]:
        min_probe_steps = np.searchsorted(
            self.longest,
            self.shortest - compute_max_edits(self.shortest, self.min_similarity),
        )
        step_limits, start = (
            np.searchsorted(
                self.longest, self.shortest * MAX_LENGTH_RATIO, side="right"
            ),
            0,
        )
        while start < self.starts[-1]:
            [first_step] = self._steps_in(start, start + 1)
            end = min(
                start + self.part_bytes, int(self.starts[step_limits[first_step]])
            )
            probe_start, probe_end = self.starts[
                [min_probe_steps[first_step], self._steps_in(start, end).stop]
            ].tolist()
            n_shards = math.ceil(
                (probe_end - probe_start) / (SHARE_PARTS * self.part_bytes)
            )
            shard_bounds = (
                probe_start + (probe_end - probe_start) * i // n_shards
                for i in range(n_shards + 1)
            )
            yield from (_Cell(start, end, *shard) for shard in pairwise(shard_bounds))
            start = end

    def _waves(self) -> list[list[_Cell]]:
        if not (cells := list(self._cells())):
            return []
        offsets = np.cumsum([0, *(cell.n_bytes for cell in cells)])
        wave_starts = find_run_starts(
            offsets[:-1] // (offsets[-1] / math.ceil(offsets[-1] / self.wave_bytes))
        )
        return [cells[start:end] for start, end in pairwise([*wave_starts, len(cells)])]

    def _dealt(self, cells: list[_Cell]) -> DataFrame:
        """Repartition lines so each cell is in one task. A hash gives each line its offset in its length bucket."""
        spark = self.lines.sparkSession
        offsets = np.cumsum([0, *(cell.n_bytes for cell in cells)])
        target_task_bytes = offsets[-1] // (
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        _, task_ids = np.unique(
            offsets[:-1]
            // max(min(target_task_bytes, self.part_bytes), MIN_TASK_BYTES),
            return_inverse=True,
        )
        cell_steps = [
            {*self._steps_in(*cell[:2]), *self._steps_in(*cell[2:])} for cell in cells
        ]
        routes = [
            (
                self.steps[step_idx],
                self.starts[step_idx],
                self.sizes[step_idx],
                task_ids[cell_id],
                cell_id,
                *cell,
            )
            for cell_id, cell in enumerate(cells)
            for step_idx in cell_steps[cell_id]
        ]
        min_length = self.shortest[min(map(min, cell_steps))]
        max_length = self.longest[max(map(max, cell_steps))]
        line_offset = F.col("step_start") + F.pmod(F.xxhash64("node"), "step_bytes")
        is_indexed = (line_offset >= F.col("part_start")) & (
            line_offset < F.col("part_end")
        )
        is_probe = (line_offset >= F.col("share_start")) & (
            line_offset < F.col("share_end")
        )
        role = F.when(~is_probe, INDEXED).when(is_indexed, BOTH).otherwise(PASSING)
        return (
            self.lines.filter(F.col("length").between(int(min_length), int(max_length)))
            .join(
                F.broadcast(create_small_dataframe(spark, routes, ROUTES_SCHEMA)),
                "step",
            )
            .filter(is_indexed | is_probe)
            .select("task", "cell", role.alias("role"), "node", "line")
            .repartitionById(int(task_ids[-1]) + 1, "task")
            .sortWithinPartitions(F.col("cell") * len(ROLES) + F.col("role"))
        )

    def paired_lines(self) -> DataFrame:
        """Return the distinct ``node`` and ``line`` of every line with a near duplicate, plus a few false positives."""
        candidates = self.lines.select("node").limit(0)
        screen = partial(_screen_cells, min_similarity=self.min_similarity)
        for cells in self._waves():
            wave_candidates = map_batches(
                self._dealt(cells), screen, candidates.schema
            ).distinct()
            candidates = candidates.unionByName(
                stored(wave_candidates.join(candidates, "node", "left_anti"))
            )
        return stored(
            self.lines.select("node", "line").join(
                broadcast_if_small(candidates), "node", "left_semi"
            )
        )
