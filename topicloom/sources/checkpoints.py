"""Durable checkpoints for resuming an interrupted training run after an application restart."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import IncompleteModelError
from topicloom.model import TopicModel
from topicloom.sources.model_store import load_model, save_model


def compute_fingerprint(settings: object, *input_dfs: DataFrame) -> str:
    """Return a short hash of the settings and all input rows, independent of row order."""
    hash_dfs = (
        df.select(F.xxhash64(F.lit(index), *df.columns).alias("hash"))
        for index, df in enumerate(input_dfs)
    )
    totals = (
        reduce(DataFrame.union, hash_dfs)
        .selectExpr("count(*)", "sum(cast(hash AS decimal(38, 0)))")
        .first()
    )
    return hashlib.sha256(repr((settings, *totals)).encode()).hexdigest()[:20]


class TrainingCheckpoints:
    """Checkpoints for a single training run, each stored as a regular model directory.

    Paths are keyed by :func:`compute_fingerprint`, which isolates runs with different settings or data.
    """

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, run_fingerprint: str
    ) -> None:
        self._spark = spark
        self._folder = f"{checkpoint_dir}/run-{run_fingerprint}"

    def path(self, iteration: int) -> str:
        """Return the checkpoint path for the given iteration of this run."""
        return f"{self._folder}/iteration-{iteration:06d}"

    def save(self, iteration: int, model: TopicModel) -> None:
        """Write a checkpoint."""
        save_model(model, self.path(iteration))

    def latest(self, iterations: range) -> tuple[int, TopicModel] | None:
        """Return the latest complete checkpoint in ``iterations``, skipping partially written ones."""
        for iteration in reversed(iterations):
            try:
                return iteration, load_model(self._spark, self.path(iteration))
            except IncompleteModelError:
                continue
        return None
