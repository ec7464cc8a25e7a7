"""Train topic models with expectation-maximisation (EM).

Each pass allocates every (document, term) count across the topics, in proportion to the term's smoothed
probability in the topic times the document's smoothed count for the topic. The resulting expected counts,
summed by document and by term, replace both sets of counts at once.

Documents are packed into blocks once and store their own topic counts, so they are never shuffled
again; only the per-term sums cross the network. Several models can share the same passes over a corpus.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.errors import require
from topicloom.functions.blocks import Block, lists_to_matrix, matrix_to_lists
from topicloom.functions.inference import (
    normalize_rows,
    allocate_topic_counts,
    term_probabilities,
)
from topicloom.matrix import random_matrix
from topicloom.matrix.base import BlockSums, Documents, TopicMatrix
from topicloom.matrix.rows import pack_documents, unpack_documents
from topicloom.model import TopicModel
from topicloom.operators.vectorize import PendingVectors
from topicloom.runtime import checkpoint
from topicloom.settings import DEFAULT_CHECKPOINT_INTERVAL, EM, ModelSettings

log = logging.getLogger(__name__)

# Initial counts have high variance and are large enough that no prior smooths them out, so topics separate early.
INIT_SHAPE = 1.0
INIT_MEAN = 1000.0
# After random initialization the log-likelihood plateaus until the topics separate; this is not convergence.
WARM_UP_PASSES = 20

StopRule = Callable[[Sequence[float]], bool]


def has_converged(
    log_likelihoods: Sequence[float], tolerance: float, min_passes: int = 1
) -> bool:
    """Return whether the relative change in log-likelihood over the last pass is below ``tolerance``."""
    if len(log_likelihoods) <= min_passes:
        return False
    previous, current = log_likelihoods[-2:]
    return bool(abs(current - previous) < tolerance * abs(previous))


def topic_slices(models: Sequence[ModelSettings]) -> list[slice]:
    """Return each model's column slice in a matrix of horizontally stacked models."""
    ends = accumulate(model.k for model in models)
    return [slice(end - model.k, end) for model, end in zip(models, ends)]


def random_start(
    spark: SparkSession, group_sizes: Sequence[int], models: Sequence[tuple[int, int]]
) -> TopicMatrix:
    """Return random initial term counts for ``models``, each given as (number of topics, seed)."""
    return random_matrix(spark, group_sizes, models, INIT_SHAPE, INIT_MEAN)


@dataclass(frozen=True)
class EmResult:
    """The counts after the final pass, and each model's log-likelihood before every pass."""

    topics: TopicMatrix
    documents: DataFrame
    log_likelihoods: list[list[float]]

    @property
    def passes(self) -> int:
        """The number of passes run."""
        return len(self.log_likelihoods[0])


def _run_block_pass(
    block: Block, probabilities: np.ndarray, models: Sequence[tuple[slice, float]]
) -> BlockSums:
    doc_counts = lists_to_matrix(block.columns["topic_counts"], probabilities.shape[1])
    term_sums, doc_sums, log_likelihoods = [], [], []
    for topics, alpha in models:
        mixtures = normalize_rows(doc_counts[:, topics] + (alpha - 1))
        expected_counts, likelihoods = allocate_topic_counts(
            block, probabilities[:, topics], mixtures
        )
        term_sums.append(block.sum_by_term(expected_counts))
        doc_sums.append(block.sum_by_document(expected_counts))
        log_likelihoods.append(block.counts @ np.log(likelihoods))
    state = {"topic_counts": matrix_to_lists(np.hstack(doc_sums))}
    return BlockSums(np.hstack(term_sums), np.array(log_likelihoods), state)


def run_em(
    documents: DataFrame | PendingVectors,
    topics: TopicMatrix,
    models: Sequence[ModelSettings],
    max_passes: int,
    checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL,
    stop: StopRule | None = None,
) -> EmResult:
    """Run up to ``max_passes`` EM passes, stopping early once ``stop`` is true for every model's log-likelihoods.

    Documents are initialized from their ``topic_counts``, or with zeros if the column is missing. Empty documents
    are dropped. Passes between checkpoints are cached, so losing an executor means recomputing at most
    ``checkpoint_interval`` passes over its blocks.
    """
    require(
        all(model.algorithm == EM for model in models),
        "only em models can be trained by em passes",
    )
    require(checkpoint_interval >= 1, "checkpoint_interval must be at least 1")
    input_df, finish, schema = PendingVectors.of(documents).non_empty()
    if "topic_counts" not in input_df.columns:
        input_df = input_df.withColumn(
            "topic_counts", F.array_repeat(F.lit(0.0), topics.width)
        )
        schema = StructType([*schema, input_df.schema["topic_counts"]])
    smoothing = np.repeat(
        [model.term_smoothing for model in models], [model.k for model in models]
    )
    priors = list(
        zip(topic_slices(models), (model.doc_concentration for model in models))
    )
    packed = topics.placed(
        pack_documents(input_df, max(model.k for model in models), finish)
    )
    histories: list[list[float]] = [[] for _ in models]
    cached_dfs: list[DataFrame] = []

    def cache(df: DataFrame) -> DataFrame:
        cached_dfs.append(df.persist())
        return df

    try:
        blocks, n_partitions = Documents(cache(packed)), packed.rdd.getNumPartitions()
        for pass_no in range(1, max_passes + 1):
            stale_dfs = list(cached_dfs)
            persist_fn = (
                checkpoint
                if pass_no % checkpoint_interval == 0 or pass_no == max_passes
                else cache
            )
            probabilities = topics.rescaled(
                partial(term_probabilities, smoothing=smoothing)
            )
            topics, tallies, blocks = probabilities.sweep(
                blocks,
                partial(_run_block_pass, models=priors),
                n_partitions,
                persist_fn,
            )
            for df in stale_dfs:
                if df is not blocks.rows:
                    cached_dfs.remove(df.unpersist())
            for model_idx, history in enumerate(histories):
                history.append(float(tallies[model_idx]) if len(tallies) else 0.0)
            log.info(
                "em pass %d began at log-likelihood %s",
                pass_no,
                [history[-1] for history in histories],
            )
            if stop and all(map(stop, histories)):
                blocks = (
                    Documents(checkpoint(blocks.rows))
                    if cached_dfs and blocks.state is None
                    else blocks
                )
                break
    finally:
        for df in cached_dfs:
            df.unpersist()
    return EmResult(topics, unpack_documents(blocks.current(), schema), histories)


def resume_training(
    model: TopicModel,
    documents: DataFrame,
    max_passes: int,
    checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL,
    stop: StopRule = lambda log_likelihoods: False,
) -> TopicModel:
    """Resume EM training of ``model`` on ``documents``. ``stop`` also receives the model's earlier log-likelihoods."""

    def should_stop(history: Sequence[float]) -> bool:
        return stop([*model.log_likelihoods, *history])

    result = run_em(
        documents,
        model.topics,
        [model.settings],
        max_passes,
        checkpoint_interval,
        should_stop,
    )
    return model.advanced(
        result.passes, result.topics, result.documents, result.log_likelihoods[0]
    )
