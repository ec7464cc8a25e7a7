"""Training by online variational Bayes.

Each update scores a mini-batch with the current topics, scales its term counts to the corpus size and
blends them into the topics with a decaying learning rate. No per-document state is kept between updates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.blocks import Block
from topicloom.functions.inference import (
    digamma,
    stable_exp,
    allocate_topic_counts,
    term_affinities,
    variational_fixed_point,
)
from topicloom.functions.vectors import has_terms
from topicloom.matrix import random_matrix
from topicloom.matrix.base import BlockSums, Documents, TopicMatrix
from topicloom.matrix.rows import pack_within_ranges
from topicloom.model import TopicModel
from topicloom.operators.scoring import SCORING_TOLERANCE

log = logging.getLogger(__name__)

# Initial counts are concentrated around 1.
INIT_SHAPE = 100.0
INIT_MEAN = 1.0
# Documents are hashed onto a ring of this size, and mini-batches are consecutive ranges of the ring.
HASH_RING_SIZE = 2**30


def default_batch_fraction(corpus_size: int) -> float:
    """Return a fraction covering 5% of the corpus plus one document, so that tiny corpora still get a mini-batch."""
    return min(1.0, 0.05 + 1 / corpus_size)


def random_start(
    spark: SparkSession, group_sizes: Sequence[int], models: Sequence[tuple[int, int]]
) -> TopicMatrix:
    """Randomly initialize term counts for ``models``, given as (number of topics, seed) pairs."""
    return random_matrix(spark, group_sizes, models, INIT_SHAPE, INIT_MEAN)


def _expected_counts(
    block: Block, counts: np.ndarray, totals: np.ndarray, vocab_size: int, alpha: float
) -> BlockSums:
    """Compute a block's expected topic counts per term and its number of non-empty documents.

    A mini-batch uses only part of a large vocabulary, so each block computes affinities for just its own terms.
    """
    affinities = term_affinities(counts, totals, vocab_size)
    gamma = variational_fixed_point(block, affinities, alpha, SCORING_TOLERANCE)
    allocated_counts, _ = allocate_topic_counts(
        block, affinities, stable_exp(digamma(gamma))
    )
    return BlockSums(
        block.sum_by_term(allocated_counts), np.array([np.count_nonzero(block.lengths)])
    )


def _update(model: TopicModel, batch: DataFrame, tasks: int) -> TopicModel | None:
    """Return the model after one update, or None if the batch has no known terms."""
    settings = model.settings
    totals = model.topics.totals()
    alpha = settings.doc_concentration
    e_step = partial(
        _expected_counts, totals=totals, vocab_size=settings.vocab_size, alpha=alpha
    )
    batch_stats = model.topics.sweep(Documents(batch), e_step, tasks)
    batch_size = float(batch_stats.tallies.sum())
    if batch_size == 0:
        return None
    log.info("online update %d with %d documents", settings.iterations + 1, batch_size)
    learning_rate = (
        settings.learning_offset + settings.iterations + 1
    ) ** -settings.learning_decay
    batch_weight = learning_rate * settings.corpus_size / batch_size
    prior = learning_rate * settings.topic_concentration
    return model.advanced(
        1,
        model.topics.blended(
            1 - learning_rate, batch_stats.term_sums, batch_weight, prior
        ),
    )


def online_update(model: TopicModel, vectors: DataFrame) -> TopicModel:
    """Run one update on all of ``vectors``, a stored or checkpointed table. No-op if it has no known terms."""
    require(
        model.settings.corpus_size > 0,
        "the model doesn't say how many documents it was trained on",
    )
    return (
        _update(
            model,
            vectors.select("term_ids", "term_counts"),
            vectors.rdd.getNumPartitions(),
        )
        or model
    )


def run_online(
    model: TopicModel,
    vectors: DataFrame,
    key: str,
    batch_numbers: range,
    fraction: float,
    seed: int,
) -> TopicModel:
    """Update the model with the mini-batches in ``batch_numbers``, each a random ``fraction`` of the documents.

    A document's ring position is a hash of its ``key`` and the seed, so mini-batches don't depend on
    partitioning or retries, and each epoch visits every document once. Documents are packed into blocks once,
    ordered by position, and each update reads only the blocks in its hash range. An empty range leaves the
    counts unchanged but still decays the learning rate.
    """
    ring_position = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(HASH_RING_SIZE)).alias(
        "place"
    )
    bounds = [
        round(batch_no * fraction * HASH_RING_SIZE)
        for batch_no in (*batch_numbers, batch_numbers.stop)
    ]
    documents = vectors.filter(has_terms()).select(
        ring_position, "term_ids", "term_counts"
    )
    blocks = pack_within_ranges(
        documents,
        model.settings.k,
        sorted({bound % HASH_RING_SIZE for bound in bounds}),
    )
    cached_blocks = model.topics.placed(blocks).persist()
    try:
        tasks = cached_blocks.rdd.getNumPartitions()
        for start, end in pairwise(bounds):
            start, end = start % HASH_RING_SIZE, start % HASH_RING_SIZE + end - start
            batch = cached_blocks.filter(
                f"(place >= {start} AND place < {end}) OR place < {end - HASH_RING_SIZE}"
            )
            model = _update(model, batch, tasks) or model.advanced(1, model.topics)
    finally:
        cached_blocks.unpersist()
    return model
