"""Fit models to a prepared corpus with the EM or online algorithm."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import functions as F

from topicloom.errors import EmptyCorpusError, require
from topicloom.matrix import load_matrix
from topicloom.matrix.base import TopicMatrix
from topicloom.model import TopicModel
from topicloom.operators import em, online
from topicloom.operators.topics import counts_by_term
from topicloom.plans.prepare import Corpus
from topicloom.settings import EM, ModelSettings, TrainingSettings
from topicloom.sources.checkpoints import TrainingCheckpoints, compute_fingerprint

log = logging.getLogger(__name__)

# Initial count in every topic for terms missing from the previous model during a warm start.
NEW_TERM_COUNT = 1.0


def _model_settings(corpus: Corpus, settings: TrainingSettings) -> ModelSettings:
    totals = corpus.totals
    if totals.known_tokens == 0:
        raise EmptyCorpusError("the corpus holds no term to train on")
    return settings.for_corpus(totals.vocab_size, totals.n_docs, corpus.tokenizer)


def _remap_topic_counts(previous_model: TopicModel, corpus: Corpus) -> TopicMatrix:
    """Remap a model's topic counts to the term ids of the corpus vocabulary."""
    k = previous_model.settings.k
    counts = F.coalesce("topic_counts", F.array_repeat(F.lit(NEW_TERM_COUNT), k))
    terms = corpus.vocabulary.join(
        counts_by_term(previous_model), "term", "left"
    ).withColumn("topic_counts", counts)
    return load_matrix(terms, corpus.totals.vocab_size, k)


def _initialize_model(
    corpus: Corpus, settings: TrainingSettings, start_from: TopicModel | None
) -> TopicModel:
    model_settings = _model_settings(corpus, settings)
    if start_from is None:
        random_init = (
            em.random_start if settings.algorithm == EM else online.random_start
        )
        topics = random_init(
            corpus.vectors.sparkSession,
            [model_settings.vocab_size],
            [(settings.k, settings.seed)],
        )
    else:
        require(
            start_from.settings.k == settings.k,
            f"the model to start from has {start_from.settings.k} topics",
        )
        topics = _remap_topic_counts(start_from, corpus)
    return TopicModel(model_settings, topics, corpus.vocabulary)


def _should_stop_early(
    settings: TrainingSettings, log_likelihoods: Sequence[float]
) -> bool:
    return settings.tolerance is not None and em.has_converged(
        log_likelihoods, settings.tolerance, em.WARM_UP_PASSES
    )


def _advance(
    corpus: Corpus, settings: TrainingSettings, model: TopicModel, iterations: range
) -> TopicModel:
    if settings.algorithm == EM:
        documents = corpus.vectors if model.documents is None else model.documents
        should_stop = partial(_should_stop_early, settings)
        return em.resume_training(
            model, documents, len(iterations), settings.checkpoint_interval, should_stop
        )
    fraction = settings.batch_fraction or online.default_batch_fraction(
        model.settings.corpus_size
    )
    return online.run_online(
        model, corpus.vectors, corpus.key, iterations, fraction, settings.seed
    )


def run_resumable(
    initialize: Callable[[], TopicModel],
    train: Callable[[TopicModel, range], TopicModel],
    iterations: int,
    interval: int,
    checkpoints: TrainingCheckpoints,
    should_stop: Callable[[TopicModel], bool] = lambda model: False,
) -> TopicModel:
    """Train from the last complete checkpoint or ``initialize()``, checkpointing every ``interval`` iterations."""
    require(interval >= 1, "checkpoint_interval must be at least 1")
    completed, model = checkpoints.latest(
        range(interval, iterations + 1, interval)
    ) or (0, initialize())
    if completed:
        log.info("going on from %s", checkpoints.path(completed))
    while completed < iterations and not should_stop(model):
        iteration_range = range(completed, min(completed + interval, iterations))
        model = train(model, iteration_range)
        completed = iteration_range.stop
        if completed % interval == 0:
            checkpoints.save(completed, model)
    return model


def fit(
    corpus: Corpus,
    settings: TrainingSettings,
    checkpoint_dir: str | None = None,
    start_from: TopicModel | None = None,
) -> TopicModel:
    """Train a model on a corpus.

    Args:
        corpus: The documents and their vocabulary.
        settings: The algorithm and its parameters.
        checkpoint_dir: Lets an interrupted run resume from its last checkpoint when restarted
            with the same arguments. The result matches that of an uninterrupted run.
        start_from: A previous model to warm-start from instead of initializing randomly, so topic ids keep
            their meaning. Its terms are matched by text, so the vocabulary may have changed.
    """
    initial_model = _initialize_model(corpus, settings, start_from)
    train = partial(_advance, corpus, settings)
    if checkpoint_dir is None or settings.max_iterations == 0:
        return train(initial_model, range(settings.max_iterations))
    fingerprint = compute_fingerprint(
        settings, corpus.vocabulary, corpus.vectors, initial_model.topics.frame()
    )
    return run_resumable(
        lambda: initial_model,
        train,
        settings.max_iterations,
        settings.checkpoint_interval,
        TrainingCheckpoints(initial_model.spark, checkpoint_dir, fingerprint),
        lambda model: _should_stop_early(settings, model.log_likelihoods),
    )


def can_share_passes(candidates: Sequence[TrainingSettings]) -> bool:
    """Return whether all candidates use EM with the same fixed number of iterations."""
    configs = {
        (settings.algorithm, settings.max_iterations, settings.tolerance)
        for settings in candidates
    }
    return configs == {(EM, candidates[0].max_iterations, None)}


def fit_together(
    corpus: Corpus, candidates: Sequence[TrainingSettings]
) -> list[TopicModel]:
    """Train several EM models in shared passes over the corpus. The results match training each one separately."""
    require(
        can_share_passes(candidates),
        "models that are trained together need em and the same number of passes",
    )
    configs = [_model_settings(corpus, settings) for settings in candidates]
    seeds = [(settings.k, settings.seed) for settings in candidates]
    initial_topics = em.random_start(
        corpus.vectors.sparkSession, [corpus.totals.vocab_size], seeds
    )
    result = em.run_em(
        corpus.vectors,
        initial_topics,
        configs,
        candidates[0].max_iterations,
        candidates[0].checkpoint_interval,
    )
    trained = []
    for config, topic_slice, log_likelihoods in zip(
        configs, em.topic_slices(configs), result.log_likelihoods
    ):
        documents = result.documents.withColumn(
            "topic_counts", F.slice("topic_counts", topic_slice.start + 1, config.k)
        )
        initial_model = TopicModel(
            config, initial_topics.columns(topic_slice), corpus.vocabulary
        )
        trained.append(
            initial_model.advanced(
                result.passes,
                result.topics.columns(topic_slice),
                documents,
                log_likelihoods,
            )
        )
    return trained
