"""Jobs that start from a saved model: continued training, retraining on a new corpus and online updates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from topicloom.errors import require
from topicloom.functions.text import Tokenizer
from topicloom.model import TopicModel
from topicloom.operators import em
from topicloom.operators.corpus import valid_lines
from topicloom.operators.online import online_update
from topicloom.operators.vectorize import Vectorizer
from topicloom.plans.fit import run_resumable
from topicloom.plans.prepare import Corpus
from topicloom.runtime import checkpoint, create_small_dataframe
from topicloom.settings import DEFAULT_CHECKPOINT_INTERVAL, ONLINE
from topicloom.sources.checkpoints import TrainingCheckpoints, compute_fingerprint
from topicloom.sources.model_store import save_model

TRACE_SCHEMA = (
    "pass_no int, log_likelihood double, avg_log_likelihood double, converged boolean"
)


def _run_additional_passes(model: TopicModel, passes: range) -> TopicModel:
    return em.resume_training(
        model, model.training_documents(), len(passes), checkpoint_interval=len(passes)
    )


def continue_training(
    model: TopicModel,
    passes: int,
    model_dir: str,
    checkpoint_dir: str | None = None,
    checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL,
) -> TopicModel:
    """Run more EM passes over a model's training documents and save the result to a new ``model_dir``.

    If ``checkpoint_dir`` is set, an interrupted run resumes from its last checkpoint when restarted.
    """
    documents = model.training_documents()
    if checkpoint_dir is None:
        trained_model = em.resume_training(
            model, documents, passes, checkpoint_interval
        )
    else:
        fingerprint = compute_fingerprint(
            model.settings, model.topics.frame(), model.vocabulary, documents
        )
        checkpoints = TrainingCheckpoints(model.spark, checkpoint_dir, fingerprint)
        trained_model = run_resumable(
            lambda: model,
            _run_additional_passes,
            passes,
            checkpoint_interval,
            checkpoints,
        )
    save_model(trained_model, model_dir)
    return trained_model


def retrain_on_corpus(
    model: TopicModel,
    raw_lines: DataFrame,
    passes: int,
    model_dir: str,
    checkpoint_dir: str,
    checkpoint_interval: int = DEFAULT_CHECKPOINT_INTERVAL,
    stop_after: int | None = None,
) -> TopicModel | None:
    """Retrain an EM model on another corpus, keeping its vocabulary, and save it to ``model_dir``.

    If ``stop_after`` is less than ``passes``, for example to fit a time budget, the run stops after that pass
    and returns None without saving the final model. A restart resumes from the last complete checkpoint and
    produces the same result as an uninterrupted run.
    """

    def initialize_model() -> TopicModel:
        vectorizer = Vectorizer(model.vocabulary)
        corpus = Corpus.of(
            vectorizer.documents(valid_lines(raw_lines)),
            vectorizer,
            Tokenizer.WHITESPACE,
        )
        settings = replace(
            model.settings, corpus_size=corpus.totals.n_docs, tokenizer=corpus.tokenizer
        )
        return TopicModel(
            settings,
            model.topics,
            corpus.vocabulary,
            corpus.vectors,
            loaded_from=model.loaded_from,
        )

    fingerprint = compute_fingerprint(
        model.settings,
        model.topics.frame(),
        model.vocabulary,
        raw_lines.select("raw_line"),
    )
    checkpoints = TrainingCheckpoints(model.spark, checkpoint_dir, fingerprint)
    last_pass = passes if stop_after is None else min(passes, stop_after)
    trained_model = run_resumable(
        initialize_model,
        _run_additional_passes,
        last_pass,
        checkpoint_interval,
        checkpoints,
    )
    if last_pass < passes:
        return None
    save_model(trained_model, model_dir)
    return trained_model


def convergence_trace(
    model: TopicModel, tolerance: float, max_passes: int
) -> DataFrame:
    """Train until convergence or ``max_passes`` and return the log-likelihood per pass; pass 0 is the input model.

    Each pass computes the log-likelihood of its input counts, so the full trace costs only one
    extra pass.
    """

    def has_converged(trace: Sequence[float]) -> bool:
        return em.has_converged(trace, tolerance)

    documents = model.training_documents()
    [trace] = em.run_em(
        documents, model.topics, [model.settings], max_passes + 1, stop=has_converged
    ).log_likelihoods
    n_docs = documents.count()
    rows = [
        (
            pass_no,
            log_likelihood,
            log_likelihood / n_docs if n_docs else None,
            has_converged(trace[: pass_no + 1]),
        )
        for pass_no, log_likelihood in enumerate(trace)
    ]
    return create_small_dataframe(model.spark, rows, TRACE_SCHEMA)


def update_online_model(
    model: TopicModel, texts: DataFrame, model_dir: str
) -> TopicModel:
    """Update an online model with new ``content`` as a single mini-batch and save it to a new ``model_dir``."""
    require(
        model.settings.algorithm == ONLINE,
        "only online models can be updated with a mini-batch",
    )
    vectorizer = Vectorizer(model.vocabulary)
    vectors = checkpoint(
        vectorizer.transform(texts.select("content"), Tokenizer.WHITESPACE)
    )
    updated_model = online_update(
        replace(model, vocabulary=vectorizer.vocabulary), vectors
    )
    save_model(updated_model, model_dir)
    return updated_model
