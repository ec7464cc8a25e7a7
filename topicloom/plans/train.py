"""The training job: prepare a corpus, fit a model, write the requested outputs and report metrics."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.model import TopicModel
from topicloom.operators.evaluation import training_log_likelihood
from topicloom.operators.mixtures import top_topics, training_mixtures
from topicloom.operators.scoring import Scorer
from topicloom.operators.topics import describe_topics
from topicloom.plans.fit import fit
from topicloom.plans.prepare import (
    Corpus,
    CorpusTotals,
    corpus_from_documents,
    corpus_from_lines,
    quarantine,
)
from topicloom.runtime import checkpoint, run_concurrently
from topicloom.settings import TrainingSettings
from topicloom.sources import text_formats
from topicloom.sources.files import PARQUET, TEXT, overwrite_table, overwrite_text
from topicloom.sources.model_store import save_model

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingOutputs:
    """Output configuration for a training run. Outputs without a path are skipped; the rest are overwritten.

    Attributes:
        model_dir: The model with its vocabulary, settings and, for EM, training documents.
        vocab_dir: A standalone copy of the vocabulary.
        topic_words_dir: The top ``words_per_topic`` words of each topic by weight.
        mixtures_dir: Each document's topic mixture.
        top_topics_dir: The top ``topics_per_document`` topics of each document, with the count clamped to [1, k].
        rejects_dir: A table of invalid lines with their rejection reasons.
        report_dir: The :class:`TrainingReport` as single-line JSON.
        output_format: ``text`` or ``parquet``, for the vocabulary, words, mixtures and top topics.
    """

    model_dir: str | None = None
    vocab_dir: str | None = None
    topic_words_dir: str | None = None
    mixtures_dir: str | None = None
    top_topics_dir: str | None = None
    rejects_dir: str | None = None
    report_dir: str | None = None
    words_per_topic: int = 10
    topics_per_document: int = 1
    output_format: str = TEXT

    def __post_init__(self) -> None:
        require(self.words_per_topic > 0, "words_per_topic must be positive")
        require(
            self.output_format in (TEXT, PARQUET),
            "output_format must be text or parquet",
        )

    @classmethod
    def under(cls, base_dir: str, **overrides) -> TrainingOutputs:
        """Assign each output a subdirectory of ``base_dir`` named after it, then apply ``overrides``."""
        names = [field.name for field in fields(cls) if field.name.endswith("_dir")]
        return cls(
            **(
                {name: f"{base_dir}/{name.removesuffix('_dir')}" for name in names}
                | overrides
            )
        )

    def paths(self) -> list[str]:
        """Return the directories that will be overwritten."""
        return [
            path
            for name, path in asdict(self).items()
            if name.endswith("_dir") and path
        ]


@dataclass(frozen=True)
class TrainingReport:
    """Metrics for a training run. The log-likelihood is EM-only, and its average includes empty documents."""

    corpus: CorpusTotals
    rejected_lines: dict[str, int]
    iterations: int
    preparation_seconds: float
    training_seconds: float
    avg_log_likelihood: float | None

    def to_json(self) -> str:
        """Serialize the report as single-line JSON."""
        return json.dumps(asdict(self) | {"corpus": self.corpus._asdict()})


class TrainingResults:
    """Lazily computed results of a model on its training corpus."""

    def __init__(
        self, model: TopicModel, corpus: Corpus, outputs: TrainingOutputs
    ) -> None:
        self.model = model
        self._corpus = corpus
        self._outputs = outputs

    @cached_property
    def topic_words(self) -> DataFrame:
        """The top words of each topic by weight."""
        return checkpoint(describe_topics(self.model, self._outputs.words_per_topic))

    @cached_property
    def mixtures(self) -> DataFrame:
        """The ``known_tokens`` and topic ``weights`` of each document.

        EM computes these during training for non-empty documents. An online model has to score the corpus.
        """
        if self.model.documents is not None:
            return training_mixtures(self.model.documents)
        return checkpoint(Scorer(self.model).mixtures(self._corpus.vectors))

    def avg_log_likelihood(self) -> float | None:
        """Return the average log-likelihood per document for an EM model, or None otherwise."""
        if self.model.documents is None:
            return None
        return (
            training_log_likelihood(self.model).first()["log_likelihood"]
            / self._corpus.totals.n_docs
        )

    def write(self) -> None:
        """Write all configured outputs concurrently."""
        run_concurrently(
            self.model.spark, self._write_model, self._write_words, self._write_mixtures
        )

    def _write(self, path: str, table: DataFrame, lines: DataFrame) -> None:
        if self._outputs.output_format == TEXT:
            overwrite_text(lines, path)
        else:
            overwrite_table(table, path)

    def _write_model(self) -> None:
        if path := self._outputs.model_dir:
            save_model(self.model, path)
        if path := self._outputs.vocab_dir:
            self._write(
                path,
                self.model.vocabulary,
                text_formats.format_vocabulary_lines(self.model.vocabulary),
            )

    def _write_words(self) -> None:
        if path := self._outputs.topic_words_dir:
            self._write(
                path,
                self.topic_words,
                text_formats.format_topic_word_lines(self.topic_words),
            )

    def _write_mixtures(self) -> None:
        if path := self._outputs.mixtures_dir:
            self._write(
                path, self.mixtures, text_formats.format_mixture_lines(self.mixtures)
            )
        if path := self._outputs.top_topics_dir:
            n = self._outputs.topics_per_document
            self._write(
                path,
                top_topics(self.mixtures, n),
                text_formats.format_top_topic_lines(self.mixtures, n),
            )


@dataclass(frozen=True)
class TrainingJob:
    """An end-to-end training job. See :func:`fit` for ``checkpoint_dir`` and ``start_from``."""

    settings: TrainingSettings = TrainingSettings()
    outputs: TrainingOutputs = TrainingOutputs()
    checkpoint_dir: str | None = None
    start_from: TopicModel | None = None

    def on_lines(
        self, raw_lines: DataFrame, stop_words: DataFrame
    ) -> tuple[TrainingResults, TrainingReport]:
        """Train on rows of ``line_id`` and ``raw_line``, read from text directories or a table."""
        return self._run(partial(corpus_from_lines, raw_lines, stop_words), raw_lines)

    def on_documents(
        self, documents: DataFrame, stop_words: DataFrame
    ) -> tuple[TrainingResults, TrainingReport]:
        """Train on a table of ``did`` and ``content`` with one row per document."""
        return self._run(partial(corpus_from_documents, documents, stop_words), None)

    def _quarantine(self, raw_lines: DataFrame | None) -> dict[str, int]:
        if raw_lines is None or not self.outputs.rejects_dir:
            return {}
        return quarantine(raw_lines, self.outputs.rejects_dir)[1]

    def _run(
        self, build_corpus: Callable[[int], Corpus], raw_lines: DataFrame | None
    ) -> tuple[TrainingResults, TrainingReport]:
        started_at = time.perf_counter()
        corpus = build_corpus(self.settings.vocab_size)
        prepared_at = time.perf_counter()
        model = fit(corpus, self.settings, self.checkpoint_dir, self.start_from)
        trained_at = time.perf_counter()

        results = TrainingResults(model, corpus, self.outputs)
        _, avg_log_likelihood, reject_counts = run_concurrently(
            model.spark,
            results.write,
            results.avg_log_likelihood,
            partial(self._quarantine, raw_lines),
        )
        durations = (prepared_at - started_at, trained_at - prepared_at)
        report = TrainingReport(
            corpus.totals,
            reject_counts,
            model.settings.iterations,
            *durations,
            avg_log_likelihood,
        )
        log.info("trained %s", report.to_json())
        if path := self.outputs.report_dir:
            overwrite_text(
                model.spark.range(1, numPartitions=1).select(F.lit(report.to_json())),
                path,
            )
        return results, report
