"""Score incoming lines and retrain the model from within the stream when drift is detected."""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.model import TopicModel
from topicloom.operators.corpus import valid_lines
from topicloom.operators.scoring import Scorer
from topicloom.plans.fit import fit
from topicloom.plans.prepare import corpus_from_lines
from topicloom.plans.upserts import build_revised_corpus
from topicloom.runtime import run_concurrently
from topicloom.settings import TrainingSettings
from topicloom.sources import files
from topicloom.sources.model_store import is_model_dir, load_model, save_model
from topicloom.streaming.ingest import MIXTURE_SCHEMA
from topicloom.streaming.line_stream import LINE_SCHEMA, LineStream

SCORE_SCHEMA = f"{MIXTURE_SCHEMA}, log_likelihood double, model_version int"
HISTORY_SCHEMA = (
    "batch bigint, model_version int, n_lines bigint, n_terms bigint, unknown_rate double, perplexity double, "
    "baseline_unknown_rate double, baseline_perplexity double, retrained boolean"
)

# With the fair scheduler, a dedicated pool keeps retraining from starving the scoring jobs.
TRAINING_POOL = "retraining"


class FitMetrics(NamedTuple):
    """Additive metrics that measure how well a model fits a set of lines."""

    n_lines: int = 0
    known_tokens: int = 0
    unknown_tokens: int = 0
    log_likelihood: float = 0.0

    def plus(self, other: FitMetrics) -> FitMetrics:
        """Return the element-wise sum of these metrics and ``other``."""
        return FitMetrics(*(left + right for left, right in zip(self, other)))

    @property
    def n_terms(self) -> int:
        """Total token count under the model's tokenizer. Stop words count as unknown, as they do in the baseline."""
        return self.known_tokens + self.unknown_tokens

    @property
    def unknown_rate(self) -> float | None:
        """Fraction of tokens that are out of vocabulary."""
        return self.unknown_tokens / self.n_terms if self.n_terms else None

    @property
    def perplexity(self) -> float | None:
        """Perplexity of the in-vocabulary tokens."""
        return (
            math.exp(-self.log_likelihood / self.known_tokens)
            if self.known_tokens
            else None
        )


class DriftState(NamedTuple):
    """The model version, baseline metrics from the first lines it scored, and recent metrics not yet evaluated."""

    version: int = 0
    baseline: FitMetrics = FitMetrics()
    recent: FitMetrics = FitMetrics()


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for detecting model drift.

    Attributes:
        max_perplexity_rise: Allowed relative increase in in-vocabulary perplexity over the baseline.
        max_unknown_rise: Allowed absolute increase in the out-of-vocabulary rate over the baseline.
        min_terms: Minimum token count per evaluation. Smaller samples are too noisy, so small batches are accumulated.
    """

    max_perplexity_rise: float = 0.05
    max_unknown_rise: float = 0.03
    min_terms: int = 1000

    def __post_init__(self) -> None:
        require(self.min_terms > 0, "min_terms must be positive")

    def after(self, watch: DriftState, batch: FitMetrics) -> DriftState:
        """Return the drift state updated with a batch's metrics. An incremented ``version`` triggers retraining."""
        recent = watch.recent.plus(batch)
        if recent.n_terms < self.min_terms:
            return watch._replace(recent=recent)
        if watch.baseline.n_terms == 0:
            return DriftState(watch.version, baseline=recent)
        if self._has_drifted(recent, watch.baseline):
            return DriftState(watch.version + 1)
        return DriftState(watch.version, watch.baseline)

    def _has_drifted(self, recent: FitMetrics, baseline: FitMetrics) -> bool:
        perplexity = recent.perplexity or math.inf
        baseline_perplexity = baseline.perplexity or math.inf
        return (
            perplexity >= baseline_perplexity * (1 + self.max_perplexity_rise)
            or recent.unknown_rate > baseline.unknown_rate + self.max_unknown_rise
        )


class DriftStream(LineStream):
    """Scores each batch with the serving model and monitors it for drift.

    On drift, a new model with a new vocabulary is trained on the corpus upserted with the lines received so far.
    It is warm-started from the serving model, preserving the number and order of topics. Training runs in the
    background: batches are scored with the old model until the new one is fully saved.

    Version 0 is the initial model; later versions are stored in ``folder/models/<version>``. Each batch ends by
    writing an entry to ``folder/history``, from which the next batch loads its state. Interrupted retraining
    therefore restarts with the next batch.
    """

    def __init__(
        self,
        model: TopicModel,
        corpus_lines: DataFrame,
        stop_words: DataFrame,
        settings: TrainingSettings,
        folder: str,
        policy: DriftPolicy = DriftPolicy(),
    ) -> None:
        require(
            settings.k == model.settings.k,
            "retraining keeps the model's number of topics",
        )
        super().__init__(model.spark, folder)
        self._corpus_lines = corpus_lines.select("line_id", "raw_line")
        self._stop_words = stop_words
        self._settings = settings
        self._policy = policy
        self._serving = (0, Scorer(model).ready())
        self._trainer = ThreadPoolExecutor(max_workers=1)
        self._training: Future | None = None

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        if not files.exists(self.spark, self._entry_path(batch_id)):
            self._score_and_assess(raw_lines, batch_id)
        if self._training and self._training.done():
            self.await_retraining()
        version = self._watch_after(batch_id).version
        if not self._training and not self._is_ready(version):
            # List the files here, between batches, so training never reads a partially written batch.
            corpus = build_revised_corpus(
                self._corpus_lines, self.appended("lines", LINE_SCHEMA)
            )
            self._training = self._trainer.submit(
                self._retrain, corpus, self._scorer(version - 1).model, version
            )

    def await_retraining(self) -> None:
        """Wait for any retraining in progress and propagate its exception. Call this before stopping the session."""
        try:
            if future := self._training:
                future.result()
        finally:
            self._training = None

    def _score_and_assess(self, raw_lines: DataFrame, batch_id: int) -> None:
        state = self._watch_after(batch_id - 1) if batch_id else DriftState()
        version = state.version if self._is_ready(state.version) else state.version - 1
        batch_metrics, *_ = run_concurrently(
            self.spark,
            lambda: self._score(raw_lines, batch_id, version),
            lambda: self.append("lines", raw_lines, batch_id),
            lambda: self.set_aside_invalid(raw_lines, batch_id),
        )
        next_state = (
            self._policy.after(state, batch_metrics)
            if version == state.version
            else state
        )
        entry = {
            "batch": batch_id,
            "model_version": version,
            "n_lines": batch_metrics.n_lines,
            "n_terms": batch_metrics.n_terms,
            "unknown_rate": batch_metrics.unknown_rate,
            "perplexity": batch_metrics.perplexity,
            "baseline_unknown_rate": state.baseline.unknown_rate,
            "baseline_perplexity": state.baseline.perplexity,
            "retrained": next_state.version > state.version,
            "watch": next_state,
        }
        files.publish_json(self.spark, self._entry_path(batch_id), entry)

    def mixtures(self) -> DataFrame:
        """Return the lines scored so far, each with the ``model_version`` that scored it."""
        return self.appended("mixtures", SCORE_SCHEMA)

    def history(self) -> DataFrame:
        """Return the model version, fit metrics, baseline metrics and retraining decision for each batch."""
        path = f"{self.folder}/history"
        return self.spark.read.json(
            [path] if files.exists(self.spark, path) else [],
            HISTORY_SCHEMA,
            multiLine=True,
        )

    def _entry_path(self, batch_id: int) -> str:
        return f"{self.folder}/history/{batch_id:012d}.json"

    def _watch_after(self, batch_id: int) -> DriftState:
        version, baseline, recent = files.read_json(
            self.spark, self._entry_path(batch_id)
        )["watch"]
        return DriftState(version, FitMetrics(*baseline), FitMetrics(*recent))

    def _model_path(self, version: int) -> str:
        return f"{self.folder}/models/{version}"

    def _is_ready(self, version: int) -> bool:
        return version == 0 or is_model_dir(self.spark, self._model_path(version))

    def _scorer(self, version: int) -> Scorer:
        if self._serving[0] != version:
            self._serving = (
                version,
                Scorer(load_model(self.spark, self._model_path(version))),
            )
        return self._serving[1]

    def _score(self, raw_lines: DataFrame, batch_id: int, version: int) -> FitMetrics:
        """Score a batch, write its topic mixtures and return the aggregated fit metrics."""
        scorer = self._scorer(version)
        lines = valid_lines(raw_lines).select("line_id", "did", "content")
        scored = scorer.mixtures_with_fit(scorer.vectorize_pending(lines))
        stored = self.append(
            "mixtures", scored.withColumn("model_version", F.lit(version)), batch_id
        )
        sums = stored.agg(
            F.count("*"),
            F.sum("known_tokens"),
            F.sum("unknown_tokens"),
            F.sum("log_likelihood"),
        ).first()
        return FitMetrics(*(value or 0 for value in sums))

    def _retrain(
        self, raw_lines: DataFrame, serving_model: TopicModel, version: int
    ) -> None:
        self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", TRAINING_POOL)
        corpus = corpus_from_lines(
            raw_lines, self._stop_words, self._settings.vocab_size
        )
        model = fit(corpus, self._settings, start_from=serving_model)
        if not self._is_ready(version):
            save_model(model.for_scoring(), self._model_path(version))
