"""The topic model representation shared between jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from topicloom.errors import require
from topicloom.matrix.base import TopicMatrix
from topicloom.settings import ModelSettings


@dataclass(frozen=True)
class TopicModel:
    """A topic model trained with either algorithm.

    Attributes:
        settings: The model's dimensions, priors and tokenization rule.
        topics: The expected count of each term in each topic.
        vocabulary: ``term`` and ``term_id``, plus ``freq`` if built from a corpus or ``line_no``
            if read from text. In the text format, an id may map to several terms or none.
        documents: The training documents' vectors with their ``topic_counts``, if retained.
        log_likelihoods: The training log-likelihood before each EM pass run by this library.
        loaded_from: The directory backing the model's DataFrames, if it was loaded from storage.
    """

    settings: ModelSettings
    topics: TopicMatrix
    vocabulary: DataFrame
    documents: DataFrame | None = None
    log_likelihoods: tuple[float, ...] = ()
    loaded_from: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The model's SparkSession."""
        return self.topics.spark

    def training_documents(self) -> DataFrame:
        """Return the training ``documents``, raising an error if they weren't retained."""
        require(
            self.documents is not None,
            "this needs an em model that was saved with its documents",
        )
        return self.documents

    def for_scoring(self) -> TopicModel:
        """Return a copy without the per-document state, which scoring doesn't need."""
        return replace(self, documents=None)

    def advanced(
        self,
        iterations: int,
        topics: TopicMatrix,
        documents: DataFrame | None = None,
        history: Sequence[float] = (),
    ) -> TopicModel:
        """Return a copy with the counts and log-likelihood ``history`` from ``iterations`` more passes or updates."""
        settings = replace(
            self.settings, iterations=self.settings.iterations + iterations
        )
        log_likelihoods = (*self.log_likelihoods, *history)
        return replace(
            self,
            settings=settings,
            topics=topics,
            documents=documents,
            log_likelihoods=log_likelihoods,
        )
