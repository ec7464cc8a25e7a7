"""A catalog of models stored in three shared tables keyed by ``model_name``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import SettingsError
from topicloom.functions.text import Tokenizer
from topicloom.matrix import load_matrix
from topicloom.model import TopicModel
from topicloom.settings import EM, ONLINE, ModelSettings
from topicloom.sources.text_formats import parse_vocabulary_lines


@dataclass(frozen=True)
class ModelCatalog:
    """A catalog of saved models.

    Attributes:
        models: One row of settings per model.
        terms: ``model_name``, ``term_id`` and ``topic_counts``.
        vocab_lines: ``model_name``, ``line_no`` and ``raw_line`` of the vocabulary text files.
    """

    models: DataFrame
    terms: DataFrame
    vocab_lines: DataFrame

    def settings(self, name: str) -> ModelSettings:
        """Return a model's settings. Text-format vocabularies are matched case-sensitively."""
        row = (
            self.models.filter(F.col("model_name") == name)
            .drop("model_name", "saved_at")
            .first()
        )
        if row is None:
            raise SettingsError(f"there is no saved model called {name!r}")
        return ModelSettings(**row.asDict(), tokenizer=Tokenizer.SPACES)

    def term_counts(self, name: str) -> DataFrame:
        """Return ``term_id`` and ``topic_counts`` for a model, without checking completeness."""
        return self.terms.filter(F.col("model_name") == name).drop("model_name")

    def vocabulary(self, name: str, settings: ModelSettings | None = None) -> DataFrame:
        """Return a model's vocabulary as ``term``, ``term_id`` and ``line_no``."""
        vocab_size = F.lit((settings or self.settings(name)).vocab_size)
        lines = self.vocab_lines.filter(F.col("model_name") == name)
        return parse_vocabulary_lines(lines.withColumn("vocab_size", vocab_size))

    def model(self, name: str, documents: DataFrame | None = None) -> TopicModel:
        """Load one model, or raise :class:`IncompleteModelError`."""
        settings = self.settings(name)
        topics = load_matrix(self.term_counts(name), settings.vocab_size, settings.k)
        return TopicModel(settings, topics, self.vocabulary(name, settings), documents)

    def _with_sizes(self, df: DataFrame) -> DataFrame:
        return df.join(self.models.select("model_name", "vocab_size"), "model_name")

    def all_term_counts(self) -> DataFrame:
        """Return the term counts of all models that have a settings row."""
        return self.terms.join(self.models, "model_name", "left_semi")

    def all_vocabularies(self) -> DataFrame:
        """Return the vocabularies of all models."""
        return parse_vocabulary_lines(
            self._with_sizes(self.vocab_lines), by=["model_name"]
        )

    def validate(self) -> DataFrame:
        """Report each model's missing term counts and vocabulary issues, and whether it is ``usable`` for scoring."""
        vocab_size = F.col("vocab_size")
        term_stats = (
            self._with_sizes(self.terms)
            .filter(F.col("term_id").between(0, vocab_size - 1))
            .groupBy("model_name")
            .agg(F.count_distinct("term_id").alias("counted"))
        )
        vocab_stats = (
            self.all_vocabularies()
            .groupBy("model_name", "term_id")
            .agg(F.count("*").alias("n"))
            .groupBy("model_name")
            .agg(
                F.count("*").alias("named"),
                F.count_if(F.col("n") > 1).alias("shared"),
                F.sum("n").alias("entries"),
            )
        )
        line_counts = self.vocab_lines.groupBy("model_name").agg(
            F.count("*").alias("lines")
        )
        model_stats = self.models
        for stats in (term_stats, vocab_stats, line_counts):
            model_stats = model_stats.join(stats, "model_name", "left")
        return model_stats.fillna(0).select(
            "model_name",
            F.lower("algorithm").alias("algorithm"),
            (vocab_size - F.col("counted")).alias("missing_indices"),
            (vocab_size - F.col("named")).alias("unnamed_indices"),
            F.col("shared").alias("shared_indices"),
            (F.col("lines") - F.col("entries")).alias("unused_lines"),
            (
                F.lower("algorithm").isin(EM, ONLINE) & (F.col("counted") == vocab_size)
            ).alias("usable"),
        )
