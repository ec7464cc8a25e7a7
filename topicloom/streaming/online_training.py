"""Incrementally train an online model on incoming lines, with one update per UTC arrival date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.text import Tokenizer
from topicloom.functions.times import to_utc_date
from topicloom.functions.vectors import has_terms
from topicloom.model import TopicModel
from topicloom.operators.corpus import valid_lines
from topicloom.operators.online import online_update
from topicloom.operators.vectorize import Vectorizer
from topicloom.settings import ONLINE
from topicloom.sources import files
from topicloom.sources.model_store import MANIFEST_FILE, load_model, save_model
from topicloom.streaming.line_stream import LineStream

VECTOR_SCHEMA = "term_ids array<bigint>, term_counts array<bigint>, day date"


class OnlineTrainingStream(LineStream):
    """Stores each day's count vectors and trains on them as one mini-batch once data for a later day arrives.

    A day is closed when its model is saved to ``folder/models/<day>``. The latest fully saved model is the only
    state, so a restart can't apply a day twice. The vocabulary is fixed to that of the initial model.
    Lines are expected in arrival order; late lines are assigned to the day after the last closed day.
    """

    def __init__(self, model: TopicModel, folder: str) -> None:
        require(
            model.settings.algorithm == ONLINE,
            "only online models can learn from a stream",
        )
        super().__init__(model.spark, folder)
        self._vectorizer = Vectorizer(model.vocabulary)
        self._first_model = replace(model, vocabulary=self._vectorizer.vocabulary)
        manifest_path = files.find_last_match(
            self.spark, f"{folder}/models", f"*/{MANIFEST_FILE}"
        )
        self._closed_day = (
            date.fromisoformat(manifest_path.split("/")[-2]) if manifest_path else None
        )
        # IDs of batches that may contain an open day. Only the first lookup lists all batch partitions.
        self._open_batches: set[int] | None = None

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        if not files.exists(
            self.spark, f"{self.folder}/vectors/batch={batch_id}/_SUCCESS"
        ):
            day = to_utc_date("arrived_at")
            if closed_day := self.last_closed_day():
                day = F.greatest(day, F.lit(closed_day + timedelta(days=1)))
            lines = valid_lines(raw_lines).select(day.alias("day"), "content")
            vectors = self._vectorizer.transform(lines, Tokenizer.WHITESPACE).filter(
                has_terms()
            )
            files.overwrite_table(
                vectors, f"{self.folder}/vectors/batch={batch_id}", "day"
            )
        if self._open_batches is not None:
            self._open_batches.add(batch_id)
        self._learn(self._open_days()[:-1])

    def close_last_day(self) -> TopicModel:
        """Train on the remaining open day and return the model. Call this once all of that day's data has arrived."""
        self._learn(self._open_days())
        return self.model()

    def last_closed_day(self) -> date | None:
        """Return the latest day of data included in the saved model."""
        return self._closed_day

    def model(self) -> TopicModel:
        """Return the model as of the last closed day, or the initial model if no day is closed."""
        closed_day = self.last_closed_day()
        return (
            load_model(self.spark, f"{self.folder}/models/{closed_day}")
            if closed_day
            else self._first_model
        )

    def _open_vectors(self) -> DataFrame:
        vectors = self.appended("vectors", VECTOR_SCHEMA, self._open_batches)
        return (
            vectors.filter(F.col("day") > self._closed_day)
            if self._closed_day
            else vectors
        )

    def _open_days(self) -> list[date]:
        open_partitions = (
            self._open_vectors().select("batch", "day").distinct().collect()
        )
        self._open_batches = {row.batch for row in open_partitions}
        return sorted({row.day for row in open_partitions})

    def _learn(self, days: list[date]) -> None:
        if not days:
            return
        model = self.model()
        vectors = self._open_vectors()
        for day in days:
            model = online_update(model, vectors.filter(F.col("day") == day))
            save_model(model, f"{self.folder}/models/{day}")
            self._closed_day = day
