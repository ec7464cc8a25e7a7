"""Streaming jobs that ingest or score incoming lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicloom.model import TopicModel
from topicloom.operators.corpus import valid_lines
from topicloom.operators.scoring import Scorer
from topicloom.streaming.line_stream import LineStream

DOCUMENT_SCHEMA = "line_id bigint, feed string, written_at timestamp, arrived_at timestamp, did bigint, content string"
MIXTURE_SCHEMA = "line_id bigint, did bigint, unknown_tokens bigint, known_tokens bigint, weights array<double>"


class IngestStream(LineStream):
    """Appends valid lines to the documents table and quarantines invalid lines."""

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        self.append("documents", valid_lines(raw_lines), batch_id)
        self.set_aside_invalid(raw_lines, batch_id)

    def documents(self) -> DataFrame:
        """Return the valid lines ingested so far, with ``did`` and ``content``."""
        return self.appended("documents", DOCUMENT_SCHEMA)


class ScoringStream(LineStream):
    """Appends each valid line's topic mixture to the mixtures table and quarantines invalid lines."""

    def __init__(self, model: TopicModel, folder: str) -> None:
        super().__init__(model.spark, folder)
        self._scorer = Scorer(model).ready()

    def process(self, raw_lines: DataFrame, batch_id: int) -> None:
        lines = valid_lines(raw_lines).select("line_id", "did", "content")
        self.append("mixtures", self._scorer.score(lines), batch_id)
        self.set_aside_invalid(raw_lines, batch_id)

    def mixtures(self) -> DataFrame:
        """Return the lines scored so far, with their topic ``weights``."""
        return self.appended("mixtures", MIXTURE_SCHEMA)
