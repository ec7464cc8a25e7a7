"""Document, term count and score tables, updated incrementally from deliveries of new lines.

A delivery is a named batch of rows with ``line_id``, ``written_at``, ``arrived_at`` and ``raw_line``. Updates to
all three tables are idempotent and do not depend on delivery order or on how lines are split across deliveries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.times import to_utc_date, version_timestamp
from topicloom.operators.corpus import (
    document_pieces,
    valid_lines,
    whole_texts,
    deduplicate_lines,
)
from topicloom.operators.scoring import Scorer
from topicloom.operators.vocabulary import choose_vocabulary, count_terms
from topicloom.sources.delivery_table import IncrementalTable, make_sum_merge
from topicloom.sources.files import read_table, store_table

# Delivery name for a table's initial load.
CORPUS = "corpus"


def _get_latest_records(rows: DataFrame, value: str) -> DataFrame:
    """Return the latest ``value`` per ``did`` by ``version_at``, breaking ties by highest ``line_id``."""
    latest = F.max(F.struct("version_at", "line_id", value)).alias("winner")
    return rows.groupBy("did").agg(latest).select("did", "winner.*")


def get_latest_lines(raw_lines: DataFrame) -> DataFrame:
    """Return each document's latest valid line: ``did``, ``version_at``, ``line_id`` and ``content``."""
    return _get_latest_records(
        valid_lines(raw_lines).withColumn("version_at", version_timestamp()), "content"
    )


def _apply_revisions(chunks: DataFrame, revisions: DataFrame) -> DataFrame:
    columns = ["did", "line_id", "content"]
    return (
        chunks.join(revisions, "did", "left_anti")
        .select(columns)
        .union(revisions.select(columns))
    )


def _as_raw_lines(chunks: DataFrame) -> DataFrame:
    return chunks.select(
        "line_id", F.concat_ws(" ", "did", "content").alias("raw_line")
    )


def build_revised_corpus(
    corpus_lines: DataFrame, incoming_lines: DataFrame
) -> DataFrame:
    """Upsert each document's latest incoming line into the corpus; return ``line_id`` and ``raw_line`` for training."""
    return _as_raw_lines(
        _apply_revisions(valid_lines(corpus_lines), get_latest_lines(incoming_lines))
    )


class DocumentTable:
    """The current text of every document, used as input to the next training run.

    Corpus documents are written once, in size-limited chunks, and are immutable. Deliveries are upserted into
    a revisions table, whose rows replace those documents at read time (merge-on-read).
    """

    PIECE_SCHEMA = "did bigint, line_id bigint, content string"
    REVISION_SCHEMA = "did bigint, version_at timestamp, line_id bigint, content string"

    def __init__(self, spark: SparkSession, path: str) -> None:
        keep_latest = partial(_get_latest_records, value="content")
        self._corpus = IncrementalTable(spark, f"{path}/corpus", self.PIECE_SCHEMA)
        self._revisions = IncrementalTable(
            spark, f"{path}/revisions", self.REVISION_SCHEMA, keep_latest
        )

    def start(self, corpus_lines: DataFrame) -> bool:
        """Store the initial corpus documents. They are unversioned, so any revision supersedes them."""
        return self._corpus.apply(CORPUS, document_pieces(valid_lines(corpus_lines)))

    def apply(self, delivery: str, raw_lines: DataFrame) -> bool:
        """Upsert new and revised documents. A late-arriving line never overwrites a newer version."""
        return self._revisions.apply(delivery, get_latest_lines(raw_lines))

    def pieces(self) -> DataFrame:
        """Return documents of any size as ``content`` chunks, to be space-joined per ``did`` in ``line_id`` order."""
        return _apply_revisions(self._corpus.read(), self._revisions.read())

    def training_lines(self) -> DataFrame:
        """Return the chunks from :meth:`pieces` as ``line_id`` and ``raw_line`` for training."""
        return _as_raw_lines(self.pieces())

    def read(self) -> DataFrame:
        """Return ``did``, full ``content``, ``version_at`` and an ``outcome`` of kept, updated or inserted.

        Fails if any document exceeds 2 GB; use :meth:`pieces` in that case.
        """
        chunks = self._corpus.read()
        revisions = self._revisions.read()
        unchanged = whole_texts(chunks.join(revisions, "did", "left_anti")).withColumn(
            "outcome", F.lit("kept")
        )
        existing_ids = (
            chunks.select("did").distinct().withColumn("outcome", F.lit("updated"))
        )
        upserted = revisions.join(existing_ids, "did", "left").fillna(
            "inserted", ["outcome"]
        )
        return upserted.select("did", "content", "version_at", "outcome").unionByName(
            unchanged, allowMissingColumns=True
        )


class ScoreTable:
    """The topic mixture for the latest version of each document."""

    SCHEMA = "did bigint, version_at timestamp, line_id bigint, weights array<double>"

    def __init__(self, scorer: Scorer, path: str) -> None:
        self._scorer = scorer
        self._table = IncrementalTable(
            scorer.model.spark,
            path,
            self.SCHEMA,
            lambda rows: _get_latest_records(rows, "weights"),
        )

    def apply(self, delivery: str, raw_lines: DataFrame) -> bool:
        """Score only the latest line per document in a delivery and upsert the scores."""
        scores = self._scorer.score(get_latest_lines(raw_lines))
        return self._table.apply(
            delivery, scores.select("did", "version_at", "line_id", "weights")
        )

    def read(self) -> DataFrame:
        """Return each ``did`` with the ``version_at``, ``line_id`` and ``weights`` of its latest line."""
        return self._table.read()


class TermCountTable:
    """Cumulative term counts, used to refresh the vocabulary without rescanning historical text."""

    def __init__(self, stop_words: DataFrame, path: str) -> None:
        self._spark = stop_words.sparkSession
        self._stop_words = stop_words
        self._counts = IncrementalTable(
            self._spark,
            f"{path}/counts",
            "term string, freq bigint",
            make_sum_merge("term"),
        )
        self._ledger = f"{path}/ledger"

    def start(self, corpus_lines: DataFrame) -> bool:
        """Store the initial term counts from the corpus."""
        return self._counts.apply(
            CORPUS, count_terms(valid_lines(corpus_lines), self._stop_words)
        )

    def apply(self, delivery: str, raw_lines: DataFrame) -> bool:
        """Add term counts for lines not seen in any previous delivery.

        New line IDs are written to a ledger under the next version of the counts table. They are therefore treated
        as processed only once the counts are committed, and the next delivery overwrites an interrupted one's entry.
        Duplicates of a line share its arrival date, so the ledger lookup is limited to the delivery's date range.
        """
        if self._counts.has(delivery):
            return False
        version = self._counts.version()
        ids = raw_lines.select("line_id", to_utc_date("arrived_at").alias("day"))
        in_date_range = F.col("day").between(
            *ids.agg(F.min("day"), F.max("day")).first()
        )
        ledger = read_table(
            self._spark, self._ledger, "line_id bigint, day date, version bigint"
        )
        processed_ids = ledger.filter((F.col("version") <= version) & in_date_range)
        new_ids = ids.distinct().join(processed_ids, "line_id", "left_anti")
        staged_ids = store_table(new_ids, f"{self._ledger}/version={version + 1}")
        new_lines = deduplicate_lines(valid_lines(raw_lines)).join(
            staged_ids, "line_id", "left_semi"
        )
        return self._counts.apply(delivery, count_terms(new_lines, self._stop_words))

    def read(self) -> DataFrame:
        """Return every ``term`` with its ``freq``."""
        return self._counts.read()

    def write_vocabulary(self, vocab_size: int, path: str) -> DataFrame:
        """Build a vocabulary from the current counts, write it to ``path`` and return it."""
        return store_table(choose_vocabulary(self.read(), vocab_size), path)
