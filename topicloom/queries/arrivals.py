"""Incrementally update tables and models from incoming lines, in batch or streaming mode."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import Tokenizer
from topicloom.operators.mixtures import explode_topic_weights
from topicloom.operators.scoring import Scorer
from topicloom.plans.prepare import corpus_from_lines
from topicloom.plans.upserts import DocumentTable, ScoreTable, TermCountTable
from topicloom.queries.training import counts_by_index
from topicloom.runtime import new_run_dir
from topicloom.settings import DEFAULT_VOCAB_SIZE, TrainingSettings
from topicloom.sources.tables import CURRENT_MODEL, ONLINE_MODEL, TableReader
from topicloom.streaming.drift import DriftStream
from topicloom.streaming.ingest import IngestStream, ScoringStream
from topicloom.streaming.line_stream import LineStream
from topicloom.streaming.monitors import (
    HourlyTopicStream,
    TermCountStream,
    UnknownRateStream,
)
from topicloom.streaming.online_training import OnlineTrainingStream
from topicloom.streaming.replay import replay, replay_continuously, split_by_arrival

Job = TypeVar("Job", bound=LineStream)


def _apply_deliveries(
    tables: TableReader, target: DocumentTable | ScoreTable | TermCountTable
) -> None:
    for delivery_no, delivery in enumerate(
        split_by_arrival(tables.read("incoming_lines"), 2), start=1
    ):
        target.apply(f"delivery-{delivery_no}", delivery)


def _replay_arrivals(tables: TableReader, job: Job) -> Job:
    replay(tables.read("incoming_lines"), job, deliveries=3)
    return job


def _merged_documents(tables: TableReader) -> DocumentTable:
    documents = DocumentTable(tables.spark, new_run_dir(tables.spark, "documents"))
    documents.start(tables.read("corpus_lines"))
    _apply_deliveries(tables, documents)
    return documents


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and revised documents into the corpus and return the document table."""
    return _merged_documents(TableReader(spark, data_dir)).read()


def prepare_merged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build count vectors for the next training run, using only the latest version of each document."""
    tables = TableReader(spark, data_dir)
    return corpus_from_lines(
        _merged_documents(tables).training_lines(), tables.stop_words()
    ).vectors


def vocabulary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new lines to the stored corpus counts and return the refreshed vocabulary with each term's previous ID."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "term-counts")
    counts = TermCountTable(tables.stop_words(), run_dir)
    counts.start(tables.corpus_lines())
    previous_vocab = counts.write_vocabulary(
        DEFAULT_VOCAB_SIZE, f"{run_dir}/previous_vocabulary"
    )
    _apply_deliveries(tables, counts)
    new_vocab = counts.write_vocabulary(DEFAULT_VOCAB_SIZE, f"{run_dir}/vocabulary")
    with_previous_ids = new_vocab.join(
        previous_vocab.selectExpr("term", "term_id AS previous_id"), "term", "left"
    )
    return with_previous_ids.select("term_id", "term", "freq", "previous_id")


def scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deliveries incrementally and return the topic mixture of each incoming document's latest version."""
    tables = TableReader(spark, data_dir)
    scores = ScoreTable(Scorer(tables.model()), new_run_dir(spark, "scores"))
    _apply_deliveries(tables, scores)
    return explode_topic_weights(scores.read()).select(
        "did", "topic", "line_id", "weight"
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming line exactly once, from the document table or from quarantine with its rejection reason."""
    job = _replay_arrivals(
        TableReader(spark, data_dir), IngestStream(spark, new_run_dir(spark, "ingest"))
    )
    lines = job.documents().unionByName(job.quarantine(), allowMissingColumns=True)
    return lines.select("line_id", "arrived_at", "did", "content", "reason")


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict topic mixtures for incoming lines with the current model."""
    tables = TableReader(spark, data_dir)
    job = _replay_arrivals(
        tables, ScoringStream(tables.model(), new_run_dir(spark, "stream-scores"))
    )
    return explode_topic_weights(job.mixtures()).select(
        "line_id", "topic", "did", "weight"
    )


def stream_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of all terms in the incoming lines."""
    tables = TableReader(spark, data_dir)
    return _replay_arrivals(
        tables, TermCountStream(tables.stop_words(), new_run_dir(spark, "stream-terms"))
    ).term_counts()


def stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly topic shares by event time, accepting lines that arrive up to a day late."""
    tables = TableReader(spark, data_dir)
    return _replay_arrivals(
        tables, HourlyTopicStream(tables.model(), new_run_dir(spark, "stream-hours"))
    ).hourly_shares()


def stream_unknown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's out-of-vocabulary rate on incoming text, per feed and day."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "stream-unknown")
    job = UnknownRateStream(
        tables.catalog().vocabulary(CURRENT_MODEL), Tokenizer.SPACES, run_dir
    )
    return _replay_arrivals(tables, job).daily_rates()


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the online model once per arrival date and return its counts."""
    tables = TableReader(spark, data_dir)
    job = OnlineTrainingStream(
        tables.model(ONLINE_MODEL), new_run_dir(spark, "stream-training")
    )
    return counts_by_index(_replay_arrivals(tables, job).close_last_day())


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lines and retrain on drift; return one row per batch with its fit and the retraining decision."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "stream-drift")
    model = tables.model()
    job = DriftStream(
        model,
        tables.corpus_lines(),
        tables.stop_words(),
        TrainingSettings.like(model.settings),
        run_dir,
    )
    replay_continuously(
        tables.read("incoming_lines"), job, deliveries=7, between=job.await_retraining
    )
    return job.history()
