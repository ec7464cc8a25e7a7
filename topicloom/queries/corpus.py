"""Parse, clean and profile the training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import Tokenizer
from topicloom.operators import estimates, profiles
from topicloom.operators.corpus import find_duplicate_ids, valid_lines
from topicloom.operators.stop_words import StopWordFilter, distinct_stop_words
from topicloom.plans import prepare
from topicloom.runtime import new_run_dir
from topicloom.settings import DEFAULT_VOCAB_SIZE
from topicloom.sources.tables import CURRENT_MODEL, TableReader


def corpus_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all corpus directories into document ID and content."""
    return valid_lines(TableReader(spark, data_dir).read("corpus_lines")).select(
        "line_id", "corpus_dir", "did", "content"
    )


def corpus_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their rejection reason so that they don't fail a run."""
    rejects, _ = prepare.quarantine(
        TableReader(spark, data_dir).read("corpus_lines"), new_run_dir(spark, "rejects")
    )
    return rejects


def corpus_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate document IDs. Training merges lines that share an ID into one document."""
    return find_duplicate_ids(
        valid_lines(TableReader(spark, data_dir).read("corpus_lines"))
    )


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's lowercase training tokens, before stop word removal."""
    lines = TableReader(spark, data_dir).valid_corpus_lines()
    return lines.select(
        "line_id", "did", Tokenizer.WHITESPACE("content").alias("tokens")
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count vectors and vocabulary used for training, and return the vectors."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "corpus")
    return prepare.prepare_corpus(
        tables.corpus_lines(), tables.stop_words(), DEFAULT_VOCAB_SIZE, run_dir
    ).vectors


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the training set's line, document and token counts and vocabulary size."""
    tables = TableReader(spark, data_dir)
    return prepare.summarize(tables.corpus_lines(), tables.stop_words())


def corpus_folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and top term of each corpus directory, to help choose which to combine for training."""
    tables = TableReader(spark, data_dir)
    return profiles.folder_profile(tables.corpus_lines(), tables.stop_words())


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop words used in training, with the sources of each."""
    return distinct_stop_words(TableReader(spark, data_dir).stop_words())


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's remaining terms in their original order, and the number of stop words removed."""
    tables = TableReader(spark, data_dir)
    lines = tables.valid_corpus_lines().select("line_id", "did", "content")
    return StopWordFilter(tables.stop_words()).transform(lines)


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each stop word, including stop words that never match."""
    tables = TableReader(spark, data_dir)
    return profiles.stop_word_impact(tables.valid_corpus_lines(), tables.stop_words())


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms found in at least 1% of documents, with their normalized topic entropy under the current model."""
    tables = TableReader(spark, data_dir)
    terms = tables.catalog().term_counts(CURRENT_MODEL)
    vocabulary = tables.catalog().vocabulary(CURRENT_MODEL)
    return profiles.stop_word_candidates(
        tables.valid_corpus_lines(), tables.stop_words(), terms, vocabulary, 1
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per directory and overall, to help choose the vocabulary size."""
    tables = TableReader(spark, data_dir)
    return estimates.distinct_terms(tables.valid_corpus_lines(), tables.stop_words())


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.1% of all occurrences, using bounded memory."""
    tables = TableReader(spark, data_dir)
    return estimates.frequent_terms(
        tables.valid_corpus_lines(), tables.stop_words(), share=0.001
    )


def approx_doc_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 line lengths per directory, to help tune the concentration parameters."""
    tables = TableReader(spark, data_dir)
    return estimates.length_quantiles(
        tables.valid_corpus_lines(), tables.stop_words(), percents=(50, 90, 99)
    )
