"""Count terms; build, export, load and compare vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import profiles
from topicloom.operators.vocabulary import choose_vocabulary, count_terms
from topicloom.plans import export, whole_files
from topicloom.runtime import new_run_dir
from topicloom.settings import ALL_TERMS, DEFAULT_VOCAB_SIZE, PRODUCTION_SETTINGS
from topicloom.sources.files import store_table
from topicloom.sources.tables import CURRENT_MODEL, TableReader


def _count_corpus_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return count_terms(tables.valid_corpus_lines(), tables.stop_words())


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus frequency and document frequency of each term."""
    tables = TableReader(spark, data_dir)
    return profiles.term_frequencies(tables.valid_corpus_lines(), tables.stop_words())


def vocabulary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs to the 10,000 most frequent terms and write them to a table, preserving the term text."""
    return store_table(
        choose_vocabulary(_count_corpus_terms(spark, data_dir)),
        new_run_dir(spark, "vocabulary"),
    )


def vocabulary_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terms indexed by descending frequency, with their cumulative frequency."""
    return choose_vocabulary(
        _count_corpus_terms(spark, data_dir), ALL_TERMS, cumulative=True
    )


def vocabulary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary as ``term index`` text, and return the lines read from the output."""
    vocabulary = choose_vocabulary(_count_corpus_terms(spark, data_dir))
    return export.export_vocabulary_text(
        vocabulary, new_run_dir(spark, "vocabulary-text")
    )


def vocabulary_export_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that would be lost or reindexed in a round trip through the text format."""
    return export.vocabulary_text_losses(
        choose_vocabulary(_count_corpus_terms(spark, data_dir))
    )


def vocabulary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved models' vocabulary text into term-to-index mappings."""
    vocabularies = TableReader(spark, data_dir).catalog().all_vocabularies()
    return vocabularies.selectExpr(
        "model_name", "term", "int(term_id) AS term_index", "line_no"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage for small, default and production vocabulary sizes."""
    tables = TableReader(spark, data_dir)
    vocab_sizes = (1000, DEFAULT_VOCAB_SIZE, PRODUCTION_SETTINGS.vocab_size)
    return profiles.vocabulary_coverage(
        tables.valid_corpus_lines(), tables.stop_words(), vocab_sizes
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a vocabulary rebuilt from the corpus with the current model's vocabulary, term by term."""
    current_vocabulary = (
        TableReader(spark, data_dir).catalog().vocabulary(CURRENT_MODEL)
    )
    drift = profiles.vocabulary_drift(
        _count_corpus_terms(spark, data_dir), current_vocabulary, DEFAULT_VOCAB_SIZE
    )
    return drift.selectExpr(
        "term", "int(old_index) AS old_index", "term_id", "freq", "outcome"
    )


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in new documents that are out of vocabulary for the current model, to help decide when to retrain."""
    tables = TableReader(spark, data_dir)
    vocabulary = tables.catalog().vocabulary(CURRENT_MODEL)
    return profiles.unknown_terms(
        tables.new_lines("arrived_at"), tables.stop_words(), vocabulary
    )


def tokenizer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the tokens missed per feed because scoring and training use different tokenizers."""
    tables = TableReader(spark, data_dir)
    return profiles.tokenizer_mismatch(
        tables.new_lines("feed"), tables.catalog().vocabulary(CURRENT_MODEL)
    )


def file_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alphabetically indexed vocabulary of all words in the whole-file corpus."""
    return whole_files.file_vocabulary(TableReader(spark, data_dir).text_files())


def file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term count matrix, treating each text file as one document."""
    return whole_files.file_word_counts(TableReader(spark, data_dir).text_files())
