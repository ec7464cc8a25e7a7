"""Read the corpus, incoming-line and saved-model tables from a data directory.

Each table is stored as ``<name>.parquet``, either a file or a directory. Three tables also support plain text:
``corpus_lines/`` (containing the corpus directories), ``text_files/`` (a directory tree) and ``stopword_lines.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.model import TopicModel
from topicloom.operators.corpus import valid_lines, deduplicate_lines
from topicloom.operators.stop_words import stop_word_rows
from topicloom.sources.files import exists
from topicloom.sources.model_catalog import ModelCatalog
from topicloom.sources.parallelism import spread
from topicloom.sources.text_files import read_lines, read_stop_words, read_whole_files

# Catalog names of the deployed models.
CURRENT_MODEL = "em_current"
PREVIOUS_MODEL = "em_previous"
ONLINE_MODEL = "online_current"

SCHEMAS = {
    "corpus_lines": "line_id bigint, corpus_dir string, file_name string, raw_line string",
    "incoming_lines": "line_id bigint, feed string, written_at timestamp, arrived_at timestamp, raw_line string",
    "stopword_lines": "line_no bigint, raw_line string",
    "text_files": "file_path string, content string",
    "documents": "doc_id bigint, text string, lang string",
    "saved_models": (
        "model_name string, algorithm string, k int, vocab_size int, doc_concentration double, "
        "topic_concentration double, iterations int, corpus_size bigint, saved_at timestamp"
    ),
    "model_terms": "model_name string, term_index int, topic_counts array<double>",
    "vocab_lines": "model_name string, line_no bigint, raw_line string",
    "model_docs": "did bigint, term_indices array<int>, term_counts array<bigint>, topic_counts array<double>",
}
TEXT_READERS = {
    "corpus_lines": lambda spark, path: read_lines(spark, [path]),
    "text_files": read_whole_files,
}
STOP_WORDS_FILE = "stopword_lines.txt"


class TableReader:
    """Reads the tables in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, table_name: str) -> DataFrame:
        """Read a table without transforming it."""
        path = f"{self.folder}/{table_name}"
        if table_name in TEXT_READERS and not self._has(f"{table_name}.parquet"):
            return TEXT_READERS[table_name](self.spark, path)
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(f"{path}.parquet")

    def _has(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def corpus_lines(self) -> DataFrame:
        """Return all training corpus lines, partitioned for CPU-intensive text processing."""
        return spread(self.read("corpus_lines"))

    def valid_corpus_lines(self) -> DataFrame:
        """Return the valid lines of the training corpus."""
        return valid_lines(self.corpus_lines())

    def incoming_lines(self) -> DataFrame:
        """Return all incoming lines, including duplicates, partitioned for CPU-intensive text processing."""
        return spread(self.read("incoming_lines"))

    def first_deliveries(self) -> DataFrame:
        """Return the deduplicated incoming lines."""
        return deduplicate_lines(self.read("incoming_lines"))

    def new_lines(self, *extra_cols: str) -> DataFrame:
        """Return ``line_id``, ``extra_cols`` and ``content`` for the valid, deduplicated incoming lines."""
        return valid_lines(self.first_deliveries()).select(
            "line_id", *extra_cols, "content"
        )

    def stop_words(self) -> DataFrame:
        """Return the default stop words plus those in the stop-word file, if it exists."""
        if self._has("stopword_lines.parquet"):
            return stop_word_rows(self.spark, self.read("stopword_lines"))
        return read_stop_words(
            self.spark,
            f"{self.folder}/{STOP_WORDS_FILE}" if self._has(STOP_WORDS_FILE) else None,
        )

    def text_files(self) -> DataFrame:
        """Return one row per text file, with ``file_path`` and ``content``."""
        return spread(self.read("text_files"))

    def documents(self) -> DataFrame:
        """Return the documents table as ``did``, ``lang`` and ``content``."""
        return spread(self.read("documents")).selectExpr(
            "doc_id AS did", "lang", "text AS content"
        )

    def catalog(self) -> ModelCatalog:
        """Return the catalog of saved models."""
        terms = self.read("model_terms").withColumnRenamed("term_index", "term_id")
        return ModelCatalog(self.read("saved_models"), terms, self.read("vocab_lines"))

    def model_docs(self) -> DataFrame:
        """Return the training documents stored with the current model."""
        term_ids_expr = "cast(term_indices AS array<bigint>) AS term_ids"
        return self.read("model_docs").selectExpr(
            "did", term_ids_expr, "term_counts", "topic_counts"
        )

    def model(self, name: str = CURRENT_MODEL) -> TopicModel:
        """Load a saved model without its training documents."""
        return self.catalog().model(name)

    def current_model_with_documents(self) -> TopicModel:
        """Load the current model with its training documents."""
        return self.catalog().model(CURRENT_MODEL, spread(self.model_docs()))
