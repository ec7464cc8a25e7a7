"""Topic modeling on whole text files, one document per file, with no stop word removal or vocabulary limit."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.text import Tokenizer
from topicloom.functions.vectors import has_terms
from topicloom.model import TopicModel
from topicloom.operators.topics import describe_topics
from topicloom.operators.vectorize import Vectorizer
from topicloom.operators.vocabulary import (
    alphabetical_vocabulary,
    count_terms,
    row_term_statistics,
)
from topicloom.plans.fit import fit
from topicloom.plans.prepare import Corpus
from topicloom.runtime import checkpoint
from topicloom.settings import ALL_TERMS, AUTO, ONLINE, TrainingSettings
from topicloom.sources.files import overwrite_text
from topicloom.sources.text_formats import format_topic_listings

BATCHES_PER_PASS = 3
# Here ``max_iterations`` is the number of epochs (passes over all files).
FILE_SETTINGS = TrainingSettings(
    algorithm=ONLINE,
    k=20,
    vocab_size=ALL_TERMS,
    max_iterations=10,
    doc_concentration=AUTO,
    topic_concentration=AUTO,
    seed=0,
    batch_fraction=1 / BATCHES_PER_PASS,
    learning_offset=50.0,
    learning_decay=0.7,
)
WORDS_PER_TOPIC = 20


def file_vocabulary(files: DataFrame) -> DataFrame:
    """Return all words, indexed alphabetically, with their ``freq`` and ``n_files``."""
    counts = row_term_statistics(files.select("content"), tokenizer=Tokenizer.WORDS)
    return alphabetical_vocabulary(counts.withColumnRenamed("n_rows", "n_files"))


def _file_vectors(files: DataFrame) -> tuple[DataFrame, Vectorizer]:
    """Return count vectors over the alphabetical vocabulary and their vectorizer, skipping files with no words."""
    vectorizer = Vectorizer(
        alphabetical_vocabulary(count_terms(files, tokenizer=Tokenizer.WORDS))
    )
    return (
        vectorizer.transform(
            files.select("file_path", "content"), Tokenizer.WORDS
        ).filter(has_terms()),
        vectorizer,
    )


def file_word_counts(files: DataFrame) -> DataFrame:
    """Return the document-term matrix as one row per ``file_path`` and ``term_id``, with count ``n``."""
    vectors, _ = _file_vectors(files)
    return vectors.select(
        "file_path",
        F.inline(F.arrays_zip("term_ids", "term_counts")).alias("term_id", "n"),
    )


def fit_files(
    files: DataFrame, settings: TrainingSettings = FILE_SETTINGS
) -> TopicModel:
    """Train for ``max_iterations`` epochs, using ``batch_fraction`` of the files per mini-batch."""
    require(settings.algorithm == ONLINE, "whole files are trained online")
    fraction = settings.batch_fraction or FILE_SETTINGS.batch_fraction
    n_updates = math.ceil(round(settings.max_iterations / fraction, 6))
    corpus = Corpus.of(*_file_vectors(files), Tokenizer.WORDS)
    return fit(
        corpus, replace(settings, max_iterations=n_updates, batch_fraction=fraction)
    )


def find_file_topics(
    files: DataFrame,
    listing_dir: str,
    settings: TrainingSettings = FILE_SETTINGS,
    n_words: int = WORDS_PER_TOPIC,
) -> DataFrame:
    """Train a model, write one ``Topic #i: ...`` line per topic to ``listing_dir``, and return the top words."""
    require(n_words > 0, "words_per_topic must be positive")
    top_words = checkpoint(describe_topics(fit_files(files, settings), n_words))
    overwrite_text(format_topic_listings(top_words).select("listing"), listing_dir)
    return top_words
