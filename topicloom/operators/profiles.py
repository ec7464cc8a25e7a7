"""Data profiling for a corpus, its stop words and its vocabulary, run before training or deploying a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions import lines as line_parts
from topicloom.functions.text import Tokenizer
from topicloom.functions.vectors import normalized_entropy, sum_term_counts
from topicloom.operators.corpus import MISSING_NAME, valid_lines
from topicloom.operators.joins import TermLookup
from topicloom.operators.stop_words import distinct_stop_words, drop_stop_words
from topicloom.operators.vectorize import Vectorizer
from topicloom.operators.vocabulary import (
    choose_vocabulary,
    count_terms,
    explode_tokens,
    row_term_statistics,
    explode_terms,
    term_statistics,
)
from topicloom.runtime import checkpoint, materialize_with_metrics


def folder_profile(raw_lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return file, line, document, token and term counts and the ``top_term`` for each ``corpus_dir``."""
    doc_id = line_parts.parse_valid_document_id(F.col("raw_line"))
    line_stats = (
        raw_lines.withColumn("did", doc_id)
        .groupBy("corpus_dir")
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.count("*").alias("n_lines"),
            F.count("did").alias("valid_lines"),
            F.count_distinct("did").alias("n_docs"),
        )
    )
    term_stats = (
        count_terms(valid_lines(raw_lines), stop_words, by=["corpus_dir"])
        .groupBy("corpus_dir")
        .agg(
            F.sum("freq").alias("n_tokens"),
            F.count("*").alias("n_terms"),
            F.min(F.struct(-F.col("freq"), "term"))["term"].alias("top_term"),
        )
    )
    return line_stats.join(term_stats, "corpus_dir", "left").fillna(
        0, ["n_tokens", "n_terms"]
    )


def vocabulary_coverage(
    lines: DataFrame, stop_words: DataFrame, vocab_sizes: Sequence[int]
) -> DataFrame:
    """Count the retained terms, tokens and (document, term) pairs, and the empty documents, per ``size_limit``.

    Each smaller vocabulary is a prefix of the largest one, so the corpus is vectorized only once.
    """
    counts, metrics = materialize_with_metrics(
        count_terms(lines, stop_words), checkpoint, tokens=F.sum("freq")
    )
    vectorizer = Vectorizer(choose_vocabulary(counts, max(vocab_sizes)))
    limits = F.explode(F.lit(list(vocab_sizes))).alias("size_limit")
    vectors = vectorizer.documents(lines).select(limits, "term_ids")
    by_document = vectors.selectExpr(
        "size_limit", "size(filter(term_ids, id -> id < size_limit)) AS pairs"
    )
    by_term = vectorizer.vocabulary.select(limits, "term_id", "freq").filter(
        "term_id < size_limit"
    )
    all_limits = lines.sparkSession.range(1, numPartitions=1).select(limits)
    return (
        by_document.unionByName(by_term, allowMissingColumns=True)
        .unionByName(all_limits, allowMissingColumns=True)
        .groupBy("size_limit")
        .agg(
            F.count("term_id").alias("vocab_size"),
            F.sum("freq").alias("known_tokens"),
            F.try_divide(F.sum("freq"), F.lit(metrics["tokens"])).alias("token_share"),
            F.sum("pairs").alias("doc_term_pairs"),
            F.count_if(F.col("pairs") == 0).alias("empty_docs"),
        )
        .fillna(0, ["known_tokens", "doc_term_pairs"])
    )


def _statistics_for_terms(terms: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``freq`` and ``doc_freq`` for the given terms, filtering out other tokens before the shuffle."""
    return term_statistics(
        explode_tokens(lines, "did").join(
            TermLookup.of(terms).for_join(), "term", "left_semi"
        ),
        "did",
    )


def stop_word_impact(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the tokens each stop word removes and the documents that contain it; both are 0 if it never occurs."""
    return (
        distinct_stop_words(stop_words)
        .join(_statistics_for_terms(stop_words, lines), "term", "left")
        .selectExpr(
            "term",
            "in_custom",
            "coalesce(freq, 0) AS n_removed",
            "coalesce(doc_freq, 0) AS n_docs",
        )
    )


def term_frequencies(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``freq`` and ``doc_freq`` per term. Stop words are removed first, since they occur in most documents."""
    return term_statistics(explode_terms(lines, stop_words, "did"), "did")


def stop_word_candidates(
    lines: DataFrame,
    stop_words: DataFrame,
    term_topic_counts: DataFrame,
    vocabulary: DataFrame,
    min_percent: int,
) -> DataFrame:
    """Return terms in at least ``min_percent`` of the documents, with the normalized entropy of their topic counts.

    A ``topic_spread`` near 1 means the term does not distinguish topics; it is null for out-of-vocabulary terms.
    """
    n_docs = lines.select("did").distinct().count()
    frequent_terms = count_terms(lines, stop_words).filter(
        F.col("freq") * 100 >= n_docs * min_percent
    )
    candidates = _statistics_for_terms(frequent_terms, lines).filter(
        F.col("doc_freq") * 100 >= n_docs * min_percent
    )
    counts = vocabulary.join(term_topic_counts, "term_id").select(
        "term", "topic_counts"
    )
    entropy = normalized_entropy("topic_counts").alias("topic_spread")
    return candidates.join(counts, "term", "left").select("term", "doc_freq", entropy)


def unknown_terms(
    lines: DataFrame, stop_words: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the out-of-vocabulary terms in incoming lines, with their counts and ``first_arrived_at``."""
    counts = row_term_statistics(lines, F.min("arrived_at").alias("first_arrived_at"))
    oov_terms = drop_stop_words(counts, stop_words).join(
        vocabulary, "term", "left_anti"
    )
    return oov_terms.withColumnRenamed("n_rows", "n_lines")


def tokenizer_mismatch(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count known tokens under the scoring and training tokenizers, and lines whose vectors differ, per ``feed``."""
    vectorizer = Vectorizer(vocabulary)
    with_copy = lines.fillna(MISSING_NAME, ["feed"]).selectExpr(
        "feed", "content", "content AS copy"
    )
    scoring_vectors = vectorizer.transform(with_copy, Tokenizer.SPACES).selectExpr(
        "feed",
        "copy AS content",
        "term_ids AS scoring_ids",
        "term_counts AS scoring_counts",
    )
    return (
        vectorizer.transform(scoring_vectors, Tokenizer.WHITESPACE)
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(sum_term_counts("scoring_counts")).alias("known_scoring"),
            F.sum(sum_term_counts()).alias("known_training"),
            F.count_if(
                F.expr("scoring_ids != term_ids OR scoring_counts != term_counts")
            ).alias("changed_lines"),
        )
    )


def vocabulary_drift(
    counts: DataFrame, old_vocabulary: DataFrame, vocab_size: int
) -> DataFrame:
    """Compare an old vocabulary with one built from term ``counts``, labeling each term kept, added or dropped."""
    counts = checkpoint(counts)
    old_vocabulary = old_vocabulary.select("term", F.col("term_id").alias("old_index"))
    old_counts = counts.join(old_vocabulary, "term", "left_semi").withColumnRenamed(
        "freq", "old_term_freq"
    )
    outcome = (
        F.when(F.isnull("old_index"), "added")
        .when(F.isnull("term_id"), "dropped")
        .otherwise("kept")
    )
    freq = F.coalesce("freq", "old_term_freq", F.lit(0))
    return (
        old_vocabulary.join(old_counts, "term", "left")
        .join(choose_vocabulary(counts, vocab_size), "term", "full")
        .select(
            "term", "old_index", "term_id", freq.alias("freq"), outcome.alias("outcome")
        )
    )
