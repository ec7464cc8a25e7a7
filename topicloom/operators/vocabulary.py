"""Count terms, select the vocabulary and assign term ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer
from topicloom.operators.joins import TermLookup
from topicloom.operators.ranking import number_rows, top_per_group
from topicloom.operators.stop_words import drop_stop_words
from topicloom.runtime import checkpoint
from topicloom.settings import ALL_TERMS, DEFAULT_VOCAB_SIZE, validate_vocab_size


def frequency_order() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, with ties in code point order."""
    return [F.desc("freq"), F.asc("term")]


def explode_tokens(
    texts: DataFrame, *keep_cols: str, tokenizer: Tokenizer = Tokenizer.WHITESPACE
) -> DataFrame:
    """Explode ``content`` into one ``term`` row per token, retaining ``keep_cols``."""
    return texts.select(*keep_cols, F.explode(tokenizer("content")).alias("term"))


def explode_terms(
    texts: DataFrame, stop_words: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return :func:`explode_tokens` without stop words. The stop list is sized first to avoid shuffling tokens."""
    return drop_stop_words(
        explode_tokens(texts, *keep_cols), TermLookup.of(stop_words).for_join()
    )


def count_terms(
    texts: DataFrame,
    stop_words: DataFrame | None = None,
    by: Sequence[str] = (),
    tokenizer: Tokenizer = Tokenizer.WHITESPACE,
) -> DataFrame:
    """Count each term's occurrences as ``freq``. Stop words are dropped after aggregation, when each is one row."""
    counts = (
        explode_tokens(texts, *by, tokenizer=tokenizer)
        .groupBy(*by, "term")
        .agg(F.count("*").alias("freq"))
    )
    return drop_stop_words(counts, stop_words)


def term_statistics(tokens: DataFrame, doc_id_col: str) -> DataFrame:
    """Compute term frequency (``freq``) and document frequency (``doc_freq``) from :func:`explode_tokens` output.

    The first shuffle is keyed by both term and document, so neither a common term nor a huge document
    skews a single task.
    """
    return tokens.groupBy("term").agg(
        F.count("*").alias("freq"), F.count_distinct(doc_id_col).alias("doc_freq")
    )


def row_term_statistics(
    texts: DataFrame, *extra_aggs: Column, tokenizer: Tokenizer = Tokenizer.WHITESPACE
) -> DataFrame:
    """Compute each term's ``freq``, ``n_rows`` (the rows containing it) and any ``extra_aggs``, such as a minimum.

    When each row is a document, tokens can be deduplicated within the row, so only one partial count per
    term and task is shuffled. A row's distinct tokens are prepended to its full token list to count both in one pass.
    """
    tokenized = texts.withColumn("tokens", tokenizer("content")).withColumn(
        "once", F.array_distinct("tokens")
    )
    exploded = tokenized.withColumn("n_once", F.size("once")).select(
        *texts.drop("content").columns,
        "n_once",
        F.posexplode(F.concat("once", "tokens")).alias("position", "term"),
    )
    is_token = F.col("position") >= F.col("n_once")
    return exploded.groupBy("term").agg(
        F.count_if(is_token).alias("freq"),
        F.count_if(~is_token).alias("n_rows"),
        *extra_aggs,
    )


def _frequency_at_rank(counts: DataFrame, rank: int) -> int:
    """Return the term frequency at ``rank``, or 0 if absent. n tokens have under sqrt(2n) distinct frequencies."""
    histogram = (
        counts.groupBy("freq").count().toArrow().sort_by([("freq", "descending")])
    )
    tail_freqs = histogram["freq"].to_numpy()[
        histogram["count"].to_numpy().cumsum() >= rank
    ]
    return int(tail_freqs.max(initial=0))


def choose_vocabulary(
    counts: DataFrame, size: int = DEFAULT_VOCAB_SIZE, cumulative: bool = False
) -> DataFrame:
    """Select the ``size`` most frequent terms (all for -1), with a zero-based ``term_id`` and optional ``cum_freq``.

    Only terms at or above the cutoff frequency are range-partitioned and sorted, which also breaks ties at the cutoff.
    """
    validate_vocab_size(size)
    counts = checkpoint(counts)
    totals = {"cum_freq": F.col("freq")} if cumulative else {}
    candidates = (
        counts
        if size == ALL_TERMS
        else counts.filter(F.col("freq") >= _frequency_at_rank(counts, size))
    )
    numbered = number_rows(candidates, frequency_order(), "term_id", **totals).select(
        "term_id", *counts.columns, *totals
    )
    return numbered if size == ALL_TERMS else numbered.filter(F.col("term_id") < size)


def alphabetical_vocabulary(counts: DataFrame) -> DataFrame:
    """Assign every term a zero-based ``term_id`` in code point order."""
    return number_rows(counts, ["term"], "term_id").select("term_id", *counts.columns)


def group_vocabularies(counts: DataFrame, group_col: str, size: int) -> DataFrame:
    """Select the ``size`` most frequent terms of each group, with a zero-based ``term_id`` within the group."""
    ranked = top_per_group(counts, [group_col], frequency_order(), size)
    return ranked.select(
        group_col, (F.col("rank") - 1).cast("bigint").alias("term_id"), "term", "freq"
    )
