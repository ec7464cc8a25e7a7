"""Format and parse vocabularies and results as text. Formatters return one line per row in a ``value`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import top_topic_indices

DIGITS_PATTERN = r"\A[0-9]+\z"


def format_vocabulary_line() -> Column:
    """Format an entry as ``term index``, removing parentheses from the term and replacing commas with spaces.

    Existing scoring jobs read this format. It is lossy; a model directory stores every term unchanged.
    """
    return F.concat_ws(" ", F.translate("term", ",()", " "), "term_id")


def format_vocabulary_lines(vocabulary: DataFrame) -> DataFrame:
    """Format terms with :func:`format_vocabulary_line`, sorted by ID because readers keep the last line per term.

    Terms parsed from this format, identified by a ``line_no`` column, are written back unchanged.
    """
    line = (
        F.concat_ws(" ", "term", "term_id")
        if "line_no" in vocabulary.columns
        else format_vocabulary_line()
    )
    return vocabulary.orderBy("term_id", "term").select(line.alias("value"))


def parse_vocabulary_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parse rows of ``line_no``, ``raw_line`` and ``vocab_size`` into ``term``, ``term_id`` and ``line_no``.

    The first two space-separated fields are the term and its index. Only the last line per term is kept,
    and the term is dropped unless that line's index is a non-negative integer below the vocabulary size.
    """
    fields = F.split("raw_line", " ", 3)
    index = F.when(
        F.get(fields, 1).rlike(DIGITS_PATTERN), F.get(fields, 1).try_cast("bigint")
    )
    entries = lines.filter(F.instr("raw_line", " ") > 1).select(
        *by,
        "line_no",
        fields[0].alias("term"),
        F.when(index < F.col("vocab_size"), index).alias("term_id"),
    )
    last_entries = entries.groupBy(*by, "term").agg(
        F.max_by("term_id", "line_no").alias("term_id"),
        F.max("line_no").alias("line_no"),
    )
    return last_entries.dropna(subset="term_id")


def format_mixture_lines(mixtures: DataFrame) -> DataFrame:
    """Format ``did`` and ``weights`` as ``id [w0,w1,...]``, with enough precision to round-trip exactly."""
    weights = F.array_join(F.col("weights").cast("array<string>"), ",")
    return mixtures.select(
        F.concat(F.col("did").cast("string"), F.lit(" ["), weights, F.lit("]")).alias(
            "value"
        )
    )


def parse_mixture_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_mixture_lines` back into ``did`` and ``weights``."""
    weights = F.split(F.btrim(F.substring_index("value", " ", -1), F.lit("[]")), ",")
    doc_id = F.substring_index("value", " ", 1).cast("bigint")
    return lines.select(
        doc_id.alias("did"), weights.cast("array<double>").alias("weights")
    )


def format_top_topic_lines(mixtures: DataFrame, n: int) -> DataFrame:
    """Format each document's ID and top ``n`` topics with weights, tab-separated. ``n`` is clamped to [1, k]."""
    pairs = F.transform(
        top_topic_indices("weights", max(n, 1)),
        lambda topic: F.concat_ws("\t", topic, F.get("weights", topic)),
    )
    return mixtures.select(F.concat_ws("\t", "did", pairs).alias("value"))


def _concat_by_rank(text: Column, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", text.alias("text"))))["text"],
        separator,
    )


def _term_or_placeholder() -> Column:
    return F.coalesce("term", F.lit("?"))


def format_topic_word_lines(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each topic's ranked words as tab-separated ``topic term weight`` triples."""
    triple = F.concat_ws(" ", "topic", _term_or_placeholder(), "weight")
    lines = words.groupBy(*by, "topic").agg(
        _concat_by_rank(triple, "\t").alias("value")
    )
    return lines.sortWithinPartitions(*by, "topic").drop("topic")


def format_topic_listings(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Format each topic's ranked words as ``Topic #i: w1 w2 ...`` in ``listing``, using ``?`` for null terms."""
    listing = F.format_string(
        "Topic #%d: %s", "topic", _concat_by_rank(_term_or_placeholder(), " ")
    )
    return (
        words.groupBy(*by, "topic")
        .agg(listing.alias("listing"))
        .sortWithinPartitions(*by, "topic")
    )
