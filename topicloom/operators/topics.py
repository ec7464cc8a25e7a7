"""Describe, evaluate and compare topics from their term counts. ``by`` lists the columns that identify a model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.text import Tokenizer
from topicloom.model import TopicModel
from topicloom.operators.joins import TermLookup
from topicloom.operators.products import product_sums
from topicloom.operators.ranking import top_per_group
from topicloom.runtime import checkpoint

# The top words present in a document are encoded as a bitmask, which must fit in one integer.
MAX_COHERENCE_WORDS = 62


def expected_counts(terms: DataFrame) -> DataFrame:
    """Explode ``topic_counts`` into one row per term and ``topic``, with its ``expected_count``."""
    return terms.select(
        "*", F.posexplode("topic_counts").alias("topic", "expected_count")
    ).drop("topic_counts")


def _with_weights(
    selected_counts: DataFrame, all_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    totals = all_counts.groupBy(*by, "topic").agg(
        F.sum("expected_count").alias("topic_tokens")
    )
    return selected_counts.join(totals, [*by, "topic"]).withColumn(
        "weight", F.try_divide("expected_count", "topic_tokens")
    )


def term_weights(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each term's ``weight`` per topic: its count divided by the topic's total, ``topic_tokens``."""
    counts = expected_counts(terms)
    return _with_weights(counts, counts, by)


def rank_terms(
    terms: DataFrame, n: int, by: Sequence[str] = (), ties: str = "term_id"
) -> DataFrame:
    """Return the top ``n`` terms of each topic by count, with their ``rank``."""
    return top_per_group(
        expected_counts(terms), [*by, "topic"], [F.desc("expected_count"), ties], n
    )


def term_names(vocabulary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the vocabulary by ``term_id``. If a text vocabulary maps several terms to an id, keep the first."""
    if "line_no" not in vocabulary.columns:
        return vocabulary
    return vocabulary.groupBy(*by, "term_id").agg(
        F.min_by("term", "line_no").alias("term")
    )


def top_words(
    terms: DataFrame, vocabulary: DataFrame, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`rank_terms` with weights and term text. ``term`` is null for ids missing from the vocabulary."""
    ranked = _with_weights(rank_terms(terms, n, by), expected_counts(terms), by)
    return ranked.join(term_names(vocabulary, by), [*by, "term_id"], "left")


def describe_topics(model: TopicModel, n: int) -> DataFrame:
    """Return the :func:`top_words` of a model."""
    return top_words(model.topics.frame(), model.vocabulary, n)


def coherence(
    lines: DataFrame,
    terms: DataFrame,
    vocabulary: DataFrame,
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each topic's coherence from the co-occurrence of its top ``n`` words (Mimno et al., 2011).

    A pair scores ``ln((D(a, b) + 1) / D(a))``, where ``a`` ranks higher and ``D`` is document frequency; pairs
    whose ``a`` never occurs are skipped. Each document is reduced to a bitmask per topic and identical masks
    are counted, so word pairs are generated per distinct mask rather than per document.
    """
    require(
        2 <= n <= MAX_COHERENCE_WORDS,
        f"coherence takes 2 to {MAX_COHERENCE_WORDS} words per topic",
    )
    topic_keys = [*by, "topic"]
    ranked = checkpoint(rank_terms(terms, n, by))
    term_bits = ranked.join(vocabulary, [*by, "term_id"]).selectExpr(
        "term", *topic_keys, "shiftleft(1L, rank) AS bit"
    )
    mask_counts = (
        lines.select("did", F.explode(Tokenizer.WHITESPACE("content")).alias("term"))
        .join(TermLookup.of(term_bits).for_join(), "term")
        .groupBy("did", *topic_keys)
        .agg(F.bit_or("bit").alias("mask"))
        .groupBy(*topic_keys, "mask")
        .agg(F.count("*").alias("n_docs"))
    )
    rank_pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(1, n + 1), 2)
    )
    scores = (
        mask_counts.selectExpr("*", f"inline(array({rank_pairs}))")
        .filter(F.getbit("mask", "a") == 1)
        .groupBy(*topic_keys, "a", "b")
        .agg(
            F.ln(
                (F.sum(F.col("n_docs") * F.getbit("mask", "b")) + 1) / F.sum("n_docs")
            ).alias("score")
        )
    )
    return (
        ranked.withColumnRenamed("rank", "b")
        .join(scores, [*topic_keys, "b"], "left")
        .groupBy(*topic_keys)
        .agg(F.count("score").alias("n_pairs"), F.avg("score").alias("coherence"))
    )


def counts_by_term(model: TopicModel) -> DataFrame:
    """Return a model's ``topic_counts`` keyed by ``term`` text, which is the join key between models."""
    return (
        model.topics.frame()
        .join(model.vocabulary, "term_id")
        .select("term", "topic_counts")
    )


def _is_best_match(*partition_cols: str, ties: str) -> Column:
    return (
        F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.desc("similarity"), ties)
        )
        == 1
    )


def align_topics(old: TopicModel, new: TopicModel) -> DataFrame:
    """Compute cosine ``similarity`` per ``old_topic`` and ``new_topic``, and flag each old topic's ``best_match``.

    Terms are joined on their text, since term ids differ between models.
    """
    zeros = {
        name: F.array_repeat(F.lit(0.0), model.settings.k)
        for name, model in (("old", old), ("new", new))
    }
    joined = (
        counts_by_term(old)
        .toDF("term", "old")
        .join(counts_by_term(new).toDF("term", "new"), "term", "full")
    )
    joined = joined.select(
        *(F.coalesce(name, zero).alias(name) for name, zero in zeros.items())
    )
    with_zero_row = joined.union(
        joined.sparkSession.range(1, numPartitions=1).select(*zeros.values())
    )
    return (
        product_sums(with_zero_row, "old", "new")
        .selectExpr(
            "topic_a AS old_topic",
            "topic_b AS new_topic",
            "coalesce(cosine, 0D) AS similarity",
        )
        .withColumn("best_match", _is_best_match("old_topic", ties="new_topic"))
    )


def recurring_topics(runs: Sequence[TopicModel], min_similarity: float) -> DataFrame:
    """Measure the stability of each ``topic`` of each ``run`` across runs that share a vocabulary and k.

    A topic recurs in another run if it has a mutual best match there with a cosine similarity of
    at least ``min_similarity``. It is ``stable`` if it recurs in every other run.
    """
    k = runs[0].settings.k
    require(
        len(runs) > 1 and all(run.settings.k == k for run in runs),
        "compare two or more runs with the same k",
    )
    run_cols = [f"run_{run_no}" for run_no in range(len(runs))]
    run_dfs = (
        run.topics.frame().withColumnRenamed("topic_counts", name)
        for run, name in zip(runs, run_cols)
    )
    combined_counts = reduce(lambda a, b: a.join(b, "term_id"), run_dfs).select(
        F.concat(*run_cols).alias("counts")
    )
    pairs = product_sums(combined_counts, "counts", "counts").selectExpr(
        f"int(topic_a div {k}) AS run",
        f"topic_a % {k} AS topic",
        f"int(topic_b div {k}) AS other_run",
        f"topic_b % {k} AS other_topic",
        "coalesce(cosine, 0D) AS similarity",
    )
    best_matches = (
        pairs.filter("run != other_run")
        .withColumn(
            "mutual", _is_best_match("other_run", "other_topic", "run", ties="topic")
        )
        .withColumn(
            "closest", _is_best_match("run", "topic", "other_run", ties="other_topic")
        )
        .filter("closest")
    )
    is_recurring = F.col("mutual") & (F.col("similarity") >= min_similarity)
    return best_matches.groupBy("run", "topic").agg(
        F.count_if(is_recurring).alias("found_in_runs"),
        F.avg("similarity").alias("mean_similarity"),
        F.min("similarity").alias("min_similarity"),
        F.bool_and(is_recurring).alias("stable"),
    )
