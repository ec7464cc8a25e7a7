"""Evaluation of model fit on training and held-out documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import Tokenizer
from topicloom.functions.vectors import has_terms, top_topic_indices, normalize_counts
from topicloom.model import TopicModel
from topicloom.operators.products import product_sums
from topicloom.operators.scoring import Scorer
from topicloom.operators.vectorize import PendingVectors


def training_log_likelihood(model: TopicModel) -> DataFrame:
    """Return one row with an EM model's training document and token counts, and total and average log-likelihood."""
    return (
        Scorer(model)
        .training_fit()
        .agg(
            F.count("*").alias("n_docs"),
            F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
            F.coalesce(F.sum("log_likelihood"), F.lit(0.0)).alias("log_likelihood"),
            F.avg("log_likelihood").alias("avg_log_likelihood"),
        )
    )


def document_report(model: TopicModel) -> DataFrame:
    """Return each training document's count vector, ``top_topic``, ``top_weight`` and fit metrics."""
    fit = Scorer(model).training_fit(
        ids=F.col("term_ids"),
        counts=F.col("term_counts"),
        top_topic=top_topic_indices("topic_counts", 1)[0],
        top_weight=F.array_max(normalize_counts("topic_counts")),
    )
    return fit.withColumnsRenamed({"ids": "term_ids", "counts": "term_counts"})


def worst_fit(model: TopicModel, n: int) -> DataFrame:
    """Return the ``n`` training documents with the lowest per-token log-likelihood, breaking ties by lowest ``did``."""
    fit = Scorer(model).training_fit()
    per_token = fit.selectExpr(
        "did", "n_tokens", "log_likelihood / n_tokens AS token_log_likelihood"
    )
    return per_token.orderBy("token_log_likelihood", "did").limit(n)


def _perplexity_column(token_count_col: str) -> Column:
    return F.exp(-F.sum("log_likelihood") / F.sum(token_count_col)).alias("perplexity")


def perplexity(
    scorer: Scorer, vectors: DataFrame | PendingVectors, *group_cols: str
) -> DataFrame:
    """Compute ``n_lines``, ``known_tokens`` and ``perplexity`` per group, excluding empty count vectors."""
    return (
        scorer.mixtures_with_fit(PendingVectors.of(vectors).non_empty())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("known_tokens").alias("known_tokens"),
            _perplexity_column("known_tokens"),
        )
    )


def completion_perplexity(
    scorer: Scorer, texts: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``known_tokens`` and document-completion ``perplexity`` per group of texts.

    :func:`perplexity` evaluates a mixture on the tokens it was fitted to, which favors models with
    many topics. Here each half of a text is held out and predicted from the other half. A half with
    no known tokens gets uniform topic weights.
    """
    k = scorer.model.settings.k
    midpoint = F.expr("int(size(tokens) div 2)")
    first_half = F.array_join(F.slice("tokens", 1, midpoint), " ")
    second_half = F.array_join(F.slice("tokens", midpoint + 1, midpoint + 1), " ")
    folds = F.stack(F.lit(2), first_half, second_half, second_half, first_half).alias(
        "content", "unseen"
    )
    halves = texts.select(
        *group_cols, Tokenizer.WHITESPACE("content").alias("tokens")
    ).select(*group_cols, folds)
    weights = F.when(F.col("known_tokens") > 0, F.col("weights")).otherwise(
        F.array_repeat(F.lit(1 / k), k)
    )
    fitted = scorer.score(halves, Tokenizer.SPACES).select(
        *group_cols, weights.alias("weights"), "unseen"
    )
    held_out = scorer.vectorize(
        fitted.withColumnRenamed("unseen", "content"), Tokenizer.SPACES
    )
    return (
        scorer.fit_under_mixtures(held_out.filter(has_terms()))
        .groupBy(*group_cols)
        .agg(F.sum("n_tokens").alias("known_tokens"), _perplexity_column("n_tokens"))
    )


def unigram_perplexity(
    vocabulary: DataFrame, total_freq: int, vectors: DataFrame
) -> tuple[int, float | None]:
    """Return the token count of ``vectors`` and their baseline unigram perplexity from the vocabulary's ``freq``."""
    counts = (
        vectors.select(F.inline(F.arrays_zip("term_ids", "term_counts")))
        .groupBy(F.col("term_ids").alias("term_id"))
        .agg(F.sum("term_counts").alias("n"))
    )
    log_likelihood = F.col("n") * F.ln(F.col("freq") / total_freq)
    n_tokens, total_log_likelihood = (
        counts.join(vocabulary, "term_id")
        .agg(F.sum("n"), F.sum(log_likelihood))
        .first()
    )
    return (
        (n_tokens, math.exp(-total_log_likelihood / n_tokens))
        if n_tokens
        else (0, None)
    )


def topic_flow(
    texts: DataFrame, old_model: TopicModel, new_model: TopicModel
) -> DataFrame:
    """Compute the weight that moves from each ``old_topic`` to each ``new_topic`` when texts are rescored.

    Only texts with a known token in each model are included. Both models score the same row in sequence,
    which avoids joining the two sets of scores.
    """
    with_copy = texts.select("content", F.col("content").alias("copy"))
    scored = (
        Scorer(old_model)
        .score(with_copy)
        .filter("known_tokens > 0")
        .selectExpr("weights AS before", "copy AS content")
    )
    rescored = Scorer(new_model).score(scored).filter("known_tokens > 0")
    return product_sums(rescored, "before", "weights").selectExpr(
        "topic_a AS old_topic",
        "topic_b AS new_topic",
        "n_rows AS n_lines",
        "product AS flow",
    )
