"""Reports on topic mixtures: ``weights`` of scored documents and ``topic_counts`` of training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicloom.functions.vectors import (
    top_topic_indices,
    normalize_counts,
    sum_term_counts,
)
from topicloom.operators.products import product_sums
from topicloom.operators.ranking import top_per_group


def training_mixtures(documents: DataFrame) -> DataFrame:
    """Return an EM model's documents with ``known_tokens`` and ``weights`` (topic counts normalized to sum to 1)."""
    return documents.withColumns(
        {"known_tokens": sum_term_counts(), "weights": normalize_counts("topic_counts")}
    ).drop("term_ids", "term_counts", "topic_counts")


def explode_topic_weights(mixtures: DataFrame) -> DataFrame:
    """Explode ``weights`` into one row per document and ``topic``, with its ``weight``."""
    return mixtures.select(
        "*", F.posexplode_outer("weights").alias("topic", "weight")
    ).drop("weights")


def top_topics(mixtures: DataFrame, n: int) -> DataFrame:
    """Return each document's top ``n`` topics by ``weight``, with their ``rank``. ``n`` is clamped to [1, k]."""
    ranked = mixtures.select(
        "*",
        F.posexplode(top_topic_indices("weights", max(n, 1))).alias("rank", "topic"),
    )
    return ranked.withColumns(
        {"rank": F.col("rank") + 1, "weight": F.get("weights", "topic")}
    ).drop("weights")


def top_documents(mixtures: DataFrame, n: int) -> DataFrame:
    """Return each topic's top ``n`` documents by ``weight``, with their ``rank``, breaking ties by lowest ``did``."""
    return top_per_group(
        explode_topic_weights(mixtures), ["topic"], [F.desc("weight"), "did"], n
    )


def topic_sizes(documents: DataFrame) -> DataFrame:
    """Compute each topic's ``top_docs`` (documents it dominates), ``mean_weight`` and total ``topic_tokens``."""
    doc_topics = documents.select(
        "topic_counts",
        normalize_counts("topic_counts").alias("weights"),
        (F.array_position("topic_counts", F.array_max("topic_counts")) - 1).alias(
            "leader"
        ),
    ).select("leader", "weights", F.posexplode("topic_counts").alias("topic", "tokens"))
    return doc_topics.groupBy("topic").agg(
        F.count_if(F.col("leader") == F.col("topic")).alias("top_docs"),
        F.avg(F.get("weights", "topic")).alias("mean_weight"),
        F.sum("tokens").alias("topic_tokens"),
    )


def topic_pairs(mixtures: DataFrame) -> DataFrame:
    """Compute each topic pair's Pearson ``correlation`` of weights and the ``n_docs`` where they are the top two.

    Weights are mean-centered first for numerical stability. A constant weight is centered on its own
    value, so that it becomes exactly 0 and its correlation is null.
    """
    mean_expr = F.when(F.min("weight") == F.max("weight"), F.min("weight")).otherwise(
        F.avg("weight")
    )
    means = [
        value
        for _, value in sorted(
            explode_topic_weights(mixtures).groupBy("topic").agg(mean_expr).collect()
        )
    ]
    centered = F.zip_with(
        "weights",
        F.lit(means).cast("array<double>"),
        lambda weight, mean: weight - mean,
    )
    correlations = product_sums(
        mixtures.select(centered.alias("centred")), "centred", "centred"
    )
    top_pair_counts = (
        mixtures.groupBy(F.sort_array(top_topic_indices("weights", 2)).alias("pair"))
        .agg(F.count("*").alias("n_docs"))
        .selectExpr("get(pair, 0) AS topic_a", "get(pair, 1) AS topic_b", "n_docs")
    )
    return (
        correlations.filter("topic_a < topic_b")
        .join(top_pair_counts, ["topic_a", "topic_b"], "left")
        .selectExpr(
            "topic_a",
            "topic_b",
            "coalesce(n_docs, 0) AS n_docs",
            "cosine AS correlation",
        )
    )


def weight_sums(mixtures: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_lines`` and ``weight_sum`` per group and topic, over lines that have a known token."""
    scored = explode_topic_weights(mixtures.filter(F.col("known_tokens") > 0))
    return scored.groupBy(*group_cols, "topic").agg(
        F.count("*").alias("n_lines"), F.sum("weight").alias("weight_sum")
    )


def _shares_with_lift(
    mixtures: DataFrame, group_col: str, baseline_window: WindowSpec
) -> DataFrame:
    mean = F.col("weight_sum") / F.col("n_lines")
    baseline_mean = F.sum("weight_sum").over(baseline_window) / F.sum("n_lines").over(
        baseline_window
    )
    return weight_sums(mixtures, group_col).select(
        group_col,
        "topic",
        "n_lines",
        mean.alias("mean_weight"),
        F.try_divide(mean, baseline_mean).alias("lift"),
    )


def shares_by_group(mixtures: DataFrame, group_col: str) -> DataFrame:
    """Compute each topic's ``mean_weight`` per group and its ``lift`` over the topic's overall mean."""
    return _shares_with_lift(mixtures, group_col, Window.partitionBy("topic"))


def daily_trends(mixtures: DataFrame, date_col: str, days_before: int) -> DataFrame:
    """Compute each topic's daily ``mean_weight`` and its ``lift`` over the preceding ``days_before`` calendar days.

    ``lift`` is null if the trailing window has no lines.
    """
    trailing_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days_before, -1)
    )
    return _shares_with_lift(mixtures, date_col, trailing_window)
