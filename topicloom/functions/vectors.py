"""Expressions over array columns of counts and weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _add(total: Column, value: Column) -> Column:
    return total + value


def sum_term_counts(term_counts: Column | str = "term_counts") -> Column:
    """Return the total number of tokens in a count vector."""
    return F.aggregate(term_counts, F.lit(0).cast("bigint"), _add)


def has_terms() -> Column:
    """Check whether a count vector contains at least one term."""
    return F.size("term_ids") > 0


def normalize_counts(counts: Column | str) -> Column:
    """Normalize counts to sum to 1. All-zero vectors remain zero."""

    def divide_by_total(total: Column) -> Column:
        return F.transform(
            counts, lambda count: F.when(total > 0, count / total).otherwise(0.0)
        )

    return F.aggregate(counts, F.lit(0.0), _add, divide_by_total)


def top_topic_indices(counts: Column | str, n: int) -> Column:
    """Return the indices of the ``n`` largest counts, largest first, breaking ties by lowest index."""
    sort_keys = F.transform(
        counts,
        lambda count, topic: F.struct((-count).alias("key"), topic.alias("topic")),
    )
    return F.slice(F.sort_array(sort_keys), 1, n)["topic"]


def normalized_entropy(counts: Column | str) -> Column:
    """Return the entropy of the counts, scaled from 0 (a single non-zero count) to 1 (uniform)."""
    entropy = F.aggregate(
        normalize_counts(counts),
        F.lit(0.0),
        lambda total, p: total - F.when(p > 0, p * F.ln(p)).otherwise(0.0),
    )
    return F.try_divide(entropy, F.ln(F.size(counts)))
