"""Approximate statistics for sizing a job on a corpus that is too large to count or score in full."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.mixtures import explode_topic_weights
from topicloom.operators.scoring import Scorer
from topicloom.operators.stop_words import StopWordFilter
from topicloom.operators.vocabulary import explode_terms
from topicloom.runtime import checkpoint

WHOLE_CORPUS = "(all)"
# 2**15 registers give a standard error of about 0.6%.
HLL_LG_REGISTERS = 15
# The rank error is at most the number of lines divided by this value.
QUANTILE_ACCURACY = 2000
# The error of a frequent-items sketch is below this factor * total tokens / number of counters.
SKETCH_ERROR_FACTOR = 3.5
# Per-task sketches are merged into this many intermediate groups before the final single-task merge.
SKETCH_BRANCHES = 256
# A sample is large enough once the allowed error spans this many standard errors.
STANDARD_ERRORS = 5


def distinct_terms(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return exact ``n_tokens`` and the HyperLogLog estimate ``est_terms``, per ``corpus_dir`` and overall."""
    tokens = explode_terms(lines, stop_words, "corpus_dir")
    sketch = F.hll_sketch_agg("term", HLL_LG_REGISTERS).alias("sketch")
    by_folder = tokens.groupBy("corpus_dir").agg(F.count("*").alias("n_tokens"), sketch)
    overall = by_folder.select(
        F.lit(WHOLE_CORPUS),
        F.coalesce(F.sum("n_tokens"), F.lit(0)),
        F.hll_union_agg("sketch"),
    )
    return by_folder.union(overall).select(
        "corpus_dir", "n_tokens", F.hll_sketch_estimate("sketch").alias("est_terms")
    )


def frequent_terms(lines: DataFrame, stop_words: DataFrame, share: float) -> DataFrame:
    """Return every term with at least ``share`` of all ``n_tokens``, and none with less than half that share.

    Each task keeps a fixed number of counters, regardless of term cardinality. The sketch is sized to keep the
    ``est_freq`` error under a quarter of ``share``, so a threshold at three quarters satisfies both bounds.
    """
    n_counters = math.ceil(SKETCH_ERROR_FACTOR / (share / 4))
    combine_expr = f"approx_top_k_combine(sketch, {n_counters})"
    return (
        explode_terms(lines, stop_words)
        .withColumn("branch", F.spark_partition_id() % SKETCH_BRANCHES)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant: in a global aggregation, empty tasks must still emit a merged sketch, which fails.
        .groupBy(F.lit(WHOLE_CORPUS))
        .agg(F.expr(combine_expr).alias("sketch"), F.sum("n").alias("n_tokens"))
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (term, est_freq)",
            "n_tokens",
        )
        .filter(F.col("est_freq") >= 0.75 * share * F.col("n_tokens"))
    )


def length_quantiles(
    lines: DataFrame, stop_words: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentile ``pct`` of terms per line as ``est_length``, with exact ``n_lines``, per ``corpus_dir``."""
    quantiles = F.percentile_approx(
        F.size("terms").cast("bigint"),
        [pct / 100 for pct in percents],
        QUANTILE_ACCURACY,
    )
    return (
        StopWordFilter(stop_words)
        .transform(lines)
        .groupBy("corpus_dir")
        .agg(
            F.count("*").alias("n_lines"),
            F.lit(list(percents)).alias("pct"),
            quantiles.alias("est_length"),
        )
        .select("corpus_dir", "n_lines", F.inline(F.arrays_zip("pct", "est_length")))
        .select("corpus_dir", "pct", "n_lines", "est_length")
    )


def sampled_topic_shares(
    lines: DataFrame,
    scorer: Scorer,
    fraction: float,
    relative_error: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate each topic's mean weight (``est_weight``) from ``n_scored`` sampled lines that have a known token.

    Starts with ``fraction`` of the lines, sampled by a hash of ``line_id``, and grows the sample while
    its variance indicates that any topic's error could exceed ``relative_error``.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64("line_id", F.lit(seed)), 11) / 2**53
    while True:
        scored = scorer.score(
            lines.filter(uniform_hash < fraction).select("content")
        ).filter("known_tokens > 0")
        shares = checkpoint(
            explode_topic_weights(scored)
            .groupBy("topic")
            .agg(
                F.avg("weight").alias("est_weight"),
                F.count("*").alias("n_scored"),
                F.var_pop("weight").alias("var"),
            )
        )
        n_scored, max_rel_variance = shares.agg(
            F.max("n_scored"), F.max(F.try_divide("var", F.col("est_weight") ** 2))
        ).first()
        # A small sample may miss a rare topic and underestimate the relative variance, so floor it at 1.
        min_sample_size = (
            max(max_rel_variance or 0, 1) * (STANDARD_ERRORS / relative_error) ** 2
        )
        if fraction >= 1 or (n_scored or 0) >= min_sample_size:
            return shares.drop("var")
        fraction *= 1.5 * min_sample_size / (n_scored or 1)
