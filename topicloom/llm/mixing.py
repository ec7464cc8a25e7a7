"""Mix the sources of a corpus to target weights by upsampling and downsampling, using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.documents import unique_column_name, text_or_empty
from topicloom.llm.storage import broadcast_if_small
from topicloom.runtime import checkpoint

# In Java regular expressions, whitespace is the space character and U+0009 to U+000D.
WORD = r"\S+"
MAX_REPEATS = 3.0
DRAW_BITS = 53

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using ``default`` for unlisted sources."""
    require(min([default, *weights.values()]) >= 0, "weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to the sources, sorted by code point with nulls last.

    Sources can have high cardinality (e.g. web hosts), so they are numbered within range partitions; only the
    per-partition counts are shuffled to a single task.
    """
    require(min(weights, default=-1) >= 0, "there must be weights, and no negative one")

    def add_weights(sources: DataFrame) -> DataFrame:
        order = F.col("source").asc_nulls_last()
        partitioned = checkpoint(
            sources.repartitionByRange(order).withColumn(
                "range_no", F.spark_partition_id()
            )
        )
        offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
        partition_offsets = (
            partitioned.groupBy("range_no")
            .count()
            .select("range_no", offset.alias("before"))
        )
        source_index = (
            F.col("before")
            + F.row_number().over(Window.partitionBy("range_no").orderBy(order))
            - 1
        )
        weight = F.lit([float(weight) for weight in weights])[
            source_index % len(weights)
        ]
        return partitioned.join(F.broadcast(partition_offsets), "range_no").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, size_ratio: float
) -> float:
    """Compute the words per unit of weight, redistributing the excess of capped sources until no more hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        remaining_words = size_ratio * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        [(next_estimate,)] = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).collect()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size_ratio: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A budget of ``size_ratio`` times the total word count is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources by weight. The sampling
    rate is target / source size: a document gets its integer part in copies, plus one more with probability equal to
    its fractional part. Sampling uses a hash of ``seed``, id and text, so the mix is deterministic across runs and
    independent of partitioning. Only per-source sums are shuffled.

    Null is treated as a separate source. Null and blank texts have size 0, long texts are not truncated, and a source
    with no words gets target 0 and no copies. Ids may be null. Duplicate rows are all counted and get the same number
    of copies. Other columns pass through unless an output column overwrites them. Empty input returns no rows.
    """
    require(
        size_ratio >= 0 and max_repeats > 0,
        "share must not be negative, and max_repeats must be positive",
    )
    source = F.col("source").cast("string")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    source_sizes = checkpoint(
        docs.groupBy(source.alias("source")).agg(F.sum(word_count).alias("source_size"))
    )
    sources = checkpoint(weight_fn(source_sizes))
    max_words = float(max_repeats) * F.col("source_size")
    target = F.least(
        max_words,
        _solve_words_per_weight(sources, max_words, size_ratio) * F.col("weight"),
    )
    join_key = unique_column_name(docs, "source_name")
    targets = broadcast_if_small(
        sources.select(
            F.col("source").alias(join_key), "source_size", target.alias("target")
        )
    )

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text_or_empty()),
        64 - DRAW_BITS,
    )
    copies = F.floor(rate) + (sample_hash / 2**DRAW_BITS < rate - F.floor(rate)).cast(
        "bigint"
    )
    docs_with_size = docs.drop("source_size", "target").withColumn("size", word_count)
    return (
        docs_with_size.join(targets, source.eqNullSafe(F.col(join_key)), "left")
        .drop(join_key)
        .withColumn("copies", copies)
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    size_ratio: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by repeating each row of :func:`plan_mix` ``copies`` times, adding a 0-based ``copy_no``.

    ``size_ratio`` is the target size of the mix as a share of the input word count.
    """
    plan = plan_mix(docs, weight_fn, size_ratio, max_repeats, seed)
    return plan.withColumn(
        "copy_no",
        F.explode(
            F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1))
        ),
    )
