"""Train a separate model for each group of documents, such as each language, in one set of passes.

The groups' vocabularies are stacked into one matrix. A document only references the terms of its own
group, and each group has its own totals, so the models are independent. Documents are never
partitioned by group, so a large group is distributed over as many tasks as its size requires.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.functions.text import ASCII_WHITESPACE, Tokenizer
from topicloom.operators import em
from topicloom.operators.corpus import MISSING_NAME
from topicloom.operators.vectorize import PendingVectors, Vectorizer
from topicloom.operators.vocabulary import count_terms, group_vocabularies
from topicloom.runtime import checkpoint, create_small_dataframe
from topicloom.settings import EM, TrainingSettings
from topicloom.sources.model_store import save_models

# Each group gets a model directory; a column with higher cardinality is unlikely to be intended as a grouping key.
MAX_GROUPS = 100_000


def model_name(group: str) -> str:
    """Return a group's model directory name: the group itself if path-safe, otherwise sanitized with a hash suffix."""
    sanitized = re.sub(r"[^A-Za-z0-9-]", "", group)[:64]
    return (
        group
        if group and sanitized == group
        else f"{sanitized}_{hashlib.sha256(group.encode()).hexdigest()[:12]}"
    )


def _group_sizes(texts: DataFrame, vocabularies: DataFrame) -> list[Row]:
    """Collect ``n_terms`` and ``n_docs`` for each ``group`` with at least one term, sorted by group."""
    vocab_sizes = vocabularies.groupBy("group").agg(F.count("*").alias("n_terms"))
    groups = vocab_sizes.join(
        texts.groupBy("group").agg(F.count("*").alias("n_docs")), "group"
    ).take(MAX_GROUPS + 1)
    require(len(groups) <= MAX_GROUPS, f"there are more than {MAX_GROUPS} groups")
    return sorted(groups)


def _stack_vocabularies(vocabularies: DataFrame, groups: list[Row]) -> DataFrame:
    """Add each term's ``model`` name, and its row index in the stacked matrix as ``stacked_id``."""
    offsets = accumulate((row.n_terms for row in groups), initial=0)
    offset_rows = [
        (row.group, model_name(row.group), offset)
        for row, offset in zip(groups, offsets)
    ]
    offsets_df = create_small_dataframe(
        vocabularies.sparkSession,
        offset_rows,
        "group string, model string, start bigint",
    )
    return vocabularies.join(offsets_df, "group").withColumn(
        "stacked_id", F.col("start") + F.col("term_id")
    )


def _stacked_vectors(texts: DataFrame, stacked_vocab: DataFrame) -> PendingVectors:
    """Build count vectors by ``stacked_id``. Tokens are tagged with their group to match only that group's terms."""
    tag = F.concat(F.lit("@"), F.hex("group"))
    vocabulary = stacked_vocab.select(
        F.concat("term", tag).alias("term"), F.col("stacked_id").alias("term_id")
    )
    text = F.concat(Tokenizer.WHITESPACE.segmented("content"), F.lit(" "))
    tagged = F.regexp_replace(
        text, F.lit(ASCII_WHITESPACE), F.concat(tag, F.lit(" "))
    ).alias("content")
    return Vectorizer(vocabulary).pending(texts.select(tagged), Tokenizer.SPACES)


def train_per_group(
    documents: DataFrame,
    group_col: str,
    stop_words: DataFrame,
    settings: TrainingSettings,
    models_dir: str,
) -> DataFrame:
    """Fit an EM model to the ``content`` of each ``group_col`` value, and save it as ``models_dir/model=<name>``.

    Returns each group's vocabulary with the terms' ``topic_counts``. Groups with no terms are skipped.
    """
    require(
        settings.algorithm == EM and settings.tolerance is None,
        "groups take a fixed number of em passes",
    )
    require(settings.vocab_size > 0, "each group needs a vocabulary size")
    texts = documents.select(
        F.coalesce(F.col(group_col).cast("string"), F.lit(MISSING_NAME)).alias("group"),
        "content",
    )
    counts = count_terms(texts, stop_words, by=["group"])
    vocabularies = checkpoint(group_vocabularies(counts, "group", settings.vocab_size))
    groups = _group_sizes(texts, vocabularies)
    if not groups:
        return vocabularies.withColumn(
            "topic_counts", F.array_repeat(F.lit(0.0), 0)
        ).withColumnRenamed("group", group_col)

    stacked_vocab = _stack_vocabularies(vocabularies, groups)
    configs = [
        settings.for_corpus(row.n_terms, row.n_docs, Tokenizer.WHITESPACE)
        for row in groups
    ]
    initial_topics = em.random_start(
        documents.sparkSession,
        [row.n_terms for row in groups],
        [(settings.k, settings.seed)],
    )
    vectors = _stacked_vectors(texts, stacked_vocab)
    # All groups have the same k and priors, so the first group's settings apply to the whole matrix.
    result = em.run_em(
        vectors,
        initial_topics,
        configs[:1],
        settings.max_iterations,
        settings.checkpoint_interval,
    )
    trained = checkpoint(
        stacked_vocab.join(
            result.topics.frame().withColumnRenamed("term_id", "stacked_id"),
            "stacked_id",
        )
    )
    save_models(
        {
            model_name(row.group): replace(config, iterations=result.passes)
            for row, config in zip(groups, configs)
        },
        trained.select("model", "term_id", "topic_counts"),
        trained.select("model", "term_id", "term", "freq"),
        models_dir,
    )
    return trained.select(
        F.col("group").alias(group_col), "term_id", "term", "freq", "topic_counts"
    )
