"""Queries that run the operators with production settings on the full tables in a data directory.

Texts are reported as SHA-256 digests, so the results of two runs can be compared without moving the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.additive_model import AdditiveModel
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.documents import text_or_empty
from topicloom.llm.line_dedup import remove_repeated_lines
from topicloom.llm.mixing import plan_mix, weight_round_robin
from topicloom.llm.pii import BASE_RULES, find_personal_data
from topicloom.llm.quality import score_quality, train_quality_model
from topicloom.llm.secret_scan import PATTERNS, find_secrets
from topicloom.llm.simhash import near_duplicate_groups
from topicloom.llm.spans import listing, filter_by_kind
from topicloom.llm.substring_dedup import remove_repeated_passages
from topicloom.llm.token_counts import count_tokens, tokenizer_path
from topicloom.llm.top_k import highest_inner_products, quantise
from topicloom.sources.parallelism import spread

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5
MIN_QUALITY = 0.3
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory as is."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_cols
    )


def _n_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint")


def _array_size(array: Column | str, name: str) -> Column:
    return F.size(array).cast("bigint").alias(name)


def _span_report(
    scanned_docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    return scanned_docs.select(
        "doc_id",
        *(
            _array_size(filter_by_kind(spans, [kind]), f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(listing(filter_by_kind(spans, base_kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(_read_documents(spark, data_dir), labels)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""
    return _span_report(
        find_secrets(_read_documents(spark, data_dir)), F.col("secrets"), list(PATTERNS)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines", "n_removed"),
        "removed_lines",
        "text",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the format-only ``BASE_RULES`` matches, plus all spans."""
    scanned_docs = find_personal_data(_read_documents(spark, data_dir))
    return _span_report(
        scanned_docs, F.col("personal_data"), [rule.kind for rule in BASE_RULES]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total size and spans of each document's duplicate passages, and a digest of the remaining text."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        F.aggregate(
            "removed_spans",
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ).alias("n_removed"),
        _array_size("removed_spans", "n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted source mix the same size as the corpus."""
    plan = plan_mix(
        _read_documents(spark, data_dir, "source"), weight_round_robin(SOURCE_WEIGHTS)
    )
    n_sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out of training."""
    scored = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, whether it exceeds the context window, and how many characters fit."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER), [CONTEXT_TOKENS]
    ).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col("fitting_chars")[0].alias("fitting_chars"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product after quantisation, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return highest_inner_products(
        vectors,
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NEIGHBOURS,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and a digest of the matching item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids", "n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
