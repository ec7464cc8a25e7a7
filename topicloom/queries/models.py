"""Validate, export and analyze saved models and their training documents."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators import evaluation, mixtures, topics
from topicloom.operators.scoring import Scorer
from topicloom.plans.export import export_for_scoring, export_to_mllib
from topicloom.runtime import new_run_dir, run_concurrently, create_small_dataframe
from topicloom.settings import EM
from topicloom.sources import mllib_models as mllib
from topicloom.sources import text_formats
from topicloom.sources.files import overwrite_text, store_table
from topicloom.sources.tables import (
    CURRENT_MODEL,
    ONLINE_MODEL,
    PREVIOUS_MODEL,
    TableReader,
)

BY_MODEL = ["model_name"]
STORED_VALUES_SCHEMA = "field string, row_id bigint, col_id bigint, stored_value double"


def _top_words(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    catalog = TableReader(spark, data_dir).catalog()
    return topics.top_words(
        catalog.all_term_counts(), catalog.all_vocabularies(), n, BY_MODEL
    )


def _training_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixtures.training_mixtures(TableReader(spark, data_dir).model_docs())


def _read_stored_values(spark: SparkSession, path: str) -> DataFrame:
    """Read the numeric values in a ``spark.mllib`` model directory, keyed by field, row and column."""
    metadata = mllib.read_metadata(spark, path)
    metadata_rows = [
        (name, 0, 0, float(metadata[name]))
        for name in ("k", "vocabSize", "topicConcentration")
    ]
    metadata_rows += [
        ("docConcentration", 0, topic, alpha)
        for topic, alpha in enumerate(metadata["docConcentration"])
    ]
    projections = {mllib.TOPICS: ("'topic'", "index", "posexplode(topic.values)")}
    if metadata["class"] == mllib.MODEL_CLASSES[EM]:
        projections = {
            mllib.TOTALS: (
                "'globalTopicTotals'",
                "0",
                "posexplode(globalTopicTotals.values)",
            ),
            mllib.NODES: ("'topicWeights'", "id", "posexplode(topicWeights.values)"),
            mllib.EDGES: ("'tokenCounts'", "srcId", "dstId", "tokenCounts"),
        }
    tables = (
        mllib.read_model_table(spark, path, table).selectExpr(*exprs)
        for table, exprs in projections.items()
    )
    return reduce(
        DataFrame.union,
        tables,
        create_small_dataframe(spark, metadata_rows, STORED_VALUES_SCHEMA),
    )


def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each saved model is complete and consistent with its vocabulary file."""
    return TableReader(spark, data_dir).catalog().validate()


def model_export_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current EM and online models for scoring, and return the term weights of the reloaded models."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "export")

    def export_model(name: str) -> DataFrame:
        exported_model = export_for_scoring(tables.model(name), f"{run_dir}/{name}")
        terms = exported_model.topics.frame().join(
            topics.term_names(exported_model.vocabulary), "term_id", "left"
        )
        return terms.withColumn("model_name", F.lit(name))

    em_terms, online_terms = run_concurrently(
        spark, partial(export_model, CURRENT_MODEL), partial(export_model, ONLINE_MODEL)
    )
    weights = topics.term_weights(em_terms.unionByName(online_terms), BY_MODEL)
    return weights.selectExpr(
        "model_name", "int(term_id) AS term_index", "topic", "term", "weight"
    )


def export_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current EM and online models in spark.mllib format, and read back the stored numeric values."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "export-mllib")

    def export_model(name: str) -> DataFrame:
        model = (
            tables.current_model_with_documents()
            if name == CURRENT_MODEL
            else tables.model(name)
        )
        export_to_mllib(model, f"{run_dir}/{name}/model", f"{run_dir}/{name}/vocab")
        return _read_stored_values(spark, f"{run_dir}/{name}/model").select(
            F.lit(name).alias("model_name"), "*"
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            partial(export_model, CURRENT_MODEL),
            partial(export_model, ONLINE_MODEL),
        )
    )


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 200 words by weight for each topic of each saved model, as a table and as text."""
    run_dir = new_run_dir(spark, "topic-words")
    columns = [
        "model_name",
        "topic",
        "rank",
        "int(term_id) AS term_index",
        "term",
        "weight",
    ]
    top_words = store_table(
        _top_words(spark, data_dir, 200).selectExpr(*columns), f"{run_dir}/table"
    )
    overwrite_text(
        text_formats.format_topic_word_lines(top_words, BY_MODEL),
        f"{run_dir}/text",
        *BY_MODEL,
    )
    return top_words


def topic_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted line per topic listing its top 20 words."""
    return text_formats.format_topic_listings(_top_words(spark, data_dir, 20), BY_MODEL)


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved topic's coherence from the co-occurrence of its top 10 words in the corpus."""
    tables = TableReader(spark, data_dir)
    term_counts = tables.catalog().all_term_counts()
    vocabularies = tables.catalog().all_vocabularies()
    return topics.coherence(
        tables.valid_corpus_lines(), term_counts, vocabularies, 10, BY_MODEL
    )


def topic_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the previous model's topics to the current model's, since topic IDs are not stable across runs."""
    tables = TableReader(spark, data_dir)
    return topics.align_topics(
        tables.model(PREVIOUS_MODEL), tables.model(CURRENT_MODEL)
    )


def doc_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each training document's topic mixture as text, and return the weights parsed from the output."""
    path = new_run_dir(spark, "mixtures")
    overwrite_text(
        text_formats.format_mixture_lines(_training_mixtures(spark, data_dir)), path
    )
    return mixtures.explode_topic_weights(
        text_formats.parse_mixture_lines(spark.read.text(path))
    )


def top_topics_per_doc(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Write each training document's top ``n`` topics by weight as text, and return them."""
    doc_mixtures = _training_mixtures(spark, data_dir)
    overwrite_text(
        text_formats.format_top_topic_lines(doc_mixtures, n),
        new_run_dir(spark, "top-topics"),
    )
    return mixtures.top_topics(doc_mixtures, n).select("did", "rank", "topic", "weight")


def top_docs_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 training documents by weight for each topic."""
    top_docs = mixtures.top_documents(_training_mixtures(spark, data_dir), 10)
    return top_docs.selectExpr(
        "topic", "rank", "did", "weight", "known_tokens AS n_tokens"
    )


def topic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's prevalence in the training set, to identify dominant and unused topics."""
    return mixtures.topic_sizes(TableReader(spark, data_dir).model_docs())


def topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise topic co-occurrence in the training documents."""
    return mixtures.topic_pairs(_training_mixtures(spark, data_dir))


def training_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's log-likelihood on its training documents."""
    return evaluation.training_log_likelihood(
        TableReader(spark, data_dir).current_model_with_documents()
    )


def worst_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 training documents with the lowest per-token log-likelihood.

    These help identify content that the current model's topics do not cover.
    """
    return evaluation.worst_fit(
        TableReader(spark, data_dir).current_model_with_documents(), 100
    )


def term_topic_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely topic for each term in each training document."""
    assignments = Scorer(
        TableReader(spark, data_dir).current_model_with_documents()
    ).term_assignments()
    return assignments.selectExpr(
        "did", "int(term_id) AS term_index", "n", "topic", "topic_share"
    )
