"""Load and save LDA models in the ``spark.mllib`` format, for compatibility with existing models and scoring jobs.

A model directory has one JSON line in ``metadata``. An online model stores one vector per topic in ``data``. An EM
model stores a graph as three tables under ``data``. Documents and terms share an ID space, with term t at -1 - t.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import IncompleteModelError, require
from topicloom.functions.text import Tokenizer
from topicloom.matrix import load_matrix
from topicloom.model import TopicModel
from topicloom.settings import EM, ONLINE, ModelSettings
from topicloom.sources import files
from topicloom.sources.model_store import validate_no_source_overlap
from topicloom.sources.text_files import read_vocabulary

# Names and constants defined by the MLlib format.
MODEL_CLASSES = {
    EM: "org.apache.spark.mllib.clustering.DistributedLDAModel",
    ONLINE: "org.apache.spark.mllib.clustering.LocalLDAModel",
}
FORMAT_VERSION = "1.0"
GAMMA_SHAPE = 100.0
METADATA_DIR = "metadata"
TOPICS = "data"
TOTALS = "data/globalTopicTotals"
NODES = "data/topicCounts"
EDGES = "data/tokenCounts"
SCHEMAS = {
    TOPICS: "topic struct<values: array<double>>, index int",
    TOTALS: "globalTopicTotals struct<values: array<double>>",
    NODES: "id bigint, topicWeights struct<values: array<double>>",
    EDGES: "srcId bigint, dstId bigint, tokenCounts double",
}


def is_mllib_model_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a ``spark.mllib`` model directory."""
    return files.exists(spark, f"{path}/{METADATA_DIR}")


def _require_complete(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise IncompleteModelError(f"{path} was not written to its end")
    return path


def read_model_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table from a model directory. Dense vectors are returned as structs with a ``values`` field."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        _require_complete(spark, f"{path}/{table}")
    )


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a saved model's class, dimensions and priors."""
    row = spark.read.text(_require_complete(spark, f"{path}/{METADATA_DIR}")).first()
    if row is None:
        raise IncompleteModelError(f"the save to {path} was cut short")
    return json.loads(row.value)


def _transpose(
    df: DataFrame, row_key: str, values_col: str, column_key: str
) -> DataFrame:
    """Transpose a matrix from one array per ``row_key`` to one ``values`` array per ``column_key``."""
    cells = df.select(row_key, F.posexplode(values_col).alias(column_key, "cell"))
    return cells.groupBy(column_key).agg(
        F.sort_array(F.collect_list(F.struct(row_key, "cell")))["cell"].alias("values")
    )


def _read_em_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read terms and documents. Summing duplicate edges caps each row at the vocabulary size, even for reused IDs."""
    _require_complete(spark, f"{path}/{TOTALS}")
    nodes = read_model_table(spark, path, NODES).withColumn(
        "topic_counts", F.col("topicWeights.values")
    )
    vectors = (
        read_model_table(spark, path, EDGES)
        .groupBy(F.col("srcId").alias("did"), (-1 - F.col("dstId")).alias("term_id"))
        .agg(F.sum("tokenCounts").cast("bigint").alias("n"))
        .groupBy("did")
        .agg(F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("entries"))
        .selectExpr("did", "entries.term_id AS term_ids", "entries.n AS term_counts")
    )
    documents = vectors.join(
        nodes.filter("id >= 0").selectExpr("id AS did", "topic_counts"), "did", "full"
    )
    return (
        nodes.filter("id < 0").selectExpr("-1 - id AS term_id", "topic_counts"),
        documents,
    )


def _read_online_terms(spark: SparkSession, path: str) -> DataFrame:
    terms = _transpose(
        read_model_table(spark, path, TOPICS), "index", "topic.values", "term_id"
    )
    return terms.toDF("term_id", "topic_counts")


def load_mllib_model(
    spark: SparkSession, path: str, vocabulary_path: str
) -> TopicModel:
    """Load a ``DistributedLDAModel`` or ``LocalLDAModel`` with its vocabulary. Raise if its topics are incomplete.

    The MLlib format does not record the corpus size, so ``corpus_size`` is 0. Documents are read lazily.
    A document with a missing node or no edges has nulls in the corresponding columns.
    """
    metadata = read_metadata(spark, path)
    require(
        metadata.get("class") in MODEL_CLASSES.values(), f"{path} holds no LDA model"
    )
    require(
        len(set(metadata["docConcentration"])) == 1,
        "only one doc_concentration for all topics is supported",
    )
    is_em = metadata["class"] == MODEL_CLASSES[EM]
    terms, documents = (
        _read_em_tables(spark, path)
        if is_em
        else (_read_online_terms(spark, path), None)
    )
    settings = ModelSettings(
        algorithm=EM if is_em else ONLINE,
        k=metadata["k"],
        vocab_size=metadata["vocabSize"],
        doc_concentration=metadata["docConcentration"][0],
        topic_concentration=metadata["topicConcentration"],
        iterations=len(metadata.get("iterationTimes", ())),
        corpus_size=0,
        tokenizer=Tokenizer.SPACES,
    )
    topics = load_matrix(terms, settings.vocab_size, settings.k)
    vocabulary = read_vocabulary(spark, vocabulary_path, settings.vocab_size)
    return TopicModel(settings, topics, vocabulary, documents, loaded_from=path)


def write_model_dir(
    metadata: DataFrame, tables: Mapping[str, DataFrame], path: str
) -> None:
    """Write metadata and tables, converting arrays to vectors and overwriting any model of the same algorithm.

    The metadata stays empty until all tables are written, so readers cannot mistake a partial save for a valid model.
    """
    spark = metadata.sparkSession
    has_online_model = files.count_matches(spark, f"{path}/{TOPICS}", "part-*") > 0
    require(
        TOPICS in tables or not has_online_model,
        f"{path} holds a model of the other algorithm",
    )
    files.validate_paths(
        spark, [], [f"{path}/{subdir}" for subdir in (METADATA_DIR, *tables)]
    )
    files.overwrite_text(metadata.limit(0), f"{path}/{METADATA_DIR}")
    for table, df in tables.items():
        vector_cols = {
            name: array_to_vector(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "array<double>"
        }
        files.overwrite_table(
            MLUtils.convertVectorColumnsFromML(df.withColumns(vector_cols)),
            f"{path}/{table}",
        )
    files.overwrite_text(metadata.coalesce(1), f"{path}/{METADATA_DIR}")


def _build_graph_tables(model: TopicModel) -> dict[str, DataFrame]:
    terms = model.topics.frame()
    totals = terms.agg(
        F.array(
            *(F.sum(F.col("topic_counts")[topic]) for topic in range(model.settings.k))
        )
    )
    nodes = terms.selectExpr("-1 - term_id", "topic_counts")
    edges = model.spark.range(0).selectExpr("id", "id", "0D")
    if (documents := model.documents) is not None:
        require(
            documents.filter("did < 0").isEmpty(),
            "this layout has no room for negative document ids",
        )
        nodes = nodes.union(documents.select("did", "topic_counts"))
        entries = documents.select(
            "did", F.inline(F.arrays_zip("term_ids", "term_counts"))
        )
        edges = entries.selectExpr("did", "-1 - term_ids", "double(term_counts)")
    return {
        TOTALS: totals.toDF("globalTopicTotals"),
        NODES: nodes.toDF("id", "topicWeights"),
        EDGES: edges.toDF("srcId", "dstId", "tokenCounts"),
    }


def save_mllib_model(model: TopicModel, path: str) -> None:
    """Save a model in the format read by ``DistributedLDAModel.load`` (EM) or ``LocalLDAModel.load`` (online)."""
    validate_no_source_overlap(model, path)
    settings = model.settings
    metadata = {
        "class": MODEL_CLASSES[settings.algorithm],
        "version": FORMAT_VERSION,
        "k": settings.k,
        "vocabSize": settings.vocab_size,
        "docConcentration": [float(settings.doc_concentration)] * settings.k,
        "topicConcentration": float(settings.topic_concentration),
        "gammaShape": GAMMA_SHAPE,
    }
    if settings.algorithm == EM:
        metadata["iterationTimes"], tables = [
            0.0
        ] * settings.iterations, _build_graph_tables(model)
    else:
        topics = _transpose(model.topics.frame(), "term_id", "topic_counts", "index")
        tables = {TOPICS: topics.selectExpr("values AS topic", "index")}
    write_model_dir(
        model.spark.range(1).select(F.lit(json.dumps(metadata))), tables, path
    )
