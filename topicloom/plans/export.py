"""Export models and vocabularies for scoring, import MLlib models, and check vocabulary text round trips."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.errors import IncompleteModelError
from topicloom.model import TopicModel
from topicloom.runtime import checkpoint, materialize_with_metrics
from topicloom.sources.files import validate_paths, overwrite_text
from topicloom.sources.mllib_models import load_mllib_model, save_mllib_model
from topicloom.sources.model_store import load_model, save_model
from topicloom.sources.text_formats import (
    parse_vocabulary_lines,
    format_vocabulary_line,
    format_vocabulary_lines,
)


def export_for_scoring(model: TopicModel, path: str) -> TopicModel:
    """Save a model without its documents, then reload it to verify that the export is complete."""
    save_model(model.for_scoring(), path)
    return load_model(model.spark, path)


def export_to_mllib(model: TopicModel, model_dir: str, vocab_dir: str) -> None:
    """Write a model in ``spark.mllib`` format and its vocabulary as text, overwriting any previous export."""
    validate_paths(model.spark, [], [vocab_dir], kept=[model_dir, model.loaded_from])
    save_mllib_model(model, model_dir)
    overwrite_text(format_vocabulary_lines(model.vocabulary), vocab_dir)


def import_from_mllib(
    spark: SparkSession, model_dir: str, vocab_dir: str, path: str
) -> TopicModel:
    """Convert a ``spark.mllib`` model, its vocabulary and any documents to a model directory, and load the result."""
    validate_paths(spark, [model_dir, vocab_dir], [path])
    model = load_mllib_model(spark, model_dir, vocab_dir)
    if model.documents is not None:
        n_incomplete = F.count_if(F.isnull("term_ids") | F.isnull("topic_counts"))
        documents, metrics = materialize_with_metrics(
            model.documents, checkpoint, n_docs=F.count("*"), halves=n_incomplete
        )
        if metrics["halves"]:
            raise IncompleteModelError(
                f"{metrics['halves']} documents of {model_dir} lack their node or their edges"
            )
        model = replace(
            model,
            documents=documents,
            settings=replace(model.settings, corpus_size=metrics["n_docs"]),
        )
    save_model(model, path)
    return load_model(spark, path)


def export_vocabulary_text(vocabulary: DataFrame, path: str) -> DataFrame:
    """Write ``term index`` lines, and return ``term_id`` and ``text_line`` as read back from the files."""
    overwrite_text(format_vocabulary_lines(vocabulary), path)
    written_lines = vocabulary.sparkSession.read.text(path)
    return written_lines.selectExpr(
        "bigint(substring_index(value, ' ', -1)) AS term_id", "value AS text_line"
    )


def vocabulary_text_losses(vocabulary: DataFrame) -> DataFrame:
    """Return the terms that fail a text round trip: either ``lost``, or ``moved`` to a different ``read_index``."""
    vocabulary = checkpoint(vocabulary)
    lines = vocabulary.select(
        F.col("term_id").alias("line_no"), format_vocabulary_line().alias("raw_line")
    )
    parsed = parse_vocabulary_lines(
        lines.withColumn("vocab_size", F.lit(vocabulary.count()))
    )
    return (
        vocabulary.join(
            parsed.select("term", F.col("term_id").alias("read_index")), "term", "left"
        )
        .filter("read_index IS DISTINCT FROM term_id")
        .selectExpr(
            *vocabulary.columns,
            "read_index",
            "if(read_index IS NULL, 'lost', 'moved') AS outcome",
        )
    )
