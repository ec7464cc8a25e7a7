"""Save and load models in a lossless directory format shared by both algorithms.

A model directory contains Parquet files under ``part=terms``, ``part=vocabulary`` and, optionally,
``part=documents``. The ``_model.json`` manifest is written last and records the settings and each partition's
file count, so interrupted saves and copies with missing files are detected and rejected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from topicloom.errors import IncompleteModelError, require
from topicloom.matrix import load_matrix
from topicloom.model import TopicModel
from topicloom.settings import ModelSettings
from topicloom.sources import files

MANIFEST_FILE = "_model.json"


def _write_parts(parts: Mapping[str, DataFrame], path: str, *partition_by: str) -> None:
    part_dfs = (df.selectExpr("*", f"'{name}' AS part") for name, df in parts.items())
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), part_dfs
    )
    files.overwrite_table(combined_df, path, *partition_by, "part")


def _count_files(spark: SparkSession, path: str, part: str) -> int:
    return files.count_matches(spark, f"{path}/part={part}", "*.parquet")


def _write_manifest(
    spark: SparkSession,
    path: str,
    settings: ModelSettings,
    schemas: Mapping[str, str],
    log_likelihoods: Sequence[float] = (),
) -> None:
    parts = {
        name: {"schema": schema, "files": _count_files(spark, path, name)}
        for name, schema in schemas.items()
    }
    manifest = {
        "settings": asdict(settings),
        "parts": parts,
        "log_likelihoods": log_likelihoods,
    }
    files.publish_json(spark, f"{path}/{MANIFEST_FILE}", manifest)


def validate_no_source_overlap(model: TopicModel, path: str) -> None:
    """Validate that ``path`` does not overlap the directory the model was loaded from."""
    overlaps_source = model.loaded_from is not None and files.paths_overlap(
        model.spark, path, model.loaded_from
    )
    require(
        not overlaps_source,
        f"the model was loaded from {model.loaded_from}; save it to another folder",
    )


def save_model(model: TopicModel, path: str) -> None:
    """Save a model to ``path``, overwriting any existing model."""
    validate_no_source_overlap(model, path)
    parts = {"terms": model.topics.frame(), "vocabulary": model.vocabulary}
    if model.documents is not None:
        parts["documents"] = model.documents
    _write_parts(parts, path)
    schemas = {name: df.schema.toDDL() for name, df in parts.items()}
    _write_manifest(model.spark, path, model.settings, schemas, model.log_likelihoods)


def save_models(
    settings: Mapping[str, ModelSettings],
    terms: DataFrame,
    vocabulary: DataFrame,
    path: str,
) -> None:
    """Save multiple models in one job, each to ``path/model=<name>``. Both DataFrames need the name in ``model``."""
    parts = {"terms": terms, "vocabulary": vocabulary}
    _write_parts(parts, path, "model")
    schemas = {name: df.drop("model").schema.toDDL() for name, df in parts.items()}
    for name, model_settings in settings.items():
        _write_manifest(
            terms.sparkSession, f"{path}/model={name}", model_settings, schemas
        )


def is_model_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a manifest, which marks a completed save."""
    return files.exists(spark, f"{path}/{MANIFEST_FILE}")


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Load a model from a directory, or raise :class:`IncompleteModelError`."""
    if not is_model_dir(spark, path):
        raise IncompleteModelError(
            f"{path} has no {MANIFEST_FILE}: it is no model, or its save was cut short"
        )
    manifest = files.read_json(spark, f"{path}/{MANIFEST_FILE}")
    parts = {}
    for name, part in manifest["parts"].items():
        file_count = _count_files(spark, path, name)
        if file_count != part["files"]:
            raise IncompleteModelError(
                f"{path} has {file_count} files of {name} instead of {part['files']}"
            )
        part_dirs = [f"{path}/part={name}"] if file_count else []
        parts[name] = spark.read.schema(part["schema"]).parquet(*part_dirs)
    settings = ModelSettings(**manifest["settings"])
    topics = load_matrix(parts["terms"], settings.vocab_size, settings.k)
    log_likelihoods = tuple(manifest["log_likelihoods"])
    return TopicModel(
        settings,
        topics,
        parts["vocabulary"],
        parts.get("documents"),
        log_likelihoods,
        loaded_from=path,
    )
