"""Score document quality with an additive model of text features, trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from topicloom.llm.batches import map_text_chunks
from topicloom.llm.storage import broadcast_if_small, stored, materialize_and_count
from topicloom.llm.text_features import FEATURES, text_features

MAX_TRAINING_ROWS = 100_000
SAMPLING_BUCKETS = 2**40


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        text_features(texts).ravel(), len(FEATURES)
    ).cast(pa.list_(pa.float32()))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings | None = None,
) -> AdditiveModel:
    """Train a model to predict ``quality`` (0 or 1) in ``labels`` from the full text of ``docs``, joined on ``doc_id``.

    Features of at most ``max_training_rows`` labelled documents are collected to the driver. They are sampled by a
    hash of the id, so the model doesn't depend on partitioning. Labels that are null, not 0 or 1, or have no matching
    document are ignored, and multiple labels for one id are averaged. Duplicate documents count once. With no
    usable labels, the model scores every text 0.5.
    """
    require(max_training_rows > 0, "max_training_rows must be positive")
    texts = docs.select("doc_id", "text")
    quality = F.col("quality").cast("double")
    doc_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
    )
    doc_labels, n_labelled = materialize_and_count(
        doc_labels.join(texts, "doc_id", "left_semi")
    )
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_BUCKETS)) / SAMPLING_BUCKETS
    )
    sampled_labels = broadcast_if_small(
        doc_labels.filter(sample_key * n_labelled < max_training_rows)
    )
    features = map_text_chunks(_extract_feature_arrays, "array<float>").alias(
        "features"
    )
    examples = stored(
        texts.join(sampled_labels, "doc_id")
        .select(sample_key.alias("lot"), "label", features)
        .distinct()
    )
    sample = examples.orderBy(*examples.columns).limit(max_training_rows).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix),
        sample["label"].to_numpy(),
        settings or BoostingSettings(),
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 to ``docs`` as ``output_col``, without a shuffle.

    Only ``text`` is read, without truncation, so identical texts score the same and duplicate rows produce duplicate
    results. Null is scored as empty text. Other columns pass through, except that an existing ``output_col`` is
    replaced. Empty input returns no rows.
    """
    score = map_text_chunks(
        lambda texts: pa.array(model.probabilities(text_features(texts))), "double"
    )
    return docs.withColumn(output_col, score)
