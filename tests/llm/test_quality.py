"""Tests for the additive model and quality scoring. The corrupted texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, load_sample_rows
from topicloom.llm import queries
from topicloom.llm.additive_model import BoostingSettings, fit_additive_model
from topicloom.llm.quality import score_quality, train_quality_model
from topicloom.llm.text_features import FEATURES, text_features
from topicloom.runtime import create_small_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: (text.split()[0] + " ") * 50,
]


def make_labelled_rows(n):
    texts = [generate_text(i, 30 + i % 50) for i in range(n)]
    return [
        (i, TEXT_CORRUPTIONS[i % 3](text), 0) if i % 4 == 0 else (i, text, 1)
        for i, text in enumerate(texts)
    ]


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = [
        "",
        "one two two three.",
        "Shout!\n\nabc abc abc abc",
        " \n",
        "x",
        "é" * 30,
    ]
    batch_features = text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert batch_features.tolist() == [
        text_features(pa.array([text]))[0].tolist() for text in texts
    ]
    expected = {
        "n_words": 5,
        "distinct_words": 0.4,
        "echoed_words": 0.6,
        "short_words": 0.8,
        "closed_lines": 0.5,
    }
    assert {
        name: batch_features[2, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit(pairs):
        model = fit_additive_model(
            features[:4000], labels[:4000], BoostingSettings(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )

    model, accuracy = fit(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.9 and fit(pairs=0)[1] < 0.6


def test_detects_corrupted_texts_with_capped_training_sample(spark):
    rows = make_labelled_rows(900)
    long_texts = [
        (1000, generate_text(1, 50_000)),
        (1001, generate_text(1, 500) + generate_text(2, 50_000).upper()),
    ]
    docs = documents(spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS, *long_texts])
    edge_case_labels = [
        (None, 1),
        (5000, 0),
        (1, None),
        (2, 7),
        (3, 1),
        (-1, 0),
        (-4, 1),
    ]
    labels_df = create_small_dataframe(
        spark,
        [*((doc_id, label) for doc_id, _, label in rows[:600]), *edge_case_labels],
        LABEL_SCHEMA,
    )
    model = train_quality_model(docs, labels_df, max_training_rows=400)
    scored_rows = score_quality(docs, model).select("doc_id", "score").collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        np.mean([(scores[doc_id] >= 0.3) == label for doc_id, _, label in rows[600:]])
        > 0.98
    )
    assert scores[-1] == scores[-2] and scores[1000] > scores[1001]
    retrained_model = train_quality_model(
        docs.repartition(5), labels_df.repartition(2), max_training_rows=400
    )
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(model.terms, retrained_model.terms, strict=True)
    )


@pytest.mark.parametrize(("labels", "above_half"), [([], False), ([(1, 1)], True)])
def test_score_is_constant_with_zero_or_one_label(spark, labels, above_half):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    [score] = {row.score for row in score_quality(docs, model).collect()}
    assert score > 0.5 if above_half else score == 0.5


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, scores = make_labelled_rows(200), []
    for flip in (0, 1):
        labels = [
            (doc_id, label ^ (flip and zlib.crc32(b"%d" % doc_id) % 5 == 0))
            for doc_id, _, label in rows
        ]
        documents(spark, [row[:2] for row in rows]).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        create_small_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        scores.append(
            sorted(queries.quality_scores(spark, f"{tmp_path}/{flip}").collect())
        )
    assert scores[0] == scores[1]


def test_quality_query_predicts_held_out_labels_on_sample(spark, sample_dir):
    labels = {
        doc_id: label
        for doc_id, label in load_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if label is not None
    }
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95
