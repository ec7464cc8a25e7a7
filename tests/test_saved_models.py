"""Test model save/load round trips, rejection of corrupt model directories, and parity with Spark MLlib LDA."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tests.compare import (
    assert_same_model,
    assert_same_rows,
    collect_term_topic_counts,
    collect_rows,
    read_output_lines,
)
from topicloom.errors import IncompleteModelError, SettingsError
from topicloom.matrix import load_matrix
from topicloom.operators import em
from topicloom.operators.evaluation import training_log_likelihood
from topicloom.operators.scoring import Scorer
from topicloom.operators.topics import describe_topics
from topicloom.plans.export import (
    export_for_scoring,
    export_to_mllib,
    export_vocabulary_text,
    import_from_mllib,
)
from topicloom.plans.predict import load_for_scoring
from topicloom.sources.mllib_models import (
    MODEL_CLASSES,
    EDGES,
    METADATA_DIR,
    NODES,
    TOTALS,
    load_mllib_model,
)
from topicloom.sources.model_store import MANIFEST_FILE, load_model, save_model


@pytest.fixture(scope="module")
def model(small):
    return small.current_model_with_documents()


def test_save_load_round_trip(spark, model, tmp_path):
    path = str(tmp_path / "my model")
    save_model(model, path)
    loaded_model = load_model(spark, path)
    assert_same_model(loaded_model, model)
    assert (
        collect_term_topic_counts(loaded_model) == collect_term_topic_counts(model)
    ).all()


def test_scoring_export_overwrites_model_and_omits_documents(model, tmp_path):
    save_model(model, str(tmp_path))
    old_part_files = set(tmp_path.rglob("part-*"))
    assert export_for_scoring(model, str(tmp_path)).documents is None
    assert (
        not old_part_files & set(tmp_path.rglob("part-*"))
        and not (tmp_path / "part=documents").exists()
    )


def test_save_rejects_overwriting_source_path(spark, model, tmp_path):
    save_model(model, str(tmp_path))
    with pytest.raises(SettingsError, match="loaded from"):
        save_model(load_model(spark, str(tmp_path)), str(tmp_path))
    assert_same_model(load_model(spark, str(tmp_path)), model)


@pytest.mark.parametrize(
    "lost", [MANIFEST_FILE, "part=terms/*.parquet", "part=vocabulary/*.parquet"]
)
def test_load_rejects_model_with_missing_file(spark, model, tmp_path, lost):
    save_model(model, str(tmp_path))
    next(tmp_path.glob(lost)).unlink()
    with pytest.raises(IncompleteModelError):
        load_for_scoring(spark, str(tmp_path))


@pytest.mark.parametrize("joined", [False, True])
def test_load_rejects_missing_and_duplicate_terms(
    small, model, forbid_broadcast, joined
):
    if joined:
        forbid_broadcast()
    with pytest.raises(IncompleteModelError):
        small.model("em_broken")
    with pytest.raises(IncompleteModelError):
        load_matrix(
            model.topics.frame().replace(1, 0, "term_id"),
            model.settings.vocab_size,
            model.settings.k,
        )


@pytest.mark.parametrize("name", ["unlisted", "settings_only"])
def test_load_rejects_unknown_models_and_algorithms(small, name):
    with pytest.raises(SettingsError):
        small.model(name)


def test_vocabulary_export_overwrites_larger_export(small_corpus, tmp_path):
    export_vocabulary_text(small_corpus.vocabulary.repartition(4), str(tmp_path))
    export_vocabulary_text(
        small_corpus.vocabulary.filter("term IN ('a,b', '()')"), str(tmp_path)
    )
    assert sorted(
        re.sub(r"\d+$", "", line) for line in read_output_lines(tmp_path)
    ) == [" ", "a b "]


@pytest.fixture(scope="module")
def features(spark, small_corpus):
    vocab_size = small_corpus.totals.vocab_size
    rows = [
        (did, Vectors.sparse(vocab_size, term_ids, counts))
        for did, term_ids, counts in sorted(collect_rows(small_corpus.vectors))
    ]
    return spark.createDataFrame(rows, ["did", "features"]).coalesce(1).checkpoint()


@pytest.fixture(scope="module")
def vocabulary_dir(small_corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vocabulary"))
    export_vocabulary_text(small_corpus.vocabulary, path)
    return path


@pytest.fixture(scope="module")
def built_in(spark, features, vocabulary_dir, tmp_path_factory):
    """Provide a factory that trains a Spark LDA model and returns it with a copy loaded from ``spark.mllib`` format."""

    def train(optimizer, iterations):
        priors = dict(
            docConcentration=[2.0],
            topicConcentration=1.5,
            optimizeDocConcentration=False,
        )
        spark_model = LDA(
            k=3,
            maxIter=iterations,
            optimizer=optimizer,
            seed=1,
            subsamplingRate=1.0,
            **priors,
        ).fit(features)
        path = str(tmp_path_factory.mktemp("built-in") / "model")
        spark_model._java_obj.getModel().save(spark.sparkContext._jsc.sc(), path)
        return spark_model, load_mllib_model(spark, path, vocabulary_dir)

    return train


def test_em_iteration_and_log_likelihood_match_spark(built_in):
    (_, initial_model), (spark_model, expected_model) = built_in("em", 2), built_in(
        "em", 3
    )
    resumed_model = em.resume_training(initial_model, initial_model.documents, 1)
    assert_same_model(resumed_model, expected_model)
    assert training_log_likelihood(
        resumed_model
    ).first().log_likelihood == pytest.approx(spark_model.trainingLogLikelihood())


@pytest.mark.parametrize("optimizer", ["em", "online"])
def test_top_words_and_scores_match_spark(built_in, features, small_corpus, optimizer):
    spark_model, imported_model = built_in(optimizer, 4)
    topics = spark_model.describeTopics(5).collect()
    expected_words = [
        (topic, *word)
        for topic, term_ids, weights in topics
        for word in zip(term_ids, weights)
    ]
    assert_same_rows(
        describe_topics(imported_model, 5).select("topic", "term_id", "weight"),
        expected_words,
    )
    scorer = Scorer(replace(imported_model, vocabulary=small_corpus.vocabulary))
    actual = [
        weights
        for _, _, weights in sorted(collect_rows(scorer.mixtures(small_corpus.vectors)))
    ]
    expected = [
        row.topicDistribution.toArray()
        for row in spark_model.transform(features).orderBy("did").collect()
    ]
    # Spark initializes each document randomly and uses a convergence tolerance of 0.001 on the mean change.
    np.testing.assert_allclose(actual, expected, atol=2e-3)


@pytest.mark.parametrize("name", ["em_current", "em_previous", "online_current"])
def test_spark_loads_mllib_export_after_overwrite(spark, small, model, tmp_path, name):
    source_model = model if name == "em_current" else small.model(name)
    paths = (f"{tmp_path}/model", f"{tmp_path}/vocab")
    export_to_mllib(source_model, *paths)
    old_part_files = set(tmp_path.rglob("part-*"))
    export_to_mllib(source_model, *paths)
    assert not old_part_files & set(tmp_path.rglob("part-*"))
    spark_model = getattr(
        spark._jvm, MODEL_CLASSES[source_model.settings.algorithm]
    ).load(spark.sparkContext._jsc.sc(), paths[0])
    assert (
        list(spark_model.topicsMatrix().toArray())
        == collect_term_topic_counts(source_model).T.ravel().tolist()
    )
    assert spark_model.topicConcentration() == source_model.settings.topic_concentration
    vocabularies = (
        m.vocabulary.drop("line_no")
        for m in (load_mllib_model(spark, *paths), source_model)
    )
    assert_same_rows(next(vocabularies), collect_rows(next(vocabularies)))
    with pytest.raises(SettingsError):
        export_to_mllib(
            model if name == "online_current" else small.model("online_current"), *paths
        )
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "lost",
    [
        f"{METADATA_DIR}/part-*",
        f"{TOTALS}/_SUCCESS",
        f"{NODES}/part-*",
        f"{EDGES}/part-*",
    ],
)
def test_import_rejects_incomplete_mllib_model(spark, model, tmp_path, lost):
    paths = f"{tmp_path}/model", f"{tmp_path}/vocab"
    export_to_mllib(model, *paths)
    for file in (tmp_path / "model").glob(lost):
        file.unlink()
    with pytest.raises(IncompleteModelError):
        import_from_mllib(spark, *paths, f"{tmp_path}/copy")
    assert not (tmp_path / "copy").exists()
