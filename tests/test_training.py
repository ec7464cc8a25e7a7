"""Training is deterministic across partitionings, restarts and failures, and recovers planted topics."""

import time
from dataclasses import replace

import numpy as np
import pytest

from tests.brute_force import ReferenceModel, normalize_weights, whitespace_tokens
from tests.compare import assert_same_model, collect_term_topic_counts, collect_rows
from tests.small_tables import TOPIC_WORDS
from topicloom.errors import EmptyCorpusError, SettingsError
from topicloom.functions.text import Tokenizer
from topicloom.matrix import broadcast
from topicloom.matrix.joined import JoinedMatrix
from topicloom.matrix.rows import unpack_documents
from topicloom.operators import em, online
from topicloom.operators.scoring import Scorer
from topicloom.operators.stop_words import stop_word_rows
from topicloom.operators.topics import describe_topics
from topicloom.plans import retrain, selection
from topicloom.plans.fit import fit, fit_together
from topicloom.plans.per_group import model_name, train_per_group
from topicloom.plans.prepare import corpus_from_documents
from topicloom.plans.selection import compare_candidates, topic_stability
from topicloom.plans.whole_files import FILE_SETTINGS, fit_files
from topicloom.runtime import checkpoint, create_small_dataframe
from topicloom.settings import AUTO, EM, ONLINE, TrainingSettings
from topicloom.sources.model_store import MANIFEST_FILE, load_model

SHORT_RUN_SETTINGS = {
    EM: TrainingSettings(EM, k=3, max_iterations=3, checkpoint_interval=2),
    ONLINE: TrainingSettings(
        ONLINE, k=3, max_iterations=3, checkpoint_interval=2, batch_fraction=0.4
    ),
}


@pytest.fixture(scope="module")
def unbroken(small_corpus):
    return {
        algorithm: fit(small_corpus, settings)
        for algorithm, settings in SHORT_RUN_SETTINGS.items()
    }


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic corpus in which each document contains all the words of one topic."""
    documents = create_small_dataframe(
        spark,
        [(n, " ".join(TOPIC_WORDS[n % 3] * 3)) for n in range(90)],
        "did bigint, content string",
    )
    return corpus_from_documents(documents.coalesce(2), stop_word_rows(spark))


@pytest.fixture
def sweeps(monkeypatch):
    """Spy on ``BroadcastMatrix.sweep``, returning a list with one entry per EM pass or online update."""
    calls = []
    original_sweep = broadcast.BroadcastMatrix.sweep

    def sweep_spy(*args):
        calls.append(1)
        return original_sweep(*args)

    monkeypatch.setattr(broadcast.BroadcastMatrix, "sweep", sweep_spy)
    return calls


@pytest.mark.parametrize("algorithm", SHORT_RUN_SETTINGS)
def test_repartitioning_and_tree_aggregation_do_not_change_model(
    small_corpus, unbroken, algorithm, monkeypatch
):
    monkeypatch.setattr(broadcast, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(broadcast, "TREE_FAN_IN", 3)
    repartitioned = replace(
        small_corpus, vectors=checkpoint(small_corpus.vectors.repartition(7))
    )
    assert_same_model(
        fit(repartitioned, SHORT_RUN_SETTINGS[algorithm]), unbroken[algorithm]
    )


@pytest.mark.parametrize("algorithm", SHORT_RUN_SETTINGS)
def test_join_fallback_matches_broadcast_model(
    small_corpus, unbroken, algorithm, forbid_broadcast
):
    forbid_broadcast()
    model = fit(small_corpus, SHORT_RUN_SETTINGS[algorithm])
    assert isinstance(model.topics, JoinedMatrix)
    assert_same_model(model, unbroken[algorithm])
    joined_scores, broadcast_scores = (
        Scorer(m).mixtures_with_fit(small_corpus.vectors)
        for m in (model, unbroken[algorithm])
    )
    np.testing.assert_allclose(
        *(
            [np.hstack(row) for row in sorted(collect_rows(df))]
            for df in (joined_scores, broadcast_scores)
        )
    )


def test_cache_eviction_does_not_change_model(spark, small_corpus, unbroken):
    def evict_cached_blocks(_log_likelihoods):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return False

    initial_model = fit(small_corpus, replace(SHORT_RUN_SETTINGS[EM], max_iterations=0))
    assert_same_model(
        em.resume_training(
            initial_model, small_corpus.vectors, 3, stop=evict_cached_blocks
        ),
        unbroken[EM],
    )


def test_training_leaves_nothing_cached(spark, unbroken):
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_multi_model_training_matches_separate_training(small_corpus, unbroken):
    other_settings = replace(
        SHORT_RUN_SETTINGS[EM],
        k=2,
        seed=5,
        doc_concentration=AUTO,
        topic_concentration=1.5,
    )
    first, second = fit_together(small_corpus, [other_settings, SHORT_RUN_SETTINGS[EM]])
    assert_same_model(first, fit(small_corpus, other_settings))
    assert_same_model(second, unbroken[EM])


@pytest.mark.parametrize("algorithm", SHORT_RUN_SETTINGS)
def test_restart_resumes_from_checkpoint(
    small_corpus, unbroken, algorithm, tmp_path, sweeps
):
    for total_sweeps in (3, 4):
        assert_same_model(
            fit(small_corpus, SHORT_RUN_SETTINGS[algorithm], str(tmp_path)),
            unbroken[algorithm],
        )
        assert len(sweeps) == total_sweeps


def test_checkpoints_are_ignored_when_settings_or_data_change(
    small_corpus, tmp_path, sweeps
):
    settings = replace(SHORT_RUN_SETTINGS[EM], max_iterations=1, checkpoint_interval=1)
    fit(small_corpus, settings, str(tmp_path))
    fit(small_corpus, replace(settings, topic_concentration=2), str(tmp_path))
    fit(
        replace(small_corpus, vectors=small_corpus.vectors.filter("did != 7")),
        settings,
        str(tmp_path),
    )
    assert len(sweeps) == 3


def test_incomplete_checkpoint_is_skipped(spark, small, tmp_path, sweeps):
    retrain_args = (small.model(), small.corpus_lines(), 3, str(tmp_path / "model"))
    expected = retrain.retrain_on_corpus(*retrain_args, str(tmp_path / "unbroken"))
    assert (
        retrain.retrain_on_corpus(
            *retrain_args,
            str(tmp_path / "stopped"),
            checkpoint_interval=1,
            stop_after=2,
        )
        is None
    )
    [last_manifest] = tmp_path.glob(f"stopped/*/iteration-000002/{MANIFEST_FILE}")
    last_manifest.unlink()
    sweeps.clear()
    retrain.retrain_on_corpus(
        *retrain_args, str(tmp_path / "stopped"), checkpoint_interval=1
    )
    assert len(sweeps) == 2
    assert_same_model(load_model(spark, str(tmp_path / "model")), expected)


def test_continued_training_matches_uninterrupted_run(
    spark, small_corpus, unbroken, tmp_path
):
    partial_model = fit(small_corpus, replace(SHORT_RUN_SETTINGS[EM], max_iterations=1))
    retrain.continue_training(
        partial_model, 2, str(tmp_path / "model"), str(tmp_path / "checkpoints"), 1
    )
    assert_same_model(load_model(spark, str(tmp_path / "model")), unbroken[EM])


def test_em_stops_early_and_recovers_planted_topics(planted):
    settings = TrainingSettings(
        k=3,
        max_iterations=99,
        doc_concentration=1.1,
        topic_concentration=1.1,
        tolerance=1e-4,
    )
    model = fit(planted, settings)
    assert model.settings.iterations == len(model.log_likelihoods) < 99
    top_terms = collect_rows(describe_topics(model, 8).select("topic", "term"))
    actual = [
        sorted(term for topic, term in top_terms if topic == topic_id)
        for topic_id in range(3)
    ]
    assert sorted(actual) == sorted(map(sorted, TOPIC_WORDS))


def test_planted_topics_are_stable_across_initializations(planted):
    settings = TrainingSettings(
        k=3, max_iterations=15, doc_concentration=1.1, topic_concentration=1.1
    )
    topics = topic_stability(planted, settings, runs=3, words=8).collect()
    assert len(topics) == 9 and all(topic.stable for topic in topics)
    assert {frozenset(topic.top_terms.split(" ")) for topic in topics} == set(
        map(frozenset, TOPIC_WORDS)
    )


def test_mini_batches_cover_each_document_once_per_epoch(
    small_corpus, unbroken, monkeypatch
):
    batches = []
    schema = small_corpus.vectors.drop("did").schema
    monkeypatch.setattr(
        online,
        "_update",
        lambda _, batch_df, __: batches.append(
            collect_rows(unpack_documents(batch_df, schema))
        ),
    )
    online.run_online(
        unbroken[ONLINE], small_corpus.vectors, "did", range(2, 5), 1 / 3, seed=0
    )
    vectors = [row for row in collect_rows(small_corpus.vectors.drop("did")) if row[0]]
    assert sorted(row for batch in batches for row in batch) == sorted(vectors)
    assert all(len(batch) > len(vectors) / 6 for batch in batches)


def test_whole_file_training_uses_its_own_learning_schedule(spark, small):
    model = fit_files(
        small.text_files(), replace(FILE_SETTINGS, max_iterations=2, batch_fraction=1)
    )
    freq = np.array([freq for _, _, freq in sorted(collect_rows(model.vocabulary))])
    expected_totals = online.random_start(spark, [len(freq)], [(20, 0)]).counts.sum(
        axis=1
    )
    for update in (1, 2):
        expected_totals += (50 + update) ** -0.7 * (20 * 0.05 + freq - expected_totals)
    assert collect_term_topic_counts(model).sum(axis=1) == pytest.approx(
        expected_totals
    )


@pytest.mark.parametrize("n_files", [2, 255, 256, 1000])
def test_update_count_is_independent_of_file_count(spark, n_files):
    files = spark.range(n_files, numPartitions=2).selectExpr(
        "string(id) AS file_path", "'boat sail' AS content"
    )
    assert (
        fit_files(
            files, replace(FILE_SETTINGS, k=2, max_iterations=1)
        ).settings.iterations
        == 3
    )


def test_mini_batch_inference_converges_on_long_documents(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 3000) % 400) for _ in range(12)]
    documents = create_small_dataframe(
        spark, enumerate(texts), "did bigint, content string"
    ).coalesce(2)
    corpus = corpus_from_documents(documents, stop_word_rows(spark))
    settings = TrainingSettings(
        ONLINE, k=8, max_iterations=2, doc_concentration=0.05, batch_fraction=1
    )
    initial_counts = online.random_start(
        spark, [corpus.totals.vocab_size], [(8, 0)]
    ).counts
    vectors = [
        (np.array(ids), np.array(counts))
        for _, ids, counts in collect_rows(corpus.vectors)
    ]
    expected = (
        ReferenceModel(initial_counts, {}, alpha=0.05, eta=5, corpus_size=12)
        .online_update(vectors)
        .online_update(vectors)
    )
    np.testing.assert_allclose(
        collect_term_topic_counts(fit(corpus, settings)), expected.counts, rtol=1e-4
    )
    assert fit(corpus, TrainingSettings(ONLINE, k=2)).settings.iterations == 10


@pytest.mark.parametrize("algorithm", SHORT_RUN_SETTINGS)
def test_join_fallback_checkpoints_document_entries_once(
    small_corpus, algorithm, forbid_broadcast, monkeypatch
):
    dataframe_cls = type(small_corpus.vectors)
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    forbid_broadcast()
    fit(small_corpus, replace(SHORT_RUN_SETTINGS[algorithm], max_iterations=4))
    assert (
        checkpointed_columns.count("documents") == 1
        and "term_ids" not in checkpointed_columns
    )


def test_derived_settings_preserve_vocab_size_and_learning_schedule():
    settings = TrainingSettings(
        ONLINE, k=4, vocab_size=64_285, learning_offset=50, learning_decay=0.7
    )
    assert (
        TrainingSettings.like(settings.for_corpus(64_285, 10, Tokenizer.WHITESPACE))
        == settings
    )


def test_algorithms_are_timed_sequentially(
    small, small_corpus, unbroken, tmp_path, monkeypatch
):
    events = []

    def slow_fit(_corpus, settings):
        events.append("start")
        time.sleep(0.2)
        events.append("end")
        return unbroken[settings.algorithm]

    monkeypatch.setattr(selection, "fit", slow_fit)
    compare_candidates(
        small_corpus, SHORT_RUN_SETTINGS, small.new_lines(), str(tmp_path)
    )
    assert events == ["start", "end"] * 2


@pytest.mark.parametrize("joined", [False, True])
def test_each_group_is_trained_on_its_own_documents(
    spark, tmp_path, forbid_broadcast, joined
):
    texts = {
        "../a b": ["boat boat sail", "oven boat"],
        "en": ["oven flour flour", "comet oven", "boat star star"],
    }
    documents = [(lang, text) for lang in texts for text in texts[lang]]
    initial_counts_by_group = np.split(
        em.random_start(spark, [3, 5], [(3, 0)]).counts, [3]
    )
    if joined:
        forbid_broadcast()
    documents_df = create_small_dataframe(
        spark, documents, "lang string, content string"
    )
    train_per_group(
        documents_df,
        "lang",
        stop_word_rows(spark),
        replace(SHORT_RUN_SETTINGS[EM], max_iterations=2),
        str(tmp_path),
    )
    for lang, initial_counts in zip(texts, initial_counts_by_group):
        saved_model = load_model(spark, f"{tmp_path}/model={model_name(lang)}")
        reference = ReferenceModel(
            initial_counts,
            dict(collect_rows(saved_model.vocabulary.select("term", "term_id"))),
            alpha=5,
            eta=5,
        )
        vectors = [reference.vector(whitespace_tokens(text)) for text in texts[lang]]
        doc_counts = np.zeros((len(vectors), 3))
        for _ in range(2):
            reference, doc_counts = reference.em_pass(vectors, doc_counts)
        np.testing.assert_allclose(
            collect_term_topic_counts(saved_model), reference.counts
        )


def test_candidate_perplexity_matches_saved_model(spark, small, small_corpus, tmp_path):
    results = compare_candidates(
        small_corpus, SHORT_RUN_SETTINGS, small.new_lines(), str(tmp_path)
    ).collect()
    texts = [content for _, content in collect_rows(small.new_lines())]
    for result in results:
        saved_model = load_model(spark, f"{tmp_path}/models/{result.candidate}")
        reference = ReferenceModel(
            collect_term_topic_counts(saved_model),
            dict(collect_rows(saved_model.vocabulary.select("term", "term_id"))),
            alpha=5,
            eta=5,
        )
        phi = (
            reference.phi
            if result.algorithm == EM
            else normalize_weights(reference.counts.T).T
        )
        vectors = [reference.vector(whitespace_tokens(text)) for text in texts]
        log_likelihood = sum(
            counts @ np.log(phi[ids] @ reference.mixture(ids, counts))
            for ids, counts in vectors
        )
        assert result.perplexity == pytest.approx(
            np.exp(-log_likelihood / result.heldout_tokens)
        )
        assert result.training_seconds > 0


def test_candidate_metrics_are_null_without_heldout_tokens(
    small, small_corpus, tmp_path
):
    candidates = {
        "few": replace(SHORT_RUN_SETTINGS[EM], k=2, max_iterations=1),
        "more": replace(SHORT_RUN_SETTINGS[EM], max_iterations=1),
    }
    results = compare_candidates(
        small_corpus, candidates, small.new_lines().filter("false"), str(tmp_path)
    )
    rows = collect_rows(
        results.select("k", "heldout_tokens", "baseline", "perplexity", "chosen")
    )
    assert sorted(rows) == [(2, 0, None, None, True), (3, 0, None, None, False)]


@pytest.mark.parametrize("algorithm", SHORT_RUN_SETTINGS)
def test_fit_accepts_single_word_and_rejects_empty_corpus(spark, algorithm):
    def make_corpus(text):
        documents = create_small_dataframe(
            spark, [(1, text)], "did bigint, content string"
        )
        return corpus_from_documents(documents, stop_word_rows(spark))

    settings = TrainingSettings(algorithm, k=2, max_iterations=1)
    assert fit(make_corpus("boat"), settings).settings.iterations == 1
    with pytest.raises(EmptyCorpusError):
        fit(make_corpus("The"), settings)


@pytest.mark.parametrize(
    "wrong",
    [
        dict(k=1),
        dict(algorithm="gibbs"),
        dict(vocab_size=0),
        dict(vocab_size=-2),
        dict(max_iterations=-1),
        dict(doc_concentration=1),
        dict(topic_concentration=0.5),
        dict(topic_concentration=float("nan")),
        dict(algorithm=ONLINE, doc_concentration=-0.5),
        dict(algorithm=ONLINE, tolerance=0.1),
        dict(batch_fraction=1.05),
        dict(checkpoint_interval=0),
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(SettingsError):
        TrainingSettings(**wrong)


@pytest.mark.parametrize(
    ("algorithm", "priors"), [("EM", (13.5, 1.1)), ("Online", (0.25, 0.25))]
)
def test_automatic_concentrations(algorithm, priors):
    settings = TrainingSettings(
        algorithm, k=4, doc_concentration=AUTO, topic_concentration=AUTO
    )
    model_settings = settings.for_corpus(10, 10, Tokenizer.WHITESPACE)
    assert (
        model_settings.doc_concentration,
        model_settings.topic_concentration,
    ) == priors
