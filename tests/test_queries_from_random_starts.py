"""Check invariants and model quality for randomly initialized training, which has no exact expected output."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import (
    ReferenceDataset,
    get_top_terms,
    space_tokens,
    whitespace_tokens,
    word_tokens,
)
from tests.compare import assert_columns, collect_rows
from topicloom.operators.stop_words import ENGLISH_STOP_WORDS
from topicloom.queries import arrivals, training

DOCUMENT_WEIGHTS_SCHEMA = "did bigint, topic int, known_tokens bigint, weight double"
EVALUATION_SCHEMA = (
    "heldout_tokens bigint, baseline double, perplexity double, chosen boolean"
)


@pytest.fixture
def folder(data_dir):
    return ReferenceDataset(data_dir)


@pytest.fixture
def sample(sample_dir):
    return ReferenceDataset(sample_dir)


def run(spark, query, dataset, schema):
    result_df = query(spark, dataset.path)
    assert_columns(result_df, schema)
    return sorted(collect_rows(result_df))


def pivot_by_key(rows, k):
    """Return the first row per key and the last column pivoted to a matrix. Expects ``k`` sorted rows per key."""
    return rows[::k], np.array([row[-1] for row in rows]).reshape(-1, k)


def count_default_terms(text, stop_words=frozenset(ENGLISH_STOP_WORDS)):
    return Counter(
        token for token in whitespace_tokens(text) if token not in stop_words
    )


def filter_to_vocabulary(term_counts, vocabulary):
    return Counter({term: n for term, n in term_counts.items() if term in vocabulary})


def assert_ranked_words(rows, vocabulary, k, n):
    """Assert that (topic, rank, term, weight) rows form a valid top-``n`` ranking for each of ``k`` topics."""
    n = min(n, len(vocabulary))
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(k) for rank in range(1, n + 1)
    ]
    assert (
        len({(topic, term) for topic, _, term, _ in rows if term in vocabulary})
        == k * n
    )
    _, weights = pivot_by_key(rows, n)
    assert (
        (weights > 0).all()
        and (np.diff(weights) <= 0).all()
        and (weights.sum(axis=1) < 1 + 1e-9).all()
    )
    assert len(np.unique(weights, axis=0)) == k


def assert_mixtures(weights, known_tokens, alpha):
    known_tokens = np.array(known_tokens)
    assert weights.sum(axis=1) == pytest.approx(np.sign(known_tokens))
    lower_bound = (
        np.sign(known_tokens) * alpha / (weights.shape[1] * alpha + known_tokens)
    )
    assert (weights.min(axis=1) >= lower_bound - 1e-12).all()


def assert_topics_group_similar_texts(documents, weights):
    """Assert that document pairs with the same dominant topic share a term at least 1.5x as often as other pairs."""
    assignments = [
        (set(document), mixture.argmax())
        for document, mixture in zip(documents, weights, strict=True)
        if document
    ]
    overlaps = defaultdict(list)
    for (terms_a, topic_a), (terms_b, topic_b) in combinations(
        assignments[:: 1 + len(assignments) // 1000], 2
    ):
        overlaps[topic_a == topic_b].append(not terms_a.isdisjoint(terms_b))
    assert np.mean(overlaps[True]) >= 1.5 * np.mean(overlaps[False])


def assert_evaluation_metrics(rows, dataset):
    """Validate the last four columns of a model comparison and return its baseline and perplexities."""
    vocabulary = dataset.vocabulary()
    tokens = (
        token
        for line in dataset.new_lines()
        for token in whitespace_tokens(line["content"])
    )
    frequencies = np.array(
        [vocabulary[token] for token in tokens if token in vocabulary]
    )
    baseline = np.exp(-np.log(frequencies / sum(vocabulary.values())).mean())
    perplexities = [row[-2] for row in rows]
    assert all(
        row[-4:-2] == (len(frequencies), pytest.approx(baseline)) for row in rows
    )
    assert [row[-2] for row in rows if row[-1]] == [min(perplexities)]
    assert 1 <= min(perplexities) and np.isfinite(perplexities).all()
    return baseline, perplexities


def test_train_em(spark, folder):
    rows = run(
        spark,
        training.train_em,
        folder,
        "topic int, rank int, term string, weight double, topic_tokens double",
    )
    vocabulary = folder.vocabulary(64_285)
    shares_by_term = defaultdict(list)
    assert_ranked_words([row[:4] for row in rows], vocabulary, k=10, n=200)
    assert sum(
        n_tokens for _, rank, _, _, n_tokens in rows if rank == 1
    ) == pytest.approx(sum(vocabulary.values()))
    for _, _, term, weight, topic_tokens in rows:
        shares_by_term[term].append(weight * topic_tokens / vocabulary[term])
    assert all(
        sum(shares) < 1 + 1e-9 and (len(shares) < 10 or sum(shares) > 1 - 1e-9)
        for shares in shares_by_term.values()
    )


def test_train_online(spark, sample):
    schema = (
        "topic int, rank int, term_id bigint, term string, freq bigint, weight double"
    )
    rows = run(spark, training.train_online, sample, schema)
    vocabulary = sample.vocabulary()
    assert_ranked_words(
        [(topic, rank, term, weight) for topic, rank, _, term, _, weight in rows],
        vocabulary,
        20,
        10,
    )
    assert {row[2:5] for row in rows} <= {
        (term_id, *entry) for term_id, entry in enumerate(vocabulary.items())
    }
    assert (
        pivot_by_key([row[:5] for row in rows], 10)[1].mean(axis=1)
        > np.mean(list(vocabulary.values()))
    ).all()


def test_train_whole_files(spark, folder):
    schema = "topic int, rank int, term string, freq bigint, weight double"
    rows = run(spark, training.train_whole_files, folder, schema)
    vocabulary = get_top_terms(
        word_tokens(file["content"]) for file in folder.rows("text_files")
    )
    assert_ranked_words(
        [(topic, rank, term, weight) for topic, rank, term, _, weight in rows],
        vocabulary,
        20,
        20,
    )
    assert {row[2:4] for row in rows} <= vocabulary.items()
    assert np.mean([row[3] for row in rows]) > np.mean(list(vocabulary.values()))


def test_train_em_converged_separates_topics(spark, sample):
    schema = (
        "term_id bigint, topic int, term string, freq bigint, expected_count double"
    )
    term_rows, counts = pivot_by_key(
        run(spark, training.train_em_converged, sample, schema), 10
    )
    vocabulary = sample.vocabulary()
    term_freqs = np.array(list(vocabulary.values()))
    assert [row[2:4] for row in term_rows] == list(vocabulary.items())
    assert counts.min() >= 0 and counts.sum(axis=1) == pytest.approx(term_freqs)
    unigram_probs = (term_freqs / term_freqs.sum())[:, None]
    log_ratios = dict(
        zip(
            vocabulary,
            np.log((counts / counts.sum(axis=0) + unigram_probs) / (2 * unigram_probs)),
        )
    )
    documents = (
        filter_to_vocabulary(document, vocabulary)
        for document in sample.documents().values()
    )
    max_log_ratios = (
        np.max(sum(n * log_ratios[term] for term, n in document.items()))
        for document in documents
    )
    assert sum(max_log_ratios) / term_freqs.sum() >= 0.6


def test_train_online_doc_topics(spark, sample):
    doc_rows, weights = pivot_by_key(
        run(spark, training.train_online_doc_topics, sample, DOCUMENT_WEIGHTS_SCHEMA),
        10,
    )
    vocabulary = sample.vocabulary()
    documents = {
        did: filter_to_vocabulary(document, vocabulary)
        for did, document in sorted(sample.documents().items())
    }
    assert [(did, n_known) for did, _, n_known, _ in doc_rows] == [
        (did, terms.total()) for did, terms in documents.items()
    ]
    assert_mixtures(weights, [row[2] for row in doc_rows], alpha=0.1)
    assert_topics_group_similar_texts(documents.values(), weights)


def test_train_then_predict(spark, sample):
    schema = "line_id bigint, topic int, did bigint, known_tokens bigint, weight double"
    line_rows, weights = pivot_by_key(
        run(spark, training.train_then_predict, sample, schema), 10
    )
    lines = sorted(sample.new_lines(), key=lambda line: line["line_id"])
    vocabulary = sample.vocabulary()
    documents = [
        filter_to_vocabulary(Counter(whitespace_tokens(line["content"])), vocabulary)
        for line in lines
    ]
    expected = [
        (line["line_id"], 0, line["did"], terms.total())
        for line, terms in zip(lines, documents)
    ]
    assert [row[:4] for row in line_rows] == expected
    assert_mixtures(weights, [row[3] for row in line_rows], alpha=1.1)
    assert_topics_group_similar_texts(documents, weights)


def test_train_from_table(spark, folder):
    doc_rows, weights = pivot_by_key(
        run(spark, training.train_from_table, folder, DOCUMENT_WEIGHTS_SCHEMA), 20
    )
    documents = {
        row["doc_id"]: count_default_terms(row["text"])
        for row in folder.rows("documents")
    }
    vocabulary = get_top_terms(documents.values(), 10_000)
    doc_lengths = sorted(
        (did, filter_to_vocabulary(document, vocabulary).total())
        for did, document in documents.items()
    )
    assert [(did, n_known) for did, _, n_known, _ in doc_rows] == [
        entry for entry in doc_lengths if entry[1]
    ]
    assert weights.sum(axis=1) == pytest.approx(1) and 0 < weights.min() < weights.max()


def test_train_per_language(spark, folder):
    schema = "lang string, term string, topic int, freq bigint, expected_count double"
    term_rows, counts = pivot_by_key(
        run(spark, training.train_per_language, folder, schema), 10
    )
    documents_by_lang = defaultdict(list)
    for row in folder.rows("documents"):
        documents_by_lang["(none)" if row["lang"] is None else row["lang"]].append(
            count_default_terms(row["text"])
        )
    vocabularies = {
        lang: get_top_terms(documents, 10_000)
        for lang, documents in documents_by_lang.items()
    }
    expected = [
        (lang, term, 0, freq)
        for lang, vocabulary in vocabularies.items()
        for term, freq in vocabulary.items()
    ]
    assert [row[:4] for row in term_rows] == sorted(expected)
    assert counts.min() >= 0 and counts.sum(axis=1) == pytest.approx(
        [row[3] for row in term_rows]
    )
    for lang in (
        lang for lang, vocabulary in vocabularies.items() if len(vocabulary) > 1
    ):
        assert (
            len(
                {
                    topic.tobytes()
                    for topic in counts[[row[0] == lang for row in term_rows]].T
                }
            )
            == 10
        )


def test_select_topic_count(spark, folder):
    rows = run(
        spark, training.select_topic_count, folder, f"k int, {EVALUATION_SCHEMA}"
    )
    baseline, perplexities = assert_evaluation_metrics(rows, folder)
    assert [row[0] for row in rows] == [5, 10, 20]
    assert max(perplexities) < baseline


def test_tune_concentrations(spark, sample):
    schema = f"setting string, doc_concentration double, topic_concentration double, {EVALUATION_SCHEMA}"
    rows = run(spark, training.tune_concentrations, sample, schema)
    baseline, perplexities = assert_evaluation_metrics(rows, sample)
    expected_priors = [
        ("auto", 6, 1.1),
        ("default", 5, 5),
        ("light", 1.1, 1.1),
        ("production", 5, 1.1),
    ]
    assert [row[:3] for row in rows] == expected_priors
    assert min(perplexities) < baseline


def test_compare_algorithms(spark, sample):
    rows = run(
        spark,
        training.compare_algorithms,
        sample,
        f"algorithm string, {EVALUATION_SCHEMA}",
    )
    baseline, perplexities = assert_evaluation_metrics(rows, sample)
    assert [row[0] for row in rows] == ["em", "online"]
    assert max(perplexities) < baseline


def test_topic_stability(spark, sample_dir):
    rows = training.topic_stability(spark, sample_dir).collect()
    assert sorted((row.run, row.topic) for row in rows) == [
        (run, topic) for run in range(4) for topic in range(10)
    ]
    for row in rows:
        assert 0 <= row.min_similarity <= row.mean_similarity <= 1
        assert row.stable == (row.found_in_runs == 3)
        assert len(row.top_terms.split(" ")) == 10
    assert any(row.found_in_runs for row in rows)


def test_retrain_on_drift(spark, sample):
    rows = arrivals.retrain_on_drift(spark, sample.path).orderBy("batch").collect()
    assert sum(row.n_lines for row in rows) == len(sample.new_lines())
    sorted_lines = iter(sorted(sample.new_lines(), key=lambda line: line["arrived_at"]))
    for row in rows:
        tokenize = whitespace_tokens if row.model_version else space_tokens
        assert row.n_terms == sum(
            len(tokenize(next(sorted_lines)["content"])) for _ in range(row.n_lines)
        )
    assert rows[-1].model_version > 0
    assert [row.model_version for row in rows] == [
        sum(row.retrained for row in rows[:n]) for n in range(len(rows))
    ]
    for row in (row for row in rows if row.retrained):
        assert (
            row.unknown_rate > row.baseline_unknown_rate
            or row.perplexity > row.baseline_perplexity
        )
