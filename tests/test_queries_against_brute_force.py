"""Compare deterministic queries without a SQL equivalent, and approximate queries, to brute-force references."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from tests.brute_force import (
    ReferenceDataset,
    normalize_weights,
    space_tokens,
    whitespace_tokens,
)
from tests.compare import assert_columns, assert_same_rows, collect_rows
from topicloom.queries import arrivals, corpus, scoring, training

LINE_WEIGHTS_SCHEMA = "line_id bigint, topic int, did bigint, weight double"
TERM_COUNTS_SCHEMA = "term_index int, topic int, expected_count double"


@pytest.fixture
def folder(data_dir):
    return ReferenceDataset(data_dir)


@pytest.fixture
def check(spark, data_dir):
    def assert_query_result(query, schema, expected):
        result_df = query(spark, data_dir)
        assert_columns(result_df, schema)
        assert_same_rows(result_df, expected, rtol=1e-6, atol=1e-7)

    return assert_query_result


def compute_line_weights(lines, mixture_fn):
    return [
        (line["line_id"], topic, line["did"], weight)
        for line in lines
        for topic, weight in enumerate(mixture_fn(line["content"]))
    ]


def cells(matrix):
    return [(*index, value) for index, value in np.ndenumerate(matrix)]


def group_lines(lines, key):
    groups = defaultdict(list)
    for line in lines:
        groups[key(line)].append(line)
    return groups


def compute_group_mixtures(dataset, lines, key):
    """Return a matrix of topic mixtures for each group, excluding lines with no in-vocabulary terms."""
    groups = group_lines(
        (line for line in lines if dataset.mixture(line["content"]).any()), key
    )
    return {
        group: np.array([dataset.mixture(line["content"]) for line in lines])
        for group, lines in groups.items()
    }


def version(line):
    return line["written_at"] or line["arrived_at"]


def arrival_day(line):
    return line["arrived_at"].date()


def build_training_vectors(model, lines):
    return [model.vector(whitespace_tokens(line["content"])) for line in lines]


def test_predict_topics(check, folder):
    line_weights = compute_line_weights(
        folder.valid_lines("incoming_lines"), folder.mixture
    )
    expected = [(did, topic, weight) for _, topic, did, weight in line_weights]
    check(scoring.predict_topics, "did bigint, topic int, weight double", expected)


def test_stream_predict(check, folder):
    check(
        arrivals.stream_predict,
        LINE_WEIGHTS_SCHEMA,
        compute_line_weights(folder.new_lines(), folder.mixture),
    )


def test_predict_online_model(check, folder):
    expected = compute_line_weights(
        folder.new_lines(),
        lambda text: folder.mixture(text, "online_current", whitespace_tokens),
    )
    check(scoring.predict_online_model, LINE_WEIGHTS_SCHEMA, expected)


def test_em_fold_in(check, folder):
    model = folder.model()

    def fold_in(text):
        term_ids, term_counts = model.vector(whitespace_tokens(text))
        topic_counts = np.zeros(model.k)
        for _ in range(10):
            topic_counts = term_counts @ normalize_weights(
                model.phi[term_ids] * (topic_counts + model.alpha - 1)
            )
        return topic_counts / term_counts.sum() if len(term_ids) else []

    check(
        scoring.em_fold_in,
        LINE_WEIGHTS_SCHEMA,
        compute_line_weights(folder.new_lines(), fold_in),
    )


def test_scores_upsert(check, folder):
    lines_by_did = group_lines(folder.new_lines(), lambda line: line["did"])
    latest_lines = [
        max(lines, key=lambda line: (version(line), line["line_id"]))
        for lines in lines_by_did.values()
    ]
    expected = [
        (did, topic, line_id, weight)
        for line_id, topic, did, weight in compute_line_weights(
            latest_lines, folder.mixture
        )
    ]
    check(
        arrivals.scores_upsert,
        "did bigint, topic int, line_id bigint, weight double",
        expected,
    )


def test_perplexity_by_day(check, folder):
    model = folder.model()
    daily_totals = defaultdict(lambda: np.zeros(3))
    for line in folder.new_lines():
        term_ids, counts = model.vector(space_tokens(line["content"]))
        if len(term_ids):
            daily_totals[arrival_day(line)] += (
                1,
                counts.sum(),
                counts @ np.log(model.phi[term_ids] @ folder.mixture(line["content"])),
            )
    expected = [
        (day, int(n_lines), int(n_tokens), np.exp(-loglik / n_tokens))
        for day, (n_lines, n_tokens, loglik) in daily_totals.items()
    ]
    check(
        scoring.perplexity_by_day,
        "utc_day date, n_lines bigint, known_tokens bigint, perplexity double",
        expected,
    )


def test_completion_perplexity_by_feed(check, folder):
    model = folder.model()
    feed_totals = defaultdict(lambda: np.zeros(2))
    for line in folder.new_lines():
        tokens = whitespace_tokens(line["content"])
        first_half = model.vector(tokens[: len(tokens) // 2])
        second_half = model.vector(tokens[len(tokens) // 2 :])
        for observed, (term_ids, counts) in (
            (first_half, second_half),
            (second_half, first_half),
        ):
            mixture = (
                model.mixture(*observed)
                if len(observed[0])
                else np.full(model.k, 1 / model.k)
            )
            feed_totals[
                "(none)" if line["feed"] is None else line["feed"]
            ] += counts.sum(), counts @ np.log(model.phi[term_ids] @ mixture)
    expected = [
        (feed, int(n_tokens), np.exp(-loglik / n_tokens))
        for feed, (n_tokens, loglik) in feed_totals.items()
        if n_tokens
    ]
    check(
        scoring.completion_perplexity_by_feed,
        "feed string, known_tokens bigint, perplexity double",
        expected,
    )


def test_topic_share_by_folder(check, folder):
    groups = compute_group_mixtures(
        folder, folder.valid_lines("corpus_lines"), lambda line: line["corpus_dir"]
    )
    global_means = np.vstack(list(groups.values())).mean(axis=0)
    expected = [
        (name, topic, len(mixtures), mean, mean / global_means[topic])
        for name, mixtures in groups.items()
        for topic, mean in enumerate(mixtures.mean(axis=0))
    ]
    schema = (
        "corpus_dir string, topic int, n_lines bigint, mean_weight double, lift double"
    )
    check(scoring.topic_share_by_folder, schema, expected)


def test_topic_trends_daily(check, folder):
    daily_mixtures = compute_group_mixtures(
        folder, folder.new_lines(), lambda line: version(line).date()
    )
    expected = []
    for day, mixtures in daily_mixtures.items():
        trailing_week = [
            weights
            for other_day, weights in daily_mixtures.items()
            if 1 <= (day - other_day).days <= 7
        ]
        for topic, mean in enumerate(mixtures.mean(axis=0)):
            lift = (
                mean / np.vstack(trailing_week)[:, topic].mean()
                if trailing_week
                else None
            )
            expected.append((day, topic, len(mixtures), mean, lift))
    schema = "utc_day date, topic int, n_lines bigint, mean_weight double, lift double"
    check(scoring.topic_trends_daily, schema, expected)


def test_stream_topic_windows(check, folder):
    timestamped = (line for line in folder.new_lines() if line["written_at"])
    on_time = (
        line
        for line in timestamped
        if line["arrived_at"] - line["written_at"] <= timedelta(hours=24)
    )
    hourly_mixtures = compute_group_mixtures(
        folder,
        on_time,
        lambda line: line["written_at"].replace(minute=0, second=0, microsecond=0),
    )
    expected = [
        (window_start, topic, len(mixtures), mean)
        for window_start, mixtures in hourly_mixtures.items()
        for topic, mean in enumerate(mixtures.mean(axis=0))
    ]
    schema = "window_start timestamp, topic int, n_lines bigint, mean_weight double"
    check(arrivals.stream_topic_windows, schema, expected)


def test_rescore_topic_flow(check, folder):
    texts = [line["content"] for line in folder.new_lines()]
    flows = [
        np.outer(folder.mixture(text, "em_previous"), folder.mixture(text))
        for text in texts
    ]
    n_lines = sum(bool(flow.any()) for flow in flows)
    expected = [
        (old_topic, new_topic, n_lines, flow)
        for old_topic, new_topic, flow in cells(sum(flows))
    ]
    check(
        scoring.rescore_topic_flow,
        "old_topic int, new_topic int, n_lines bigint, flow double",
        expected,
    )


def test_em_continue_training(check, folder):
    model, (dids, vectors, doc_counts) = folder.model(), folder.model_docs()
    for _ in range(10):
        model, doc_counts = model.em_pass(vectors, doc_counts)
    expected = [
        (dids[row], topic, weight)
        for row, topic, weight in cells(normalize_weights(doc_counts))
    ]
    check(
        training.em_continue_training, "did bigint, topic int, weight double", expected
    )


def test_em_convergence_trace(check, folder):
    model, (dids, vectors, doc_counts) = folder.model(), folder.model_docs()
    loglik = model.log_likelihood(vectors, doc_counts)
    expected = [(0, loglik, loglik / len(dids), False)]
    while len(expected) <= 20 and not expected[-1][-1]:
        model, doc_counts = model.em_pass(vectors, doc_counts)
        prev_loglik = loglik
        loglik = model.log_likelihood(vectors, doc_counts)
        expected.append(
            (
                len(expected),
                loglik,
                loglik / len(dids),
                abs(loglik - prev_loglik) < 1e-4 * abs(prev_loglik),
            )
        )
    schema = "pass_no int, log_likelihood double, avg_log_likelihood double, converged boolean"
    check(training.em_convergence_trace, schema, expected)


def test_train_em_restart_matches_uninterrupted_run(check, folder):
    model, documents = folder.model(), group_lines(
        folder.valid_lines("corpus_lines"), lambda line: line["did"]
    )
    texts = (
        " ".join(line["content"] for line in lines) for lines in documents.values()
    )
    vectors = [model.vector(whitespace_tokens(text)) for text in texts]
    doc_counts = np.zeros((len(vectors), model.k))
    for _ in range(10):
        model, doc_counts = model.em_pass(vectors, doc_counts)
    corpus_term_ids = {term_id for term_ids, _ in vectors for term_id in term_ids}
    check(
        training.train_em_restart,
        TERM_COUNTS_SCHEMA,
        [cell for cell in cells(model.counts) if cell[0] in corpus_term_ids],
    )


def test_train_warm_start(check, folder):
    base_model = folder.model()
    vocabulary = folder.vocabulary(len(base_model.counts))
    counts_by_term = {
        term: base_model.counts[index] for term, index in base_model.vocabulary.items()
    }
    initial_counts = np.array(
        [counts_by_term.get(term, np.ones(base_model.k)) for term in vocabulary]
    )
    model = replace(
        base_model,
        counts=initial_counts,
        vocabulary={term: term_id for term_id, term in enumerate(vocabulary)},
    )
    vectors = [
        model.vector(document.elements()) for document in folder.documents().values()
    ]
    doc_counts = np.zeros((len(vectors), model.k))
    for _ in range(10):
        model, doc_counts = model.em_pass(vectors, doc_counts)
    term_freqs = list(vocabulary.items())
    expected = [
        (term_id, topic, *term_freqs[term_id], count)
        for term_id, topic, count in cells(model.counts)
    ]
    schema = (
        "term_id bigint, topic int, term string, freq bigint, expected_count double"
    )
    check(training.train_warm_start, schema, expected)


def test_online_model_update(check, folder):
    model = folder.model("online_current")
    updated_model = model.online_update(
        build_training_vectors(model, folder.new_lines())
    )
    check(training.online_model_update, TERM_COUNTS_SCHEMA, cells(updated_model.counts))


def test_stream_online_training(check, folder):
    model = folder.model("online_current")
    lines_by_day = group_lines(folder.new_lines(), arrival_day)
    for day in sorted(lines_by_day):
        model = model.online_update(build_training_vectors(model, lines_by_day[day]))
    check(arrivals.stream_online_training, TERM_COUNTS_SCHEMA, cells(model.counts))


def test_approx_distinct_terms(spark, data_dir, folder):
    term_counts = defaultdict(Counter)
    for line in folder.valid_lines("corpus_lines"):
        for name in (line["corpus_dir"], "(all)"):
            term_counts[name].update(folder.terms(line))
    result_df = corpus.approx_distinct_terms(spark, data_dir)
    assert_columns(result_df, "corpus_dir string, n_tokens bigint, est_terms bigint")
    rows = collect_rows(result_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (name, counts.total()) for name, counts in term_counts.items() if counts
    )
    assert all(
        abs(estimate - len(term_counts[name])) <= max(2, 0.05 * len(term_counts[name]))
        for name, _, estimate in rows
    )


def test_approx_frequent_terms(spark, data_dir, folder):
    term_freqs = folder.vocabulary(size=None)
    total_tokens = sum(term_freqs.values())
    result_df = corpus.approx_frequent_terms(spark, data_dir)
    assert_columns(result_df, "term string, est_freq bigint, n_tokens bigint")
    rows = collect_rows(result_df)
    assert {
        term for term in term_freqs if term_freqs[term] >= 0.001 * total_tokens
    } <= {term for term, _, _ in rows}
    for term, estimate, n_tokens in rows:
        assert n_tokens == total_tokens
        assert (
            abs(estimate - term_freqs[term])
            <= 0.0005 * total_tokens
            <= term_freqs[term]
        )


def test_approx_doc_lengths(spark, data_dir, folder):
    lines_by_dir = group_lines(
        folder.valid_lines("corpus_lines"), lambda line: line["corpus_dir"]
    )
    lengths = {
        name: np.array([len(folder.terms(line)) for line in lines])
        for name, lines in lines_by_dir.items()
    }
    result_df = corpus.approx_doc_lengths(spark, data_dir)
    assert_columns(
        result_df, "corpus_dir string, pct int, n_lines bigint, est_length bigint"
    )
    rows = sorted(collect_rows(result_df))
    expected_counts = [
        (name, pct, len(lengths[name]))
        for name in sorted(lengths)
        for pct in (50, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected_counts
    for name, pct, n_lines, estimate in rows:
        assert estimate in lengths[name]
        assert (lengths[name] <= estimate).sum() >= (pct / 100 - 0.005) * n_lines - 1
        assert (lengths[name] < estimate).sum() <= (pct / 100 + 0.005) * n_lines + 1


def test_approx_topic_shares(spark, data_dir, folder):
    [mixtures] = compute_group_mixtures(
        folder, folder.valid_lines("corpus_lines"), lambda line: None
    ).values()
    result_df = scoring.approx_topic_shares(spark, data_dir)
    assert_columns(result_df, "topic int, est_weight double, n_scored bigint")
    _, estimates, n_scored = zip(*sorted(collect_rows(result_df)))
    assert estimates == pytest.approx(mixtures.mean(axis=0), rel=0.05)
    assert sum(estimates) == pytest.approx(1)
    assert len(set(n_scored)) == 1 and n_scored[0] <= len(mixtures)
