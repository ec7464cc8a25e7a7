"""Test queries without a SQL equivalent on a dataset that has saved models but no text or documents."""

import numpy as np
import pytest

from tests.brute_force import ReferenceDataset
from tests.compare import assert_same_rows, collect_rows
from topicloom.errors import EmptyCorpusError
from topicloom.queries import arrivals, corpus, scoring, training

EXPECTED_ROWS = {
    corpus.approx_distinct_terms: [("(all)", 0, 0)],
    corpus.approx_frequent_terms: [],
    corpus.approx_doc_lengths: [],
    scoring.predict_topics: [],
    scoring.predict_online_model: [],
    scoring.em_fold_in: [],
    scoring.perplexity_by_day: [],
    scoring.completion_perplexity_by_feed: [],
    scoring.topic_share_by_folder: [],
    scoring.topic_trends_daily: [],
    scoring.rescore_topic_flow: [],
    scoring.approx_topic_shares: [],
    training.em_continue_training: [],
    training.train_per_language: [],
    arrivals.scores_upsert: [],
    arrivals.stream_predict: [],
    arrivals.stream_topic_windows: [],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_reports_are_empty(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == EXPECTED_ROWS[query]


@pytest.mark.parametrize(
    "query", [training.online_model_update, arrivals.stream_online_training]
)
def test_online_model_is_unchanged(spark, empty_dir, query):
    counts = ReferenceDataset(empty_dir).model("online_current").counts
    assert_same_rows(
        query(spark, empty_dir),
        [(*index, count) for index, count in np.ndenumerate(counts)],
    )


def test_retraining_is_not_triggered(spark, empty_dir):
    assert (
        arrivals.retrain_on_drift(spark, empty_dir)
        .filter("retrained OR n_lines > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "query",
    [training.train_em, training.train_whole_files, training.select_topic_count],
)
def test_training_new_model_raises_empty_corpus_error(spark, empty_dir, query):
    with pytest.raises(EmptyCorpusError):
        query(spark, empty_dir)
