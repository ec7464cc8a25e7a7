"""Train new models, continue training saved models, and tune hyperparameters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from topicloom.model import TopicModel
from topicloom.operators.mixtures import explode_topic_weights, training_mixtures
from topicloom.operators.stop_words import stop_word_rows
from topicloom.operators.topics import expected_counts
from topicloom.plans import retrain, selection
from topicloom.plans.per_group import train_per_group
from topicloom.plans.predict import load_for_scoring, predict
from topicloom.plans.prepare import Corpus, corpus_from_lines
from topicloom.plans.train import TrainingJob, TrainingOutputs, TrainingResults
from topicloom.plans.whole_files import find_file_topics
from topicloom.runtime import new_run_dir
from topicloom.settings import AUTO, ONLINE, PRODUCTION_SETTINGS, TrainingSettings
from topicloom.sources.files import PARQUET
from topicloom.sources.tables import ONLINE_MODEL, TableReader

# Weak priors allow the topics to separate within 20 iterations.
LOW_CONCENTRATION_EM_SETTINGS = TrainingSettings(
    k=10, max_iterations=20, doc_concentration=1.1, topic_concentration=1.1
)
AUTO_ONLINE_SETTINGS = TrainingSettings(
    ONLINE, k=10, max_iterations=50, doc_concentration=AUTO, topic_concentration=AUTO
)
# Stops when the relative change in log-likelihood between iterations falls below 1e-3.
CONVERGED_EM_SETTINGS = replace(
    LOW_CONCENTRATION_EM_SETTINGS,
    max_iterations=100,
    doc_concentration=AUTO,
    topic_concentration=AUTO,
    tolerance=1e-3,
)
# Candidate (doc_concentration, topic_concentration) pairs.
CONCENTRATIONS = {
    "auto": (AUTO, AUTO),
    "default": (5, 5),
    "light": (1.1, 1.1),
    "production": (5, 1.1),
}


def _train(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings,
    outputs: TrainingOutputs,
) -> TrainingResults:
    tables = TableReader(spark, data_dir)
    results, _ = TrainingJob(settings, outputs).on_lines(
        tables.corpus_lines(), tables.stop_words()
    )
    return results


def _corpus(tables: TableReader) -> Corpus:
    return corpus_from_lines(tables.corpus_lines(), tables.stop_words())


def _compare_candidates(
    spark: SparkSession,
    data_dir: str,
    candidates: dict[str, TrainingSettings],
    *columns: str,
) -> DataFrame:
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "candidates")
    comparison = selection.compare_candidates(
        _corpus(tables), candidates, tables.new_lines(), run_dir
    )
    return comparison.selectExpr(
        *columns, "heldout_tokens", "baseline", "perplexity", "chosen"
    )


def _get_term_topic_counts(model: TopicModel) -> DataFrame:
    term_topic_counts = expected_counts(
        model.topics.frame().join(model.vocabulary, "term_id")
    )
    return term_topic_counts.select(
        "term_id", "topic", "term", "freq", "expected_count"
    )


def counts_by_index(model: TopicModel) -> DataFrame:
    """Return term-topic counts using model catalog naming: ``term_index``, ``topic`` and ``expected_count``."""
    return expected_counts(
        model.topics.frame().selectExpr("int(term_id) AS term_index", "topic_counts")
    )


def train_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an EM model with the production settings, write all outputs, and return the top 200 words per topic.

    ``topicloom train`` runs the same job on directories of text files.
    """
    outputs = TrainingOutputs.under(new_run_dir(spark, "train-em"), words_per_topic=200)
    top_words = _train(spark, data_dir, PRODUCTION_SETTINGS, outputs).topic_words
    return top_words.select("topic", "rank", "term", "weight", "topic_tokens")


def train_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an online model with the default settings, and return the top words per topic.

    ``topicloom train --algorithm online`` runs the same job on directories of text files.
    """
    outputs = TrainingOutputs.under(
        new_run_dir(spark, "train-online"), mixtures_dir=None, top_topics_dir=None
    )
    top_words = _train(spark, data_dir, TrainingSettings(ONLINE), outputs).topic_words
    return top_words.select("topic", "rank", "term_id", "term", "freq", "weight")


def train_em_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with automatic concentrations until the log-likelihood converges, and return the term-topic matrix."""
    run_dir = new_run_dir(spark, "train-converged")
    outputs = TrainingOutputs(
        model_dir=f"{run_dir}/model", report_dir=f"{run_dir}/report"
    )
    return _get_term_topic_counts(
        _train(spark, data_dir, CONVERGED_EM_SETTINGS, outputs).model
    )


def train_online_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an online model with automatic concentrations, and return each training document's topic mixture."""
    results = _train(
        spark,
        data_dir,
        AUTO_ONLINE_SETTINGS,
        TrainingOutputs.under(new_run_dir(spark, "train-online-mixtures")),
    )
    return explode_topic_weights(results.mixtures).select(
        "did", "topic", "known_tokens", "weight"
    )


def train_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the default settings on the table of multi-line documents, and return their topic mixtures."""
    outputs = TrainingOutputs.under(
        new_run_dir(spark, "train-table"), output_format=PARQUET
    )
    results, _ = TrainingJob(outputs=outputs).on_documents(
        TableReader(spark, data_dir).documents(), stop_word_rows(spark)
    )
    return explode_topic_weights(results.mixtures).select(
        "did", "topic", "known_tokens", "weight"
    )


def train_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 20-topic model with one document per text file, and return the top 20 words per topic.

    ``topicloom-files`` runs the same job on a directory tree.
    """
    top_words = find_file_topics(
        TableReader(spark, data_dir).text_files(), new_run_dir(spark, "file-topics")
    )
    return top_words.select("topic", "rank", "term", "freq", "weight")


def train_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a separate model and vocabulary per language, and return their term-topic counts."""
    documents = TableReader(spark, data_dir).documents()
    run_dir = new_run_dir(spark, "languages")
    settings = TrainingSettings(k=10, topic_concentration=1.1)
    terms = train_per_group(documents, "lang", stop_word_rows(spark), settings, run_dir)
    return expected_counts(terms).select(
        "lang", "term", "topic", "freq", "expected_count"
    )


def train_then_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then reload it from the model directory and score the new lines."""
    run_dir = new_run_dir(spark, "train-predict")
    _train(
        spark,
        data_dir,
        LOW_CONCENTRATION_EM_SETTINGS,
        TrainingOutputs(model_dir=f"{run_dir}/model"),
    )
    lines = TableReader(spark, data_dir).first_deliveries()
    predictions = predict(
        lines,
        load_for_scoring(spark, f"{run_dir}/model"),
        f"{run_dir}/mixtures",
        output_format=PARQUET,
    )
    return explode_topic_weights(predictions).select(
        "line_id", "topic", "did", "known_tokens", "weight"
    )


def train_em_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the current model on the corpus, stopping after iteration 7 and then resuming from a checkpoint."""
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "retrain")
    retrain_args = (
        tables.model(),
        tables.corpus_lines(),
        10,
        f"{run_dir}/model",
        f"{run_dir}/checkpoints",
    )
    retrain.retrain_on_corpus(*retrain_args, checkpoint_interval=5, stop_after=7)
    terms = retrain.retrain_on_corpus(
        *retrain_args, checkpoint_interval=5
    ).topics.frame()
    observed_terms = terms.filter("array_max(topic_counts) > 0")
    return expected_counts(
        observed_terms.selectExpr("int(term_id) AS term_index", "topic_counts")
    )


def train_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with a rebuilt vocabulary, warm-starting from the current model to keep topic IDs stable."""
    tables = TableReader(spark, data_dir)
    outputs = TrainingOutputs(model_dir=new_run_dir(spark, "warm-started-model"))
    current_model = tables.model()
    job = TrainingJob(
        TrainingSettings.like(current_model.settings), outputs, start_from=current_model
    )
    results, _ = job.on_lines(tables.corpus_lines(), tables.stop_words())
    return _get_term_topic_counts(results.model)


def em_continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the current model for 10 more iterations, save it as a new model, and return its document mixtures."""
    model = TableReader(spark, data_dir).current_model_with_documents()
    updated_model = retrain.continue_training(
        model, 10, new_run_dir(spark, "continued-model")
    )
    return explode_topic_weights(training_mixtures(updated_model.documents)).select(
        "did", "topic", "weight"
    )


def em_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the current model's log-likelihood per iteration until convergence, to help tune the iteration count."""
    model = TableReader(spark, data_dir).current_model_with_documents()
    return retrain.convergence_trace(model, tolerance=1e-4, max_passes=20)


def online_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the online model with the new lines, save it as a new model, and return its term-topic counts."""
    tables = TableReader(spark, data_dir)
    path = new_run_dir(spark, "updated-model")
    return counts_by_index(
        retrain.update_online_model(
            tables.model(ONLINE_MODEL), tables.new_lines(), path
        )
    )


def select_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among 5, 10 and 20 topics by perplexity on the new lines."""
    return _compare_candidates(
        spark,
        data_dir,
        {f"k{k}": replace(LOW_CONCENTRATION_EM_SETTINGS, k=k) for k in (5, 10, 20)},
        "k",
    )


def tune_concentrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose among four pairs of concentration parameters by perplexity on the new lines."""
    candidates = {
        name: replace(
            LOW_CONCENTRATION_EM_SETTINGS,
            doc_concentration=alpha,
            topic_concentration=eta,
        )
        for name, (alpha, eta) in CONCENTRATIONS.items()
    }
    return _compare_candidates(
        spark,
        data_dir,
        candidates,
        "candidate AS setting",
        "doc_concentration",
        "topic_concentration",
    )


def compare_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between EM and online training by perplexity on the new lines."""
    return _compare_candidates(
        spark,
        data_dir,
        {"em": LOW_CONCENTRATION_EM_SETTINGS, "online": AUTO_ONLINE_SETTINGS},
        "algorithm",
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with four random initializations, and report which topics are stable across all runs."""
    return selection.topic_stability(
        _corpus(TableReader(spark, data_dir)), LOW_CONCENTRATION_EM_SETTINGS, runs=4
    )
