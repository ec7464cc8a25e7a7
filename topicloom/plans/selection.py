"""Model selection by held-out perplexity, and topic stability analysis."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.errors import require
from topicloom.model import TopicModel
from topicloom.operators.evaluation import perplexity, unigram_perplexity
from topicloom.operators.scoring import Scorer
from topicloom.operators.topics import rank_terms, recurring_topics
from topicloom.plans.fit import can_share_passes, fit, fit_together
from topicloom.plans.prepare import Corpus
from topicloom.runtime import checkpoint, run_concurrently, create_small_dataframe
from topicloom.settings import TrainingSettings
from topicloom.sources.files import store_table
from topicloom.sources.model_store import save_model

log = logging.getLogger(__name__)

COMPARISON_SCHEMA = (
    "candidate string, algorithm string, k int, doc_concentration double, topic_concentration double, "
    "training_seconds double, heldout_tokens bigint, baseline double, perplexity double, chosen boolean"
)


def _fit_all(
    corpus: Corpus, candidates: Sequence[TrainingSettings]
) -> list[tuple[TopicModel, float]]:
    """Return each candidate's model and training time, sharing passes if possible. Nothing else runs concurrently."""

    def run_timed(train_fn):
        start_time = time.perf_counter()
        return train_fn(), time.perf_counter() - start_time

    if can_share_passes(candidates):
        models, seconds = run_timed(partial(fit_together, corpus, candidates))
        return [(model, seconds) for model in models]
    return [run_timed(partial(fit, corpus, settings)) for settings in candidates]


def compare_candidates(
    corpus: Corpus,
    candidates: Mapping[str, TrainingSettings],
    heldout: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Train named candidates on a corpus and evaluate each on the ``content`` of ``heldout``.

    ``baseline`` is the unigram perplexity. The candidate with the lowest ``perplexity`` is marked ``chosen``,
    with ties broken by input order. Models are saved to ``output_dir/models/<name>`` and the returned table
    to ``output_dir/comparison``.
    """
    spark = corpus.vectors.sparkSession
    require(len(candidates) > 0, "name at least one candidate")
    vectors = checkpoint(
        corpus.vectorizer.transform(heldout.select("content"), corpus.tokenizer)
    )
    heldout_tokens, baseline = unigram_perplexity(
        corpus.vocabulary, corpus.totals.known_tokens, vectors
    )
    fit_results = _fit_all(corpus, list(candidates.values()))

    def save_and_evaluate(name: str, model: TopicModel) -> float | None:
        save_model(model.for_scoring(), f"{output_dir}/models/{name}")
        return perplexity(Scorer(model), vectors).first()["perplexity"]

    tasks = (
        partial(save_and_evaluate, name, model)
        for name, (model, _) in zip(candidates, fit_results)
    )
    perplexities = dict(zip(candidates, run_concurrently(spark, *tasks)))
    best_name = min(candidates, key=lambda name: perplexities[name] or 0.0)
    rows = []
    for name, (model, seconds) in zip(candidates, fit_results):
        log.info(
            "%s trained in %.1f s, perplexity %s", name, seconds, perplexities[name]
        )
        settings = model.settings
        metadata = (
            name,
            settings.algorithm,
            settings.k,
            settings.doc_concentration,
            settings.topic_concentration,
        )
        rows.append(
            (
                *metadata,
                seconds,
                heldout_tokens,
                baseline,
                perplexities[name],
                name == best_name,
            )
        )
    return store_table(
        create_small_dataframe(spark, rows, COMPARISON_SCHEMA),
        f"{output_dir}/comparison",
    )


def topic_stability(
    corpus: Corpus,
    settings: TrainingSettings,
    runs: int,
    min_similarity: float = 0.8,
    words: int = 10,
) -> DataFrame:
    """Train with several random seeds and report how often each topic recurs, along with its ``top_terms``."""
    run_settings = [replace(settings, seed=settings.seed + run) for run in range(runs)]
    models = [model for model, _ in _fit_all(corpus, run_settings)]
    terms = (
        model.topics.frame().withColumn("run", F.lit(run))
        for run, model in enumerate(models)
    )
    top_terms = (
        rank_terms(reduce(DataFrame.unionByName, terms), words, by=["run"])
        .join(corpus.vocabulary, "term_id")
        .groupBy("run", "topic")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("rank", "term")))["term"], " "
            ).alias("top_terms")
        )
    )
    return recurring_topics(models, min_similarity).join(top_terms, ["run", "topic"])
