"""Score documents with saved models, and report on the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import Tokenizer
from topicloom.functions.times import to_utc_date, version_timestamp
from topicloom.operators import estimates, evaluation
from topicloom.operators.corpus import MISSING_NAME
from topicloom.operators.mixtures import (
    explode_topic_weights,
    daily_trends,
    shares_by_group,
)
from topicloom.operators.scoring import Scorer
from topicloom.operators.vectorize import Vectorizer
from topicloom.plans.predict import predict
from topicloom.runtime import new_run_dir
from topicloom.sources.files import PARQUET
from topicloom.sources.tables import (
    CURRENT_MODEL,
    ONLINE_MODEL,
    PREVIOUS_MODEL,
    TableReader,
)

# Pilot sample size for estimating topic shares.
PILOT_LINES = 20_000


def scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert new lines to sparse count vectors using the current model's vocabulary."""
    tables = TableReader(spark, data_dir)
    vectorizer = Vectorizer(tables.catalog().vocabulary(CURRENT_MODEL))
    return vectorizer.transform(tables.new_lines("did"), Tokenizer.SPACES).selectExpr(
        "line_id",
        "did",
        "cast(term_ids AS array<int>) AS term_indices",
        "term_counts",
        "unknown_tokens",
    )


def predict_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid incoming line with the current model, write the topic mixtures as text and return them.

    ``topicloom predict`` runs the same job on directories of text files.
    """
    tables = TableReader(spark, data_dir)
    run_dir = new_run_dir(spark, "predict")
    return explode_topic_weights(
        predict(
            tables.incoming_lines(),
            tables.model(),
            f"{run_dir}/mixtures",
            f"{run_dir}/rejects",
        )
    )


def predict_online_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new lines with the online model and the training tokenizer, and write the topic mixtures as Parquet."""
    tables = TableReader(spark, data_dir)
    path = new_run_dir(spark, "predict-online")
    lines = tables.first_deliveries()
    model = tables.model(ONLINE_MODEL)
    predictions = predict(
        lines, model, path, output_format=PARQUET, tokenizer=Tokenizer.WHITESPACE
    )
    return explode_topic_weights(predictions).select(
        "line_id", "topic", "did", "weight"
    )


def em_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topic mixtures for new lines by EM fold-in.

    The results are directly comparable to the mixtures of the current model's training documents.
    """
    tables = TableReader(spark, data_dir)
    scorer = Scorer(tables.model())
    predictions = scorer.fold_in(
        scorer.vectorize(tables.new_lines("did"), Tokenizer.WHITESPACE), passes=10
    )
    return explode_topic_weights(predictions).select(
        "line_id", "topic", "did", "weight"
    )


def perplexity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's perplexity on new lines by UTC arrival date."""
    tables = TableReader(spark, data_dir)
    scorer = Scorer(tables.model())
    lines = tables.new_lines("arrived_at").select(
        to_utc_date("arrived_at").alias("utc_day"), "content"
    )
    return evaluation.perplexity(scorer, scorer.vectorize_pending(lines), "utc_day")


def completion_perplexity_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's document completion perplexity per feed.

    Half of each new line is held out and predicted from the other half.
    """
    tables = TableReader(spark, data_dir)
    lines = tables.new_lines("feed").fillna(MISSING_NAME, ["feed"])
    return evaluation.completion_perplexity(Scorer(tables.model()), lines, "feed")


def topic_share_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each corpus directory's topic shares with the corpus-wide shares, using the current model."""
    tables = TableReader(spark, data_dir)
    predictions = Scorer(tables.model()).score(
        tables.valid_corpus_lines().select("corpus_dir", "content")
    )
    return shares_by_group(predictions, "corpus_dir")


def topic_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share of new lines by UTC date written, compared with the preceding seven days."""
    tables = TableReader(spark, data_dir)
    lines = tables.new_lines("written_at", "arrived_at").select(
        to_utc_date(version_timestamp()).alias("utc_day"), "content"
    )
    return daily_trends(Scorer(tables.model()).score(lines), "utc_day", days_before=7)


def rescore_topic_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the topic weights of new lines are redistributed from the previous model to the current model."""
    tables = TableReader(spark, data_dir)
    return evaluation.topic_flow(
        tables.new_lines(), tables.model(PREVIOUS_MODEL), tables.model(CURRENT_MODEL)
    )


def approx_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corpus-wide topic shares to within 5% from a random sample of lines."""
    tables = TableReader(spark, data_dir)
    fraction = PILOT_LINES / max(tables.read("corpus_lines").count(), 1)
    return estimates.sampled_topic_shares(
        tables.valid_corpus_lines(), Scorer(tables.model()), fraction, 0.05
    )
