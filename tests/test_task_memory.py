"""Python workers hold only a few megabytes of rows in memory at a time. All test data is synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicloom import runtime
from topicloom.operators import em
from topicloom.operators.scoring import Scorer
from topicloom.queries import scoring, training
from topicloom.settings import TrainingSettings
from topicloom.streaming.drift import DriftStream

MEGABYTE = 2**20
N_ROWS = 200


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail any task that receives an Arrow batch larger than 6 MB."""
    dataframe_cls = type(spark.range(0))
    max_bytes = 6 * MEGABYTE
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)


@pytest.fixture
def wide_vectors(spark, small_batches_only):
    """Return a single 20 MB partition of document vectors with two tokens each."""
    columns = (
        "id AS did",
        "array(0L, 1L) AS term_ids",
        "array(1L, 1L) AS term_counts",
        "repeat('x', 100000) AS title",
    )
    return spark.range(N_ROWS, numPartitions=1).selectExpr(*columns)


@pytest.fixture
def long_texts(spark, small_batches_only):
    """Return a single 20 MB partition of texts with 1,000 tokens each."""
    return spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id AS did", "repeat(lpad(' ', 100, 'x'), 1000) AS content"
    )


def train_em_models(vectors, tokenizer, topic_counts):
    model_settings = [
        TrainingSettings(k=k).for_corpus(2, N_ROWS, tokenizer) for k in topic_counts
    ]
    return em.run_em(
        vectors,
        em.random_start(vectors.sparkSession, [2], [(k, 0) for k in topic_counts]),
        model_settings,
        2,
    )


def test_output_buffering_uses_bounded_memory():
    batches = (
        pa.record_batch({"n": pa.repeat(batch_id, MEGABYTE // 8)})
        for batch_id in range(40)
    )
    baseline_bytes = pa.total_allocated_bytes()
    batch_ids = []
    for batch in runtime._buffer_batches(batches, runtime.MAX_HELD_BYTES):
        assert pa.total_allocated_bytes() - baseline_bytes < 6 * MEGABYTE
        batch_ids.append(batch["n"][-1].as_py())
    assert batch_ids == list(range(40))


def test_user_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(runtime.ARROW_BATCH_BYTES_KEY, "32m")
    configured_size = session.conf.get(runtime.ARROW_BATCH_BYTES_KEY)
    runtime.map_batches(session.range(1), iter, "id bigint")
    assert session.conf.get(runtime.ARROW_BATCH_BYTES_KEY) == configured_size


def test_em_training_uses_bounded_batches(wide_vectors, small_corpus):
    result = train_em_models(wide_vectors, small_corpus.tokenizer, [2])
    assert result.topics.counts.sum() == pytest.approx(2 * N_ROWS)
    assert result.documents.agg(F.count_distinct("did")).first()[0] == N_ROWS


def test_multi_model_training_uses_bounded_batches(wide_vectors, small_corpus):
    result = train_em_models(wide_vectors, small_corpus.tokenizer, [5, 10, 20])
    assert result.topics.counts.sum() == pytest.approx(3 * 2 * N_ROWS)


def test_streaming_session_uses_bounded_batches(spark, wide_vectors, tmp_path):
    wide_vectors.write.parquet(str(tmp_path / "in"))
    stream_df = (
        spark.newSession()
        .readStream.schema(wide_vectors.schema)
        .parquet(str(tmp_path / "in"))
    )
    counts = []

    def count_rows(batch_df, batch_id):
        counts.append(runtime.map_batches(batch_df, iter, batch_df.schema).count())

    writer = stream_df.writeStream.foreachBatch(count_rows).trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert sum(counts) == N_ROWS


def test_mixture_inference_uses_bounded_batches(wide_vectors, small):
    assert (
        Scorer(small.model())
        .mixtures(wide_vectors)
        .agg(F.sum("known_tokens"))
        .first()[0]
        == 2 * N_ROWS
    )


def test_vectorization_uses_bounded_batches(long_texts, small_corpus):
    vectors = small_corpus.vectorizer.transform(long_texts, small_corpus.tokenizer)
    assert vectors.agg(F.sum("unknown_tokens")).first()[0] == 1000 * N_ROWS


def test_text_scoring_uses_bounded_batches(long_texts, small):
    assert (
        Scorer(small.model()).score(long_texts).agg(F.sum("unknown_tokens")).first()[0]
        == 1000 * N_ROWS
    )


def test_log_likelihood_evaluation_uses_bounded_batches(wide_vectors, small):
    assert (
        Scorer(small.model())
        .mixtures_with_fit(wide_vectors)
        .filter("log_likelihood < 0")
        .count()
        == N_ROWS
    )


def python_steps(frame):
    """Count the MapInArrow nodes in the optimized plan. Each needs its own Python worker per running task."""
    return frame._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")


def test_drift_stream_vectorizes_and_scores_in_one_python_worker(
    small, tmp_path, monkeypatch
):
    model, appended = small.model(), {}
    settings = TrainingSettings.like(model.settings)
    job = DriftStream(
        model, small.corpus_lines(), small.stop_words(), settings, str(tmp_path)
    )
    original_append = job.append
    monkeypatch.setattr(
        job,
        "append",
        lambda table, df, batch_id: original_append(
            table, appended.setdefault(table, df), batch_id
        ),
    )
    job.process(small.first_deliveries(), 0)
    assert job.mixtures().filter("log_likelihood < 0").count() > 0
    assert python_steps(appended["mixtures"]) == 1


def test_per_language_training_vectorizes_and_packs_in_one_python_worker(
    spark, small_dir, monkeypatch
):
    packed_dfs, original_pack = [], em.pack_documents
    monkeypatch.setattr(
        em,
        "pack_documents",
        lambda *args: packed_dfs.append(original_pack(*args)) or packed_dfs[-1],
    )
    terms = (
        training.train_per_language(spark, small_dir)
        .groupBy("lang", "term", "freq")
        .sum("expected_count")
    )
    _, _, freqs, totals = zip(*terms.collect())
    assert totals == pytest.approx(freqs)
    assert list(map(python_steps, packed_dfs)) == [1]


def test_daily_perplexity_vectorizes_and_evaluates_in_one_python_worker(
    spark, small_dir
):
    assert python_steps(scoring.perplexity_by_day(spark, small_dir)) == 1
