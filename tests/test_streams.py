"""Streaming jobs produce exactly-once results despite duplicate input and mid-batch failures."""

import random
import threading
import time
from datetime import timedelta
from itertools import accumulate, count

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import ReferenceDataset
from tests.compare import assert_same_rows, collect_rows
from tests.small_tables import FIRST_ARRIVAL, generate_topic_text
from topicloom.errors import SettingsError
from topicloom.functions.text import Tokenizer
from topicloom.operators.mixtures import explode_topic_weights
from topicloom.operators.topics import expected_counts
from topicloom.runtime import create_small_dataframe
from topicloom.settings import TrainingSettings
from topicloom.sources.tables import ONLINE_MODEL
from topicloom.streaming import drift
from topicloom.streaming.drift import DriftPolicy, DriftStream, FitMetrics, DriftState
from topicloom.streaming.ingest import IngestStream, ScoringStream
from topicloom.streaming.line_stream import LINE_SCHEMA
from topicloom.streaming.monitors import (
    HourlyTopicStream,
    TermCountStream,
    UnknownRateStream,
)
from topicloom.streaming.online_training import OnlineTrainingStream
from topicloom.streaming.replay import replay

# Job name -> (factory taking the tables and a folder, function that reads the job's result).
JOBS = {
    "ingest": (
        lambda tables, folder: IngestStream(tables.spark, folder),
        lambda job: job.documents().unionByName(
            job.quarantine(), allowMissingColumns=True
        ),
    ),
    "scoring": (
        lambda tables, folder: ScoringStream(tables.model(), folder),
        lambda job: explode_topic_weights(job.mixtures()),
    ),
    "terms": (
        lambda tables, folder: TermCountStream(tables.stop_words(), folder),
        TermCountStream.term_counts,
    ),
    "hours": (
        lambda tables, folder: HourlyTopicStream(tables.model(), folder),
        HourlyTopicStream.hourly_shares,
    ),
    "unknown": (
        lambda tables, folder: UnknownRateStream(
            tables.model().vocabulary, Tokenizer.SPACES, folder
        ),
        UnknownRateStream.daily_rates,
    ),
    "training": (
        lambda tables, folder: OnlineTrainingStream(tables.model(ONLINE_MODEL), folder),
        lambda job: expected_counts(job.close_last_day().topics.frame()),
    ),
}


def append_to_inbox(job, lines):
    lines.coalesce(1).write.mode("append").parquet(f"{job.folder}/inbox")


def run(job, **options):
    job.start(f"{job.folder}/inbox", **options).awaitTermination()


def crash_before_next_commit(job):
    """Fail the next batch after its output is written but before it commits, so Spark replays it on restart."""
    original_process = job.process

    def process_then_fail(*args):
        original_process(*args)
        raise InterruptedError

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run(job)


def make_lines_df(spark, first_id, texts, arrived_at=FIRST_ARRIVAL):
    rows = [
        (n, "north", arrived_at, arrived_at, f"{n} {text}")
        for n, text in enumerate(texts, first_id)
    ]
    return create_small_dataframe(spark, rows, LINE_SCHEMA)


@pytest.mark.parametrize("name", JOBS)
def test_restart_with_duplicate_input_matches_single_batch(small, tmp_path, name):
    make_job, read_result = JOBS[name]
    lines = small.read("incoming_lines")
    single_batch_job, interrupted_job = (
        make_job(small, str(tmp_path / folder)) for folder in ("at-once", "broken")
    )
    replay(lines, single_batch_job, deliveries=1)
    append_to_inbox(interrupted_job, lines.filter("line_id < 30"))
    run(interrupted_job)
    append_to_inbox(interrupted_job, lines.filter("line_id BETWEEN 20 AND 90"))
    crash_before_next_commit(interrupted_job)
    restarted_job = make_job(small, interrupted_job.folder)
    append_to_inbox(restarted_job, lines)
    run(restarted_job)
    assert_same_rows(
        read_result(restarted_job).drop("batch"),
        collect_rows(read_result(single_batch_job).drop("batch")),
    )


def test_late_and_undated_lines_go_to_separate_table(small, small_dir, tmp_path):
    job = HourlyTopicStream(small.model(), str(tmp_path))
    replay(small.read("incoming_lines"), job, deliveries=1)
    expected_ids = [
        (line["line_id"],)
        for line in ReferenceDataset(small_dir).new_lines()
        if line["written_at"] is None
        or line["arrived_at"] - line["written_at"] > timedelta(hours=24)
    ]
    assert_same_rows(job.set_aside().select("line_id"), expected_ids)


def test_stream_with_bounded_state_keeps_old_lines_and_drops_duplicates(
    spark, tmp_path
):
    job = IngestStream(spark, str(tmp_path))
    append_to_inbox(job, make_lines_df(spark, 0, ["boat", "sail"]))
    query = job.start(
        f"{job.folder}/inbox",
        every="1 second",
        max_files_per_batch=1,
        redelivery_horizon="1 hour",
    )
    try:
        append_to_inbox(
            job,
            make_lines_df(spark, 1, ["sail"]).union(
                make_lines_df(spark, 2, ["oven"], FIRST_ARRIVAL - timedelta(days=99))
            ),
        )
        deadline = time.monotonic() + 120
        while (
            sum(progress.numInputRows for progress in query.recentProgress) < 4
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_same_rows(
        job.documents().select("content"), [("boat",), ("sail",), ("oven",)]
    )


def test_line_for_closed_day_rolls_over_to_next_day(spark, small, tmp_path):
    model = small.model(ONLINE_MODEL)
    job = OnlineTrainingStream(model, str(tmp_path))
    for line_id in (1, 2):
        append_to_inbox(job, make_lines_df(spark, line_id, ["oven flour"]))
        run(job)
        assert (
            job.close_last_day().settings.iterations
            == model.settings.iterations + line_id
        )
    assert job.last_closed_day() == FIRST_ARRIVAL.date() + timedelta(days=1)
    with pytest.raises(SettingsError):
        OnlineTrainingStream(small.model(), str(tmp_path))


@pytest.fixture
def drifting(spark, small, tmp_path):
    """Return a job factory and a function that appends a batch of ``usual``, ``few`` or ``changed`` lines."""
    rng = random.Random(3)
    first_ids = count(1000, 1000)
    baseline_texts = [generate_topic_text(rng, n % 3, noise=0) for n in range(30)]
    drifted_texts = [f"{text} violin cello bow violin" for text in baseline_texts]
    texts = {
        "usual": baseline_texts,
        "few": ["The Boat, the boat"],
        "changed": drifted_texts,
    }
    folder = f"{tmp_path}/drift"

    def make_job():
        settings = TrainingSettings(k=3, max_iterations=2)
        policy = DriftPolicy(min_terms=100)
        return DriftStream(
            small.model(),
            small.corpus_lines(),
            small.stop_words(),
            settings,
            folder,
            policy,
        )

    return make_job, lambda job, kind: append_to_inbox(
        job, make_lines_df(spark, next(first_ids), texts[kind])
    )


def get_retraining_decisions(job):
    return [
        (entry.model_version, entry.retrained)
        for entry in job.history().orderBy("batch").collect()
    ]


def test_scoring_uses_old_model_until_drift_retraining_completes(
    small, drifting, tmp_path, monkeypatch
):
    (make_job, append_batch), fit_allowed, original_fit = (
        drifting,
        threading.Event(),
        drift.fit,
    )
    monkeypatch.setattr(
        drift,
        "fit",
        lambda *args, **kwargs: fit_allowed.wait(300) and original_fit(*args, **kwargs),
    )
    job = make_job()
    try:
        for kind in ("usual", "few", "changed", "changed"):
            append_batch(job, kind)
            run(job)
    finally:
        fit_allowed.set()
    baseline_job = ScoringStream(small.model(), f"{tmp_path}/plain")
    baseline_job.start(f"{job.folder}/inbox").awaitTermination()
    actual, expected = (
        explode_topic_weights(stream.mixtures()).select("line_id", "topic", "weight")
        for stream in (job, baseline_job)
    )
    assert_same_rows(actual, collect_rows(expected))
    job.await_retraining()
    append_batch(job, "changed")
    run(job)
    assert get_retraining_decisions(job) == [(0, 0), (0, 0), (0, 1), (0, 0), (1, 0)]
    *_, before, after = job.history().orderBy("batch").collect()
    assert before.unknown_rate > 0.2 and after.unknown_rate == 0


def test_restart_during_retraining_produces_one_new_model(
    drifting, tmp_path, monkeypatch
):
    make_job, append_batch = drifting
    job = make_job()
    append_batch(job, "usual")
    run(job)
    append_batch(job, "changed")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(drift, "save_model", lambda *_: 1 / 0)
        crash_before_next_commit(job)
        job.await_retraining()
    restarted_job = make_job()
    run(restarted_job)
    restarted_job.await_retraining()
    append_batch(restarted_job, "changed")
    run(restarted_job)
    assert get_retraining_decisions(restarted_job) == [(0, 0), (0, 1), (1, 0)]
    assert restarted_job.mixtures().count() == 90 and [
        path.name for path in tmp_path.glob("drift/models/*")
    ] == ["1"]


@pytest.mark.parametrize(
    ("later", "version"),
    [
        (FitMetrics(1, 9, 1, -9.4), 0),
        (FitMetrics(1, 9, 1, -9.5), 1),
        (FitMetrics(1, 8, 2, -8.0), 1),
        (FitMetrics(1, 0, 10, 0.0), 1),
    ],
)
def test_drift_detection_accumulates_small_batches_until_min_terms(later, version):
    batches = [FitMetrics(1, 9, 1, -9.0)] * 3 + [FitMetrics(), later, later, later]
    states = accumulate(batches, DriftPolicy(min_terms=30).after, initial=DriftState())
    assert [state.version for state in states] == [0] * 7 + [version]
