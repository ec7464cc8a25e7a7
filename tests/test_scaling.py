"""Test the query plans that jobs rely on to scale, and the code paths that only run on large inputs."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from topicloom import runtime
from topicloom.errors import SettingsError
from topicloom.operators import estimates, profiles, vectorize, vocabulary
from topicloom.operators.corpus import valid_lines
from topicloom.operators.mixtures import explode_topic_weights
from topicloom.operators.ranking import top_per_group
from topicloom.operators.scoring import Scorer
from topicloom.plans.export import export_vocabulary_text
from topicloom.queries import models
from topicloom.runtime import CHECKPOINT_DIR_KEY, get_shared_dir
from topicloom.settings import ALL_TERMS
from topicloom.sources import parallelism
from topicloom.sources.tables import TableReader
from topicloom.sources.text_files import read_vocabulary


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE partition coalescing and auto-broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_scoring_avoids_shuffle_and_prunes_columns(small, plan_of):
    plan = plan_of(
        Scorer(small.model()).score(
            valid_lines(small.read("incoming_lines")).select("did", "content")
        )
    )
    assert (
        "Exchange" not in plan
        and "BatchEvalPython" not in plan
        and plan.count("MapInArrow") == 1
    )
    assert "ReadSchema: struct<raw_line:string>" in plan


def test_model_above_broadcast_limit_uses_sort_merge_join(
    small, plan_of, forbid_broadcast
):
    forbid_broadcast()
    plan = plan_of(Scorer(small.model()).score(small.valid_corpus_lines()))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("which", ["true", "content = 'unheard-of'", "false"])
def test_join_scoring_matches_broadcast_scoring_and_preserves_columns(
    small, forbid_broadcast, which
):
    lines_df = small.new_lines("feed", "written_at").filter(which)
    expected = collect_rows(
        explode_topic_weights(Scorer(small.model()).score(lines_df))
    )
    forbid_broadcast()
    assert_same_rows(
        explode_topic_weights(Scorer(small.model()).score(lines_df)), expected
    )


def test_count_terms_uses_partial_aggregation(small, plan_of):
    plan = plan_of(
        vocabulary.count_terms(small.valid_corpus_lines(), small.stop_words())
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "MapInArrow" not in plan


@pytest.mark.parametrize(
    "report",
    [profiles.term_frequencies, profiles.stop_word_impact, estimates.distinct_terms],
)
def test_stop_word_filter_uses_broadcast_join(uncoalesced, small_dir, plan_of, report):
    reader = TableReader(uncoalesced, small_dir)
    plan = plan_of(report(reader.valid_corpus_lines(), reader.stop_words()))
    assert set(re.findall(r"(\w+Join) .*Left(?:Anti|Semi)", plan)) == {
        "BroadcastHashJoin"
    }


def test_top_documents_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(models.top_docs_per_topic(spark, small_dir))
    assert "row_number(), 10, Partial" in plan and "term_indices" not in plan


def test_model_name_filter_is_pushed_down(small, plan_of):
    assert "EqualTo(model_name,em_current)" in plan_of(
        small.catalog().term_counts("em_current")
    )


@pytest.mark.parametrize("size", [ALL_TERMS, 1, 700, 5000])
def test_vocabulary_limit_and_indexing_avoid_single_partition(
    uncoalesced, plan_of, size
):
    counts_df = uncoalesced.range(2000).selectExpr(
        "hex(hash(id)) AS term", "if(id < 1500, 1, id % 7 + 1) AS freq"
    )
    terms, freqs = zip(
        *sorted(collect_rows(counts_df), key=lambda row: (-row[1], row[0]))
    )
    expected = list(
        zip(
            range(len(terms) if size == ALL_TERMS else size),
            terms,
            freqs,
            accumulate(freqs),
        )
    )
    for cumulative in (False, True):
        vocab_df = vocabulary.choose_vocabulary(counts_df, size, cumulative)
        assert "SinglePartition" not in plan_of(
            vocab_df
        ) and "TakeOrdered" not in plan_of(vocab_df)
        assert_same_rows(vocab_df, [row[: 3 + cumulative] for row in expected])


@pytest.mark.parametrize("size", [100_000, 100_001, ALL_TERMS])
def test_exported_term_collisions_resolve_consistently_across_sizes(
    uncoalesced, tmp_path, size
):
    term_expr = "format_string(if(id < 500, 'w%d', '(w%d)'), id % 500) AS term"
    vocab_df = vocabulary.choose_vocabulary(
        uncoalesced.range(1000).selectExpr(term_expr, "1000 - id AS freq"), size
    )
    export_vocabulary_text(vocab_df.repartition(5), str(tmp_path))
    loaded_df = read_vocabulary(uncoalesced, str(tmp_path), 1000).select(
        "term", "term_id"
    )
    assert_same_rows(loaded_df, [(f"w{n}", 500 + n) for n in range(500)])


@pytest.mark.parametrize(("max_merged_lines", "salted_steps"), [(4096, 0), (20, 2)])
def test_vectorizer_shuffles_once_and_tree_aggregates_skewed_keys(
    uncoalesced, plan_of, monkeypatch, max_merged_lines, salted_steps
):
    monkeypatch.setattr(vectorize, "MAX_MERGED_LINES", max_merged_lines)
    monkeypatch.setattr(vectorize, "MERGE_FAN_IN", 3)
    uncoalesced.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    id_exprs = ["id AS line_id", "if(id < 300, 0, id div 2) AS did"]
    lines_df = uncoalesced.range(900).selectExpr(
        *id_exprs, "concat(id % 2, ' 5 5') AS content"
    )
    vectorizer = vectorize.Vectorizer(
        uncoalesced.range(6).selectExpr("string(id) AS term", "id AS term_id")
    )
    documents_df = vectorizer.documents(lines_df)
    exchanges = re.findall(
        r"Exchange hashpartitioning\(did#\w+, (pmod)?", plan_of(documents_df)
    )
    assert (
        sorted(exchanges) == [""] * (1 + bool(salted_steps)) + ["pmod"] * salted_steps
    )
    expected = [(did, [0, 1, 5], [1, 1, 4]) for did in range(150, 450)]
    assert_same_rows(documents_df, [(0, [0, 1, 5], [150, 150, 600]), *expected])


def test_top_per_group_handles_large_limit_on_skewed_group(spark):
    df = spark.range(9000).selectExpr("id < 10 AS rare", "id")
    expected = [(True, 9 - n, n + 1) for n in range(10)] + [
        (False, 8999 - n, n + 1) for n in range(1500)
    ]
    assert_same_rows(top_per_group(df, ["rare"], [F.desc("id")], 1500), expected)


def test_scan_is_repartitioned_only_with_too_few_splits(
    spark, tmp_path, plan_of, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(parallelism, "MIN_TASK_BYTES", 1)
    monkeypatch.setattr(parallelism, "MIN_SPLIT_BYTES", 1)
    for n_files in {1, n_cores}:
        spark.range(1000, numPartitions=n_files).write.parquet(f"{tmp_path}/{n_files}")
        result_df = parallelism.spread(spark.read.parquet(f"{tmp_path}/{n_files}"))
        assert ("Exchange" in plan_of(result_df)) == (n_files < n_cores)


def test_sample_grows_until_rare_topic_estimate_is_within_tolerance(spark, small):
    content_expr = "repeat(CASE WHEN id < 4000 THEN 'orbit ' WHEN id < 20000 THEN 'oven ' ELSE 'river ' END, 50) AS content"
    lines_df = spark.range(60_000).selectExpr("id AS line_id", content_expr)
    scorer = Scorer(small.model())
    exact, sampled = (
        sorted(
            collect_rows(
                estimates.sampled_topic_shares(lines_df, scorer, fraction, 0.1)
            )
        )
        for fraction in (1, 0.001)
    )
    assert 2500 <= sampled[0][2] < exact[0][2] == 60_000
    assert [row[1] for row in sampled] == pytest.approx(
        [row[1] for row in exact], rel=0.1
    )


def test_batch_buffer_flushes_at_size_limit_and_emits_all_batches_in_order():
    produced = []

    def generate_batches():
        for batch_id in range(7):
            produced.append(batch_id)
            yield pa.record_batch({"n": [batch_id]})

    emitted = [
        (batch["n"][0].as_py(), len(produced))
        for batch in runtime._buffer_batches(generate_batches(), burst_bytes=24)
    ]
    assert emitted == [(0, 3), (1, 3), (2, 3), (3, 6), (4, 6), (5, 6), (6, 7)]


def test_shared_dir_has_no_local_fallback_on_cluster():
    def mock_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            mock_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"}),
            fallback="hdfs:///mine",
        )
        == "hdfs:///shared"
    )
    assert get_shared_dir(mock_session({}), fallback="hdfs:///mine") == "hdfs:///mine"
    with pytest.raises(SettingsError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_session({}))
