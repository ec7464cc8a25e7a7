"""Tests for running and resuming multi-stage pipelines."""

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows
from topicloom.errors import SettingsError
from topicloom.llm.stages import run_stages

ROWS = [(1, "né"), (2, "two"), (3, None)]


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing_midway(spark, docs, data_dir):
    return docs.selectExpr(
        "doc_id", "if(doc_id = 2, raise_error('stopped'), text) AS text"
    )


def never_called(spark, docs, data_dir):
    pytest.fail("a finished stage ran again")


@pytest.fixture
def folders(spark, tmp_path):
    documents(spark, ROWS + EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data", f"{tmp_path}/run"


def test_failed_run_resumes_after_last_completed_stage(spark, folders):
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            [
                ("small", make_filter_stage("doc_id BETWEEN 1 AND 3")),
                ("odd", failing_midway),
            ],
            *folders,
        )
    reports = run_stages(
        spark,
        [("small", never_called), ("odd", make_filter_stage("doc_id % 2 = 1"))],
        *folders,
    )
    assert [(report.stage, report.n_rows, report.n_bytes) for report in reports] == [
        ("small", 3, 6),
        ("odd", 2, 3),
    ]
    assert sort_rows(spark.read.parquet(reports[-1].table).collect()) == [
        ROWS[0],
        ROWS[2],
    ]
    assert (
        run_stages(spark, [("small", never_called), ("odd", never_called)], *folders)
        == reports
    )


def test_stage_output_can_be_empty(spark, folders):
    reports = run_stages(
        spark,
        [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))],
        *folders,
    )
    assert [(report.n_rows, report.n_bytes) for report in reports] == [(0, 0), (0, 0)]
    assert spark.read.parquet(reports[-1].table).columns == ["doc_id", "text"]


def test_rejects_changed_stages_changed_inputs_and_invalid_paths(spark, folders):
    (data_dir, run_dir), stages = folders, [("all", make_filter_stage("true"))]
    run_stages(spark, stages, data_dir, run_dir)
    with pytest.raises(SettingsError, match="other stages or inputs"):
        run_stages(spark, [("renamed", never_called)], data_dir, run_dir)
    with pytest.raises(SettingsError, match="overlaps"):
        run_stages(spark, stages, data_dir, f"{data_dir}/documents.parquet/run")
    with pytest.raises(SettingsError, match="labels.parquet does not exist"):
        run_stages(spark, stages, data_dir, run_dir, ["labels"])
    documents(spark, ROWS).write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(SettingsError, match="other stages or inputs"):
        run_stages(spark, stages, data_dir, run_dir)


def test_cli_prints_summary_for_each_stage(spark, folders, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", make_filter_stage("doc_id = 1"))]
    )
    monkeypatch.setattr(corpus_pipeline, "TABLES", ())
    corpus_pipeline.main(["--data-dir", folders[0], "--run-dir", folders[1]])
    summary, table_path = capsys.readouterr().out.strip().split(" in ")
    assert summary == "first: 1 rows with 3 bytes of text"
    assert sort_rows(spark.read.parquet(table_path).collect()) == ROWS[:1]
