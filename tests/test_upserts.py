"""Upserts produce the same table regardless of how batches are split, ordered, replayed or interrupted."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from topicloom.errors import DocumentTooLargeError, SettingsError
from topicloom.operators.corpus import (
    LINE_ID_BUCKET_SIZE,
    document_pieces,
    valid_lines,
    whole_texts,
)
from topicloom.operators.scoring import Scorer
from topicloom.plans.upserts import (
    DocumentTable,
    ScoreTable,
    TermCountTable,
    build_revised_corpus,
)
from topicloom.sources import files
from topicloom.sources.delivery_table import IncrementalTable


def documents(small, path):
    table = DocumentTable(small.spark, path)
    table.start(small.corpus_lines())
    return table


def term_counts(small, path):
    table = TermCountTable(small.stop_words(), path)
    table.start(small.corpus_lines())
    return table


def scores(small, path):
    return ScoreTable(Scorer(small.model()), path)


def read_sorted_rows(table):
    df = table.read()
    if "weights" in df.columns:
        df = df.withColumn(
            "weights", F.transform("weights", lambda weight: F.round(weight, 7))
        )
    return sorted(collect_rows(df))


@pytest.mark.parametrize("open_table", [documents, term_counts, scores])
def test_upserts_are_order_independent_idempotent_and_atomic(
    small, tmp_path, monkeypatch, open_table
):
    lines = small.read("incoming_lines")
    single_batch_table, incremental_table = (
        open_table(small, str(tmp_path / name)) for name in ("at-once", "in-parts")
    )
    single_batch_table.apply("all", lines)
    assert incremental_table.apply("newer", lines.filter("line_id >= 35"))
    assert not incremental_table.apply("newer", lines)
    rows_before = read_sorted_rows(incremental_table)

    original_publish = files.publish_json

    def fail_before_commit(spark, path, value):
        if "/ledger/" not in path:
            raise InterruptedError
        original_publish(spark, path, value)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", fail_before_commit)
        incremental_table.apply("stopped", lines.filter("line_id < 45"))
    assert read_sorted_rows(incremental_table) == rows_before

    for name in ("older", "older-again"):
        incremental_table.apply(name, lines.filter("line_id < 45"))
    assert (
        read_sorted_rows(incremental_table)
        == read_sorted_rows(single_batch_table)
        != rows_before
    )
    incremental_table.apply("stopped", lines.filter("line_id < 45"))
    assert read_sorted_rows(incremental_table) == read_sorted_rows(single_batch_table)


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = IncrementalTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, max_parts=3
    )
    assert table.read().isEmpty()
    table.apply(
        "large", spark.range(50_000, numPartitions=1).selectExpr("id", "1L AS n")
    )
    [large_batch_dir], snapshot = table.folders_in_use(), table.read()
    for batch_id in range(5):
        table.apply(
            f"small-{batch_id}",
            spark.range(1, numPartitions=1).selectExpr("id", "1L AS n"),
        )
        assert (
            len(table.folders_in_use()) <= 3
            and large_batch_dir in table.folders_in_use()
        )
    assert collect_rows(table.read().filter("n > 1")) == [(0, 6)]
    assert snapshot.filter("n = 1").count() == 50_000
    with pytest.raises(SettingsError):
        table.apply("../elsewhere", snapshot)


def test_skewed_document_is_split_into_bounded_chunks_and_reassembled_in_order(spark):
    line_ids = range(-LINE_ID_BUCKET_SIZE, 3 * LINE_ID_BUCKET_SIZE)
    lines = spark.range(line_ids.start, line_ids.stop).selectExpr(
        "id AS line_id", "0L AS did", "string(id) AS content"
    )
    chunks = document_pieces(lines.repartition(5))
    assert [content.count(" ") + 1 for _, _, content in collect_rows(chunks)] == [
        LINE_ID_BUCKET_SIZE
    ] * 4
    assert collect_rows(whole_texts(chunks)) == [(0, " ".join(map(str, line_ids)))]


def test_oversized_document_raises_but_is_readable_in_chunks(
    spark, small, tmp_path, monkeypatch
):
    table = DocumentTable(spark, str(tmp_path))
    table.start(small.read("corpus_lines"))
    table.apply("first", small.read("incoming_lines"))
    expected = dict(collect_rows(table.read().select("did", "content")))
    monkeypatch.setattr("topicloom.operators.corpus.MAX_TEXT_BYTES", 50)
    with pytest.raises(DocumentTooLargeError, match="in pieces"):
        table.read()
    revised_lines = valid_lines(
        build_revised_corpus(small.read("corpus_lines"), small.read("incoming_lines"))
    )
    for chunks in (table.pieces(), revised_lines):
        by_document = groupby(
            sorted(collect_rows(chunks.select("did", "line_id", "content"))),
            lambda chunk: chunk[0],
        )
        assert {
            did: " ".join(chunk[2] for chunk in doc_chunks)
            for did, doc_chunks in by_document
        } == expected
