"""Tests for the corpus pipeline stages. The low-quality and contaminated documents are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sort_rows,
)
from topicloom.llm.storage import stored
from topicloom.runtime import create_small_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "All rights reserved by nobody."
ITEM = generate_text(-1000, 14)
CLEAN_DOCS = {
    doc_id: f"{generate_text(doc_id, 60 + doc_id)}.\n{generate_text(500 + doc_id, 40)}."
    for doc_id in range(200)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 90).upper().replace(" ", "!! ")
    for doc_id in range(200, 250)
}
INJECTED_DOCS = {
    300: f"{generate_text(300, 90)}.\n{FOOTER}",
    301: f"{generate_text(301, 90)}.\n{FOOTER.lower()}",
    302: CLEAN_DOCS[5],
    303: CLEAN_DOCS[150].replace("\n", " "),
    304: f"{generate_text(304, 50)} {ITEM} {generate_text(305, 50)}.",
}


@pytest.fixture(scope="module")
def data_folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": (
            [
                (doc_id, text, "en", "abc"[doc_id % 3], len(text))
                for doc_id, text in texts.items()
            ],
            SCHEMA,
        ),
        "labels": (
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
            ],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_small_dataframe(spark, rows, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, data_folder):
    docs = spark.read.parquet(f"{data_folder}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_folder))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    expected = CLEAN_DOCS | INJECTED_DOCS
    assert stage_outputs[0] == expected
    expected[301] = f"{generate_text(301, 90)}."
    for texts, dropped_id in zip(stage_outputs[1:], (302, 303, 304), strict=True):
        del expected[dropped_id]
        assert texts == expected

    mix_df = corpus_pipeline.run(spark, data_folder)
    assert sort_rows(mix_df.collect()) == sort_rows(
        corpus_pipeline.mix_to_weights(spark, docs, data_folder).collect()
    )
    word_counts = dict(mix_df.groupBy("source").sum("size").collect())
    assert [
        8 * word_counts[source] / sum(word_counts.values()) for source in "abc"
    ] == pytest.approx([5, 2, 1], abs=0.4)


def test_line_dedup_drops_copies_with_edits_in_every_line(spark):
    lines = [
        f"{generate_text(i, 4 + i)} red {generate_text(900 + i, 6)}" for i in range(30)
    ]
    # Inject synthetic typos and word substitutions.
    mistyped = [f"{line[:7]}x{line[8:]}" for line in lines]
    reworded = [line.replace(" red ", " big ") for line in lines]
    rows = [
        *enumerate(map("\n".join, (lines, mistyped, reworded))),
        (3, CLEAN_DOCS[199]),
    ]
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, documents(spark, rows), "")
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == [
        rows[0],
        rows[3],
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_cases_column_conflicts_and_empty_input(
    spark, data_folder, stage
):
    rows = [*EDGE_CASE_ROWS, (1, CLEAN_DOCS[1]), (2, generate_text(2, 60_000))]
    extra_columns = [
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "removed_lines",
        "n_hit",
        "copies",
        "size",
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in extra_columns}
    )
    result_df = stage(spark, docs, data_folder)
    assert result_df.dtypes[:5] == list(corpus_pipeline.COLUMNS.items())
    assert (1, CLEAN_DOCS[1]) in (
        output_rows := {row[:2] for row in result_df.collect()}
    ) and output_rows <= set(rows)
    assert stage(spark, docs.limit(0), data_folder).collect() == []
