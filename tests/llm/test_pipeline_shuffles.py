"""Tests for the data shuffled by pipeline stages. All texts and typos are synthetic."""

import random

import corpus_pipeline
from tests.llm.samples import documents
from topicloom.llm import hamming, line_dedup, screening


def test_line_stage_replicates_only_matching_lines_into_bands(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    banded_lines = set()
    join_buckets = hamming.join_buckets
    lines = ["".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(300)]
    near_duplicate = "xyz" + lines[0][3:]

    def spy_join_buckets(df, *args, **kwargs):
        banded_lines.update(row.line for row in df.select("line").collect())
        return join_buckets(df, *args, **kwargs)

    monkeypatch.setattr(hamming, "join_buckets", spy_join_buckets)
    docs = documents(spark, list(enumerate([*lines, near_duplicate])))
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(row.text for row in deduped_df.collect()) == sorted(lines)
    assert banded_lines == {lines[0], near_duplicate}


def test_line_stage_shuffles_no_extra_text_when_every_line_has_a_match(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    output_cols = set()
    map_batches = screening.map_batches
    lines = ["".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(50)]

    def spy_map_batches(*args):
        result_df = map_batches(*args)
        output_cols.update(result_df.columns)
        return result_df

    monkeypatch.setattr(screening, "map_batches", spy_map_batches)
    docs = documents(
        spark, list(enumerate([*lines, *("xyz" + line for line in lines)]))
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(row.text for row in deduped_df.collect()) == sorted(lines)
    assert output_cols == {"node"}


def test_frequent_line_is_emitted_once_per_task_and_keeps_first_occurrence(spark):
    # Each document appears in two rows in different partitions, and the lowest doc_no comes last.
    columns = (
        "99 - id % 100 AS doc_no",
        "0L AS doc_tag",
        r"'Same line\nsame line!' AS text",
    )
    texts_df = spark.range(200, numPartitions=4).selectExpr(*columns)
    assert (
        texts_df.mapInArrow(
            line_dedup._normalise_batches, line_dedup.NORMALISED_LINE_SCHEMA
        )
        .filter("line IS NOT NULL")
        .count()
        == 4
    )
    deduped_rows = line_dedup._deduplicate_normalised_lines(texts_df).collect()
    assert [row for row in deduped_rows if row.line] == [((0, 0, 0), "same line", 9)]
    occurrences = {
        (doc_no, 0, line_no) for doc_no in range(100) for line_no in range(2)
    }
    assert {row.node for row in deduped_rows if not row.line} == occurrences - {
        (0, 0, 0)
    }
