"""Tests shared by the document operators: empty input, column name conflicts and plans without Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sort_rows,
)
from topicloom.llm import queries
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.line_dedup import remove_repeated_lines
from topicloom.llm.mixing import mix_sources, weight_round_robin
from topicloom.llm.pii import find_personal_data
from topicloom.llm.quality import score_quality, train_quality_model
from topicloom.llm.secret_scan import find_secrets
from topicloom.llm.simhash import drop_near_duplicates
from topicloom.llm.substring_dedup import remove_repeated_passages
from topicloom.llm.token_counts import count_tokens, tokenizer_path

NATIVE_OPERATORS = {
    "secrets": find_secrets,
    "mixing": lambda docs: mix_sources(docs, weight_round_robin([1])),
    "contamination": lambda docs: find_contamination(
        docs, docs.where("doc_id = 1").withColumn("item_id", F.lit(1))
    ),
}
OPERATORS = NATIVE_OPERATORS | {
    "near_duplicates": drop_near_duplicates,
    "lines": remove_repeated_lines,
    "personal_data": find_personal_data,
    "passages": remove_repeated_passages,
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs.withColumn("quality", F.lit(1)))
    ),
    "tokens": lambda docs: count_tokens(docs, tokenizer_path(queries.TOKENIZER)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, generate_text(1, 80)), (2, generate_text(1, 80)), *EDGE_CASE_ROWS]
    return documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") > 1, "web")
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_output_columns(docs, name):
    baseline_df = OPERATORS[name](docs)
    output_cols = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    extra_cols = [*CONFLICTING_COLUMN_NAMES, "a.b c"]
    result_df = OPERATORS[name](
        docs.withColumns(
            {column: F.lit("mine") for column in [*output_cols, *extra_cols]}
        )
    )
    assert sorted(result_df.columns) == sorted([*baseline_df.columns, *extra_cols])
    rows = [
        [row[column] for column in [*baseline_df.columns, *extra_cols]]
        for row in result_df.collect()
    ]
    assert sort_rows(rows) == sort_rows(
        [*row, *["mine"] * len(extra_cols)] for row in baseline_df.collect()
    )


@pytest.mark.parametrize("name", NATIVE_OPERATORS)
def test_plans_contain_no_python_udfs_or_cross_joins(spark, docs, name, monkeypatch):
    plans, df_class = [], type(docs)

    def capture_plan(method):
        return lambda self: plans.append(
            self._jdf.queryExecution().executedPlan().toString()
        ) or method(self)

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    NATIVE_OPERATORS[name](docs).write.format("noop").mode("overwrite").save()
    assert len(plans) > 1 and not re.findall(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
