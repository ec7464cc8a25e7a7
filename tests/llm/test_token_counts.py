"""Tests for prefix token counts, using SentencePiece encoding as the reference."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    sort_rows,
)
from topicloom.llm import prefix_counts, queries
from topicloom.llm.token_counts import count_tokens, tokenizer_path, truncate_to_budget

FRAGMENTS = [
    " ",
    "  ",
    " " * 9,
    "▁",
    "\n",
    "\r",
    "\t",
    "\0",
    "<s>",
    "</s>",
    "<0x0A>",
    "<unk>",
    "�",
    "😀",
    "🧿",
]
FRAGMENTS += [
    "a",
    "aa",
    "the",
    "ing",
    "un",
    "believ",
    "T",
    "=",
    "====",
    "-",
    ".",
    ");",
    "7",
    "é",
    "語",
    "ﬁ",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def n_tokens(model):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model))
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(model):
    return prefix_counts.PrefixCounter(model.read_bytes())


@settings(deadline=None, max_examples=500)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=30)
)
def test_prefix_counts_match_tokenizer(counter, n_tokens, text):
    assert counter.table(text).tolist() == [
        n_tokens(text[:length]) for length in range(len(text) + 1)
    ]


def test_cache_eviction_does_not_change_counts(model, counter, monkeypatch):
    text = generate_text(1, 500)
    expected = counter.table(text).tolist()
    monkeypatch.setattr(prefix_counts, "MEMORY_BYTES", 2000)
    assert (
        prefix_counts.PrefixCounter(model.read_bytes()).table(text).tolist() == expected
    )


def test_count_tokens_handles_edge_cases_and_long_texts(spark, model, n_tokens):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 100_000)),
        (2, "a" * 300_001),
        (3, " " * 50_000),
    ]
    counts_df = count_tokens(documents(spark, rows), model).select("doc_id", "n_tokens")
    assert sort_rows(counts_df.collect()) == sort_rows(
        (doc_id, n_tokens(text)) for doc_id, text in rows
    )


def test_truncates_to_longest_prefix_within_budget(spark, model, n_tokens):
    rows = [*EDGE_CASE_ROWS, (1, "unbelievably international " * 3), (2, "🧿🧿")]
    budgets = [0, 1, 5, 1000]
    counts_df = count_tokens(documents(spark, rows), model, budgets, keep_table=True)
    for row in counts_df.withColumn(
        "cut", truncate_to_budget(F.col("text"), F.col("prefix_tokens"), 5)
    ).collect():
        counts = [
            n_tokens((row.text or "")[:length])
            for length in range(len(row.text or "") + 1)
        ]
        assert row.prefix_tokens == counts
        assert row.fitting_chars == [
            max(n for n, count in enumerate(counts) if count <= budget)
            for budget in budgets
        ]
        assert row.cut == (row.text and row.text[: row.fitting_chars[2]])


def test_token_counts_query_matches_tokenizer_on_sample_data(
    spark, sample_dir, n_tokens
):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len((text or "").encode()), count := n_tokens(text), count > 4096)
        for doc_id, text in rows
    ]
    assert sort_rows(
        queries.token_counts(spark, sample_dir).drop("fitting_chars").collect()
    ) == sort_rows(expected)
