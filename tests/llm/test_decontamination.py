"""Tests for the positional index and benchmark contamination detection."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    sort_rows,
)
from topicloom.llm import queries
from topicloom.llm.decontamination import find_contamination
from topicloom.llm.postings import build_postings, find_phrases
from topicloom.runtime import create_small_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(spark, rows, items, window):
    actual_df = find_contamination(
        documents(spark, rows),
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
        window,
    )
    results = brute_force.compute_contamination(
        [text for _, text in rows], items, window
    )
    expected = [
        (doc_id, *result) for (doc_id, _), result in zip(rows, results, strict=True)
    ]
    assert sort_rows(
        actual_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast", [True, False])
def test_detects_random_overlaps_with_small_vocabulary(
    spark, forbid_broadcast, broadcast
):
    rng = random.Random(1)

    def generate_random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é", "7😀"]) + rng.choice(" _,\n")
            for _ in range(n_words)
        )

    if not broadcast:
        forbid_broadcast()
    rows = [*((i, generate_random_text(i)) for i in range(80)), *EDGE_CASE_ROWS]
    items = [
        *((i, generate_random_text(3 + i % 5)) for i in range(12)),
        (20, None),
        (21, "?!"),
        (22, "Twice"),
        (None, "an id"),
    ]
    assert_matches_brute_force(spark, rows, [*items, items[3], (30, items[4][1])], 4)


def test_match_requires_full_ngram_in_one_document(spark):
    item_words = generate_text(1, 30).split()
    rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (3, f"{generate_text(2, 100_000)} {'; '.join(item_words[5:17])}"),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (4, "the " * 5000)],
        [(1, " ".join(item_words)), (2, "the " * 12)],
        10,
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, [], 10)


@pytest.mark.parametrize(("slop", "n_found"), [(0, 1), (1, 2), (2, 4)])
def test_phrase_search_respects_slop(spark, slop, n_found):
    texts = [
        "a red a fox",
        "so a red x a fox",
        "a x red a x fox",
        "a red a x x fox",
        "a x red x a x fox",
    ]
    postings = build_postings(
        documents(spark, enumerate([*texts, "fox a red a", "red a fox"]))
    )
    phrase_rows = [(1, ["a", "red", "a", "fox"]), (2, ["a", "wolf"])]
    phrases = create_small_dataframe(
        spark, phrase_rows, "phrase_id int, terms array<string>"
    )
    matches = (
        find_phrases(postings, phrases, slop).select("doc_no", "start", "end").collect()
    )
    assert sort_rows(matches) == [(0, 0, 4), (1, 1, 6), (2, 0, 6), (3, 0, 6)][:n_found]


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = load_sample_rows(sample_dir, "benchmark", "item_id", "text")
    results = brute_force.compute_contamination([text for _, text in rows], items)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for (doc_id, _), (n_words, n_hit, item_ids) in zip(rows, results, strict=True)
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_overlap(spark, sample_dir).collect()
    ) == sort_rows(expected)
