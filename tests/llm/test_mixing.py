"""Tests for mixing sources according to target weights."""

import math
from collections import Counter
from itertools import cycle

import pytest

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, generate_text, load_sample_rows, sort_rows
from topicloom.llm import queries
from topicloom.llm.mixing import (
    mix_sources,
    weight_by_name,
    plan_mix,
    weight_round_robin,
)
from topicloom.runtime import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = (
    ["web"] * 30
    + ["Z"] * 10
    + ["😀"] * 6
    + ["￮"] * 4
    + [None] * 3
    + ["", "books", "books"]
)
ROWS = [
    (i, generate_text(i, 5 + i % 7), SOURCES[i % len(SOURCES)]) for i in range(12_000)
]
ROWS += [
    *((*row, "odd") for row in EDGE_CASE_ROWS),
    (-9, " ", "wordless"),
    (-10, "word " * 200_000, "long"),
]


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    return sizes, brute_force.compute_mix_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), sizes.total()
    )


def assert_plan_matches_targets(plan, rows):
    sizes, targets = compute_expected_targets(rows)
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (doc_id, len(brute_force.split_on_whitespace(text))) for doc_id, text, _ in rows
    )
    for source, size in sizes.items():
        source_rows, rate = [row for row in plan if row.source == source], targets[
            source
        ] / (size or 1)
        assert [*{(row.source_size, row.target) for row in source_rows}] == [
            (size, pytest.approx(targets[source]))
        ]
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(row.size**2 for row in source_rows)
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 4 * stddev + 1e-6
        )


def test_targets_are_capped_redistributed_and_met(spark):
    plan = plan_mix(
        create_small_dataframe(spark, ROWS, SCHEMA), weight_round_robin((5, 2, 1))
    ).collect()
    assert {row.copies for row in plan} == {0, 1, 2, 3}
    assert_plan_matches_targets(plan, ROWS)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = create_small_dataframe(spark, ROWS[:2000], SCHEMA)
    weights = weight_by_name({"web": 1, "Z": 1, None: 2})
    plan = plan_mix(docs, weights).collect()
    mix = (
        mix_sources(docs.repartition(7), weights).select("doc_id", "copy_no").collect()
    )
    assert sort_rows(mix) == sort_rows(
        (row.doc_id, copy_no) for row in plan for copy_no in range(row.copies)
    )
    assert {row.source for row in plan if row.copies} == {"web", "Z", None}
    assert sort_rows(plan_mix(docs, weights, seed=1).collect()) != sort_rows(plan)


def test_source_mix_query_meets_targets_on_sample(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_plan_matches_targets(
        plan, load_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
