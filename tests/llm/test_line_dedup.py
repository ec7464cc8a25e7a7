"""Tests for exact and fuzzy line deduplication."""

import math
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    sort_rows,
)
from topicloom.llm import queries
from topicloom.llm.edit_distance import within_edits
from topicloom.llm.line_dedup import (
    compute_line_fingerprints,
    normalise,
    remove_repeated_lines,
)


def add_typos(line, n_typos, rng):
    for _ in range(n_typos):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice(["", "x", "xy"]) + line[pos + 1 :]
    return line


@cache
def trigrams(line):
    return {line[i : i + 3] for i in range(len(line) - 2)}


def similar(a, b):
    """Check for edit similarity >= 0.9. An edit removes at most three trigrams, which prunes most pairs quickly."""
    max_edits = max(len(a), len(b)) // 10
    return (
        abs(len(a) - len(b)) <= max_edits
        and len(trigrams(a) - trigrams(b)) <= 3 * max_edits
        and within_edits(a, b, max_edits)
    )


def remove_lines(rows, duplicates):
    """Yield each row's ID, remaining text and removed line numbers."""
    for doc_id, text in rows:
        lines = dict(enumerate((text or "").split("\n")))
        removed = [
            line_no
            for line_no in lines
            if (math.inf if doc_id is None else doc_id, line_no) in duplicates
        ]
        yield doc_id, (
            "\n".join(line for line_no, line in lines.items() if line_no not in removed)
            if removed
            else text
        ), removed


@settings(deadline=None)
@given(
    st.text("abé", max_size=40),
    st.text("abé", max_size=40),
    st.text("abc", max_size=30),
)
def test_edit_distance_threshold_is_exact(left, right, shared):
    left = shared + left + shared + right[:3]
    right = shared + right + shared
    distance = brute_force.edit_distance(left, right)
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


@settings(deadline=None)
@given(st.lists(st.text("aBcÉ語7 \t\r\n.-\0", max_size=30), min_size=1, max_size=5))
def test_normalisation_and_fingerprints_match_brute_force(texts):
    expected = [
        brute_force.normal_line(line) for text in texts for line in text.split("\n")
    ]
    normalised = normalise(pa.array(texts))
    assert normalised.tobytes().decode().split("\n")[:-1] == expected
    assert compute_line_fingerprints(normalised).view("uint64").tolist() == list(
        map(brute_force.line_simhash, expected)
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(5, 4096), (5, 3), (10, 4096)]
)
def test_keeps_one_line_per_connected_component(spark, max_distance, bucket_rows):
    rng = random.Random(1)
    originals = [generate_text(seed, 25) for seed in range(4)]
    lines = [add_typos(rng.choice(originals), rng.randrange(3), rng) for _ in range(90)]
    lines += [
        "Page 1 of 20.",
        "page 7 of 31",
        "",
        "",
        "---",
        "---",
        "ha " * 10,
        "ha " * 11,
        "ha " * 40,
    ]
    rng.shuffle(lines)
    rows = [
        *((i, "\n".join(lines[i::25])) for i in range(25)),
        *EDGE_CASE_ROWS,
        (None, "\n\n" + originals[0]),
    ]
    duplicates = brute_force.find_duplicate_lines(rows, max_distance)
    assert len(duplicates) > len(brute_force.find_duplicate_lines(rows, -1))
    result_df = remove_repeated_lines(
        documents(spark, rows), max_distance, bucket_rows=bucket_rows
    )
    assert sort_rows(
        result_df.select("doc_id", "text", "removed_lines").collect()
    ) == sort_rows(remove_lines(rows, duplicates))


@pytest.mark.parametrize("bucket_rows", [4096, 1])
def test_default_matching_depends_only_on_edit_similarity(spark, bucket_rows):
    # The lines and their typos are synthetic.
    rng = random.Random(2)
    originals = [generate_text(i, 2 + i % 12) for i in range(500)]
    rows = list(
        enumerate(
            [
                *originals,
                *(add_typos(line, len(line) // 12 + 1, rng) for line in originals),
            ]
        )
    )
    duplicates = brute_force.find_duplicate_lines(rows, 64, similar)
    assert len(duplicates) > 2 * len(brute_force.find_duplicate_lines(rows, 5, similar))
    result_df = remove_repeated_lines(documents(spark, rows), bucket_rows=bucket_rows)
    assert sort_rows(
        result_df.select("doc_id", "text", "removed_lines").collect()
    ) == sort_rows(remove_lines(rows, duplicates))


def test_long_lines_and_documents_are_not_truncated(spark):
    head = generate_text(1, 20_000)
    tail = generate_text(2, 300)
    rows = [
        (1, f"{head} {tail}"),
        (2, f"{head} typo {tail}\nits own"),
        (3, "again\n" * 50_000 + "the end"),
    ]
    actual = (
        remove_repeated_lines(documents(spark, rows))
        .select("doc_id", "text", "n_lines")
        .collect()
    )
    assert sort_rows(actual) == [
        (*rows[0], 1),
        (2, "its own", 2),
        (3, "again\nthe end", 50_001),
    ]


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    rows = [
        (1, f"link {first} link {second} link"),
        (2, f"link {second} link {first} link"),
    ]
    assert len({brute_force.line_simhash(text) for _, text in rows}) == 1
    assert (
        sort_rows(
            remove_repeated_lines(documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == rows
    )


def test_line_dedup_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    duplicates = brute_force.find_duplicate_lines(rows, 64, similar)
    result_df = queries.fuzzy_line_dedup(spark, sample_dir).select(
        "doc_id", "text", "removed_lines"
    )
    assert sort_rows(result_df.collect()) == sort_rows(remove_lines(rows, duplicates))
