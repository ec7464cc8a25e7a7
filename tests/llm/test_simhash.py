"""Tests for near-duplicate document detection with SimHash."""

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
from topicloom.llm.simhash import drop_near_duplicates, near_duplicate_groups


def make_near_duplicate_chain():
    """Return texts that each differ from the previous by one word, so the first and last match only transitively."""
    words = generate_text(1, 400).split()
    replacements = generate_text(2, 400).split()
    return [" ".join(replacements[:n] + words[n:]) for n in range(120)]


@pytest.mark.parametrize("bucket_rows", [4, 4096])
def test_groups_match_brute_force_regardless_of_bucket_size(spark, bucket_rows):
    texts = [
        *make_near_duplicate_chain(),
        *(generate_text(i, i) for i in range(40)),
        generate_text(5, 5).upper(),
        generate_text(3, 30_000),
    ]
    rows = [
        *enumerate(reversed(texts)),
        *((doc_id, texts[130]) for doc_id in range(200, 280)),
        *EDGE_CASE_ROWS,
    ]
    actual = near_duplicate_groups(
        documents(spark, rows), bucket_rows=bucket_rows
    ).collect()
    expected = brute_force.simhash_groups(rows)
    assert (
        brute_force.find_simhash_groups(texts[0])
        ^ brute_force.find_simhash_groups(texts[119])
    ).bit_count() > 4
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == sort_rows(expected)


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    rows = [
        (9, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, None),
        (6, ""),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert sort_rows(deduped_df.collect()) == sort_rows(
        [(3, f"{text} more"), (5, None), (None, "alone")]
    )


def test_simhash_query_matches_brute_force_on_sample(spark, sample_dir):
    groups = brute_force.simhash_groups(
        load_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert sort_rows(queries.simhash_groups(spark, sample_dir).collect()) == sort_rows(
        expected
    )
