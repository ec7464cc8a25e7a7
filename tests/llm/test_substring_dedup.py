"""Tests for column-wise suffix array construction and substring deduplication."""

import os
import random

import numpy as np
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
from topicloom.llm.bwt import to_arrow_uri, sort_suffixes, step_files
from topicloom.llm.substring_dedup import remove_repeated_passages


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("transforms")


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    reference_results = brute_force.find_duplicate_passages(
        [text for _, text in rows], window
    )
    assert any(spans and kept_bytes for spans, kept_bytes in reference_results)
    expected = [
        (doc_id, *result)
        for (doc_id, _), result in zip(rows, reference_results, strict=True)
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)


@settings(deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_array_matches_naive_sort(work_dir, strings):
    strings.sort(key=len, reverse=True)
    offsets = np.cumsum([0, *map(len, strings)])
    with step_files(str(work_dir)) as files:
        suffix_array = sort_suffixes(
            np.frombuffer(b"".join(strings), np.uint8), offsets, 5, files
        )
    suffixes = sorted(
        (text[pos:], string_id, pos)
        for string_id, text in enumerate(strings)
        for pos in range(len(text) + 1)
    )
    texts = [b"", *(suffix for suffix, _, _ in suffixes)]
    assert suffix_array.starts.tolist() == [
        offsets[string_id] + pos for _, string_id, pos in suffixes
    ]
    assert suffix_array.strings.tolist() == [string_id for _, string_id, _ in suffixes]
    assert suffix_array.transform.tolist() == [
        strings[string_id][pos - 1] if pos else 0 for _, string_id, pos in suffixes
    ]
    assert suffix_array.common.tolist() == [
        len(os.path.commonprefix(texts[i : i + 2])[:5]) for i in range(len(suffixes))
    ]
    assert not list(work_dir.iterdir())


@pytest.mark.parametrize(
    ("window", "collection_strings"), [(8, 2048), (16, 2048), (16, 3), (19, 2048)]
)
def test_removes_random_repeats_in_small_alphabet_text(
    spark, window, collection_strings
):
    rng = random.Random(window)
    alphabet = "abcé" if window == 8 else "aé"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(70))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        spark, rows + EDGE_CASE_ROWS, window, collection_strings=collection_strings
    )


@pytest.mark.parametrize("collection_strings", [5, 2048])
def test_deduplicates_injected_passages_exact_copies_and_periodic_text(
    spark, collection_strings
):
    letters = "".join(random.Random(1).choices("abcdefgh ", k=2000))
    passage = letters[:300]
    min_length_passage = letters[300:500]
    short_passage = letters[500:699]
    rows = [
        (i, f"{generate_text(i, i)}{passage}{generate_text(-i - 100, 40)}")
        for i in range(40)
    ]
    rows += [
        (40, f"<{min_length_passage}>"),
        (41, min_length_passage),
        (42, f"<{short_passage}>"),
        (43, f"[{short_passage}]"),
    ]
    rows += [
        (44, "a" * 200),
        (45, "b" * 201),
        (46, "(" + "tick tock " * 300 + ")"),
        (47, f"{letters[700:950]}#" * 2),
    ]
    rows += [
        (48, letters[1000:1150]),
        (49, letters[1150:1300]),
        (50, letters[1000:1300]),
    ]
    rows += [
        (51, letters[1400:]),
        (51, letters[1400:]),
        (None, generate_text(7, 7) + passage),
    ]
    assert_matches_brute_force(
        spark, rows + EDGE_CASE_ROWS, 200, collection_strings=collection_strings
    )


# The bucket and host names are placeholders.
@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("s3a://bucket/a b", "s3://bucket/a%20b"),
        ("hdfs://host:8020/shared", "hdfs://host:8020/shared"),
        ("file:/shared/50%#1", "file:///shared/50%25%231"),
        ("/shared/a:b", "file:///shared/a%3Ab"),
    ],
)
def test_converts_paths_to_pyarrow_uris(path, uri):
    assert to_arrow_uri(path) == uri


def test_temp_files_use_work_dir_and_are_cleaned_up(spark, tmp_path):
    scratch_dir = tmp_path / "50% of #1"
    rows = [(1, f"<{generate_text(1, 60)}>"), (2, f"[{generate_text(1, 60)}]")]
    assert_matches_brute_force(spark, rows, 200, work_dir=f"file:{scratch_dir}")
    assert list(tmp_path.rglob("*")) == [scratch_dir]


def test_long_documents_are_searched_without_truncation(spark):
    text = generate_text(1, 30_000)
    rows = [
        (1, text),
        (2, text[55_000:70_000] + "|" + text[-250:]),
        (3, "<" + "z" * 150_000 + ">"),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_repeated_passages_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    reference_results = brute_force.find_duplicate_passages(
        [text for _, text in rows], 200
    )
    expected = [
        (
            doc_id,
            n_bytes := len((text or "").encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, reference_results, strict=True
        )
    ]
    report_df = queries.repeated_passages(spark, sample_dir).drop("removed_spans")
    assert sort_rows(report_df.collect()) == sort_rows(expected)
