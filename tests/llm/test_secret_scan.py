"""Tests for secret scanning. All keys and passwords in this file are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    load_sample_rows,
    sort_rows,
)
from topicloom.llm import queries
from topicloom.llm.randomness import (
    ALPHABETS,
    GRID_STEPS,
    filter_random_tokens,
    with_randomness_tests,
)
from topicloom.llm.secret_scan import RANDOM, find_secrets
from topicloom.llm.spans import redact_spans
from topicloom.runtime import create_small_dataframe

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
        "AKIA0123ABCD",
        "XYZ12345",
    ),
    *(
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "😀é",
        "abcde",
        "0123456789ab",
        "f" * 11,
        "-./+",
    ),
]
STRUCTURED_NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean2",
    "getHTTPResponseCodeForRequestHandler",
    "usr/local/lib/python3/site-packages/numpy",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "quarterly_report_2024_final_version_2",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "zzzzzzzzzzzzzzzz00000000000000",
]


def generate_random_keys(n, length):
    rng = random.Random(length)
    return [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ALPHABETS.values()
        for _ in range(n)
    ]


def test_pattern_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (400, "token=token = abcdefg"),
        (401, "é token: hunter22 " * 20_000),
    ]
    results = find_secrets(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.secrets if span.kind != RANDOM])
        for row in results
    ]
    expected = [
        (doc_id, brute_force.find_pattern_spans(text, brute_force.SECRET_RULES))
        for doc_id, text in rows
    ]
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(
        brute_force.SECRET_RULES
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_detects_random_tokens_and_ignores_structured_tokens(spark):
    keys = (
        generate_random_keys(10, 32)
        + generate_random_keys(10, 64)
        + generate_random_keys(1, 20_000)
    )
    rows = [
        (doc_id, f"ü {token} {generate_text(doc_id, 20)}")
        for doc_id, token in enumerate(keys + STRUCTURED_NON_SECRETS)
    ]
    spans_by_doc = {
        row.doc_id: row.secrets
        for row in find_secrets(documents(spark, rows)).collect()
    }
    detected = [
        (RANDOM, 2, 2 + len(key)) in map(tuple, spans_by_doc[doc_id])
        for doc_id, key in enumerate(keys)
    ]
    assert np.mean(detected) >= 0.97
    assert [
        token
        for doc_id, token in enumerate(STRUCTURED_NON_SECRETS, len(keys))
        if spans_by_doc[doc_id]
    ] == []


def test_detects_keys_embedded_in_strings_matching_no_single_encoding(spark):
    # The keys and URLs are synthetic.
    rng, rows, expected = random.Random(3), [], []
    contexts = [
        ("é https://example.org/v1//", "-", "/edit"),
        ("/web-hooks/", "", ""),
        ("a/b-c_", "+", "-old"),
    ]
    for doc_id, (prefix, separator, suffix) in enumerate(contexts * 40):
        key = separator.join(
            "".join(rng.choices(ALPHABETS["base62"], k=n)) for n in (14, 14, 13)
        )
        text = f"{prefix}{key}{suffix} "
        rows.append((doc_id, text * 2))
        expected.append(
            {
                (RANDOM, start, start + len(key))
                for start in (len(prefix), len(text + prefix))
            }
        )
    spans_by_doc = {
        row.doc_id: set(map(tuple, row.secrets))
        for row in find_secrets(documents(spark, rows)).collect()
    }
    assert (
        np.mean(
            [spans <= spans_by_doc[doc_id] for doc_id, spans in enumerate(expected)]
        )
        >= 0.97
    )
    # Tokenising with the other alphabet may add a span that overlaps the key, but nothing else.
    for doc_id, text in rows:
        matches = [
            *re.finditer("[0-9A-Za-z_-]{20,}", text),
            *re.finditer("[0-9A-Za-z+/]{20,}", text),
        ]
        assert spans_by_doc[doc_id] <= {(RANDOM, *match.span()) for match in matches}


def test_randomness_p_values_are_calibrated_on_random_keys(spark):
    tokens_df = create_small_dataframe(
        spark, zip(generate_random_keys(250, 200)), "token string"
    )
    results = with_randomness_tests(tokens_df).toPandas()
    assert results.encoding.value_counts().min() > 240
    for column in ("p_symbols", "p_classes", "p_runs", "p_serial", "p_value"):
        assert 0.03 < (results[column] < 0.05).mean() < 0.1, column


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("a7" * 5 + "77aa" * 6, "p_symbols"),
        ("0f1e2d3c4b5a6978" * 3, "p_runs"),
        ("0123456789abcdef" * 3, "p_serial"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(spark, token, test):
    assert (
        with_randomness_tests(
            create_small_dataframe(spark, [(token,)], "token string")
        ).first()[test]
        < 1e-4
    )


def test_false_discovery_rate_is_controlled_per_token_length(spark):
    rng = random.Random(2)
    levels_by_length = {
        20: [-rng.randrange(120) for _ in range(200)],
        70: [-rng.randrange(900) for _ in range(200)],
    }
    rows, expected = [], []
    for length, levels in levels_by_length.items():
        p_values = sorted(2 ** ((level - 1e-6) / GRID_STEPS) for level in levels)
        threshold = max(
            (p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(levels)),
            default=0,
        )
        rows += [("x" * length, p) for p in p_values]
        expected += [("x" * length, p) for p in p_values if p > threshold]
    random_tokens_df = filter_random_tokens(
        create_small_dataframe(spark, rows, "token string, p_value double"), 0.05
    )
    assert 0 < len(expected) < len(rows)
    assert sort_rows(random_tokens_df.collect()) == sort_rows(expected)


def test_overlapping_spans_are_redacted_once(spark):
    rows = [
        (1, f"é token = {'0a1b2c' * 5} and passwd:hunter22"),
        (2, "clean"),
        (3, None),
    ]
    redacted_df = find_secrets(documents(spark, rows)).select(
        "doc_id", redact_spans(F.col("text"), F.col("secrets"), "*")
    )
    assert dict(redacted_df.collect()) == {1: "é * and *", 2: "clean", 3: None}


def test_secret_scan_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    report = queries.secret_scan(spark, sample_dir).collect()
    expected = [
        (doc_id, *brute_force.summarize_spans(text, brute_force.SECRET_RULES))
        for doc_id, text in rows
    ]
    assert sort_rows(row[:-1] for row in report) == sort_rows(expected)
    assert all(
        bool(row.spans) == bool(row.n_assign + row.n_access + row.n_hex)
        for row in report
    )
