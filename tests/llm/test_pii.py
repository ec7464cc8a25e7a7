"""Tests for PII detection. All addresses, numbers and accounts in this file are synthetic."""

import random

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, load_sample_rows, sort_rows
from topicloom.llm import queries
from topicloom.llm.pii import find_personal_data

FRAGMENTS = [
    *(
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "%_",
        "\n",
        "é😀",
        "Ab",
        "x.org",
        "0",
        "7",
        "255",
        "256",
        "007",
    ),
    *("1.2", ".3.4", "+49 ", "555-0199", "4111 1111 1111 1111", "378282246310005", "٣"),
]
CONTEXTUAL_PII_CASES = [
    ("write to ann (at) example.org.", "spelled_email", "ann (at) example.org"),
    ("é ping @Ann_Lee, please", "handle", "@Ann_Lee"),
    (
        "see HTTPS://ann:pw@example.org/~ann?x=1.",
        "url",
        "HTTPS://ann:pw@example.org/~ann?x=1",
    ),
    ("from 2001:db8::8a2e:370 on", "ipv6", "2001:db8::8a2e:370"),
    ("lives at 221 North Baker Street, upstairs", "street", "221 North Baker Street"),
    ("Tel.: (030) 555-0199.", "national_phone", "(030) 555-0199"),
    (
        "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
        "iban",
        "GB82 WEST 1234 5698 7654 32",
    ),
    ("my social security number is 123-45-6789", "ssn", "123-45-6789"),
    ("Account no. 12-3456789/0", "account", "12-3456789/0"),
]
NON_PII_TEXTS = [
    "the hotel 5550199123 accountant 1234567",
    "IBAN GB83 WEST 1234 5698 7654 32, ssn 000-12-3456, account 12",
    "at 12:30:45 std::abc::def calls @cache(3) on http://localhost",
    "a long road, 5 streets",
]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(50))))
        for doc_id in range(5000)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-5, "ä a@b.c 10.0.0.1 " * 30_000),
        (-6, "1 " * 200_000),
        (-7, "1.1.1." + "0" * 6000),
    ]
    results = find_personal_data(documents(spark, rows)).collect()
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind in brute_force.PII_RULES])
        for doc_id, _, spans in results
    ]
    expected = [
        (doc_id, brute_force.find_pattern_spans(text, brute_force.PII_RULES))
        for doc_id, text in rows
    ]
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(
        brute_force.PII_RULES
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_context_keywords_and_schemes_expand_to_validated_spans(spark):
    texts = [text for text, _, _ in CONTEXTUAL_PII_CASES] + NON_PII_TEXTS
    spans_by_text = {
        row.text: row.personal_data
        for row in find_personal_data(documents(spark, enumerate(texts))).collect()
    }
    for text, kind, expected in CONTEXTUAL_PII_CASES:
        assert [
            text[span.start : span.end]
            for span in spans_by_text[text]
            if span.kind == kind
        ] == [expected]
    assert [spans_by_text[text] for text in NON_PII_TEXTS] == [[]] * len(NON_PII_TEXTS)


def test_pii_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = load_sample_rows(sample_dir, "documents", "doc_id", "text")
    report = queries.personal_data(spark, sample_dir).collect()
    expected = [
        (doc_id, *brute_force.summarize_spans(text, brute_force.PII_RULES))
        for doc_id, text in rows
    ]
    assert sort_rows(row[:-1] for row in report) == sort_rows(expected)
    assert all(bool(row.spans) == any(row[1:5]) for row in report)
