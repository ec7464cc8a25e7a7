"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and context keywords. The
parsers in :mod:`pii_parsers` run only around those matches, so text without anchors costs just that one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from string import digits
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm import pii_parsers as parsers
from topicloom.llm.batches import map_text_chunks, get_utf8_buffers
from topicloom.llm.spans import FINDINGS_TYPE


class Rule(NamedTuple):
    """Detection rule for one kind of PII: its lowercase anchors and the parser that finds its boundaries."""

    kind: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.Candidate | None]


# PII that can be identified by format alone.
BASE_RULES = (
    Rule("email", ["@"], parsers.email),
    Rule("ip", [f".{digit}" for digit in digits], parsers.ipv4),
    Rule("card", list(digits), parsers.card),
    Rule("phone", [f"+{digit}" for digit in digits], parsers.phone),
)
RULES = (
    *BASE_RULES,
    Rule("spelled_email", ["[at]", "(at)", " [at] ", " (at) "], parsers.email),
    Rule("handle", ["@"], parsers.handle),
    Rule("url", ["http://", "https://", "ftp://", "ssh://"], parsers.url),
    Rule("ipv6", [f":{symbol}" for symbol in sorted(parsers.IPV6_CHARS)], parsers.ipv6),
    Rule(
        "street", [" street", " avenue", " road", " boulevard", " lane"], parsers.street
    ),
    Rule(
        "national_phone",
        ["tel", "phone", "telephone", "mobile", "fax"],
        parsers.national_phone,
    ),
    Rule("iban", ["iban", "account"], parsers.iban),
    Rule("ssn", ["ssn", "social security"], parsers.social_security),
    Rule("account", ["account", "acct", "customer", "passport"], parsers.account),
)
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
# Replaces every non-ASCII character; no parser matches it.
PLACEHOLDER_CODE_POINT = 0x7F


def _build_automaton(rules: Sequence[Rule]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in sorted({anchor for rule in rules for anchor in rule.anchors}):
        automaton.add_word(
            anchor,
            (
                len(anchor),
                [idx for idx, rule in enumerate(rules) if anchor in rule.anchors],
            ),
        )
    automaton.make_automaton()
    return automaton


def _fold_to_ascii(texts: pa.Array) -> list[str]:
    """Fold each text to one lowercase ASCII character per code point."""
    data, offsets = get_utf8_buffers(texts)
    is_continuation = data & 0xC0 == 0x80
    folded = (
        np.minimum(data[~is_continuation], PLACEHOLDER_CODE_POINT)
        .tobytes()
        .lower()
        .decode("ascii")
    )
    offsets = (
        offsets - np.searchsorted(np.flatnonzero(is_continuation), offsets)
    ).tolist()
    return [folded[start:end] for start, end in zip(offsets, offsets[1:], strict=False)]


def _find_pii_spans(
    text: str, automaton: ahocorasick.Automaton, rules: Sequence[Rule]
) -> list[tuple[str, int, int]]:
    spans, prev_ends = [], [0] * len(rules)
    for last_pos, (length, rule_indices) in automaton.iter(text):
        start = last_pos + 1 - length
        for idx in rule_indices:
            if start >= prev_ends[idx] and (
                candidate := rules[idx].parse(text, start, last_pos + 1, prev_ends[idx])
            ):
                prev_ends[idx] = candidate.end
                if candidate.valid:
                    spans.append((candidate.start, idx, candidate.end))
    return [(rules[idx].kind, start, end) for start, idx, end in sorted(spans)]


def _scan(texts: pa.Array, rules: Sequence[Rule]) -> pa.Array:
    automaton = _build_automaton(rules)
    return pa.array(
        [_find_pii_spans(text, automaton, rules) for text in _fold_to_ascii(texts)],
        SPANS_TYPE,
    )


def find_personal_data(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``personal_data`` column of spans (``kind``, ``start``, ``end``) in code points, without a shuffle.

    Spans are sorted by start, with ties broken by the order of ``rules``. Within a kind, candidates are matched
    left to right and don't overlap; a candidate that fails validation is dropped without backtracking.
    Spans of different kinds may overlap; use :func:`spans.redact_spans` to mask them.

    Null and empty texts have no spans, and long texts are scanned in full. Only ``text`` is read, so duplicate rows
    produce duplicate results. Other columns pass through, except that an existing ``personal_data`` column is
    replaced. Empty input returns no rows.
    """
    return docs.withColumn(
        "personal_data", map_text_chunks(partial(_scan, rules=rules), FINDINGS_TYPE)
    )
