"""Tests for redacting text spans."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from topicloom.llm.spans import redact_spans
from topicloom.runtime import create_small_dataframe

REDACTION_MARKER = "«█»"


def mask_text(text, spans):
    masked_positions = {pos for start, end in spans for pos in range(start, end)}
    runs = groupby(enumerate(text), lambda entry: entry[0] in masked_positions)
    return "".join(
        REDACTION_MARKER if is_masked else "".join(char for _, char in run)
        for is_masked, run in runs
    )


def test_redaction_matches_character_level_reference(spark):
    rng = random.Random(0)
    cases = [
        ("", []),
        ("é😀 word " * 100_000, [(8 * i + 1, 8 * i + 4) for i in range(100_000)]),
    ]
    for _ in range(200):
        text = "".join(rng.choices("a é😀\0\ufeff\ufffe", k=rng.randint(1, 12)))
        cases.append(
            (
                text,
                [
                    tuple(sorted(rng.sample(range(len(text) + 1), 2)))
                    for _ in range(rng.randrange(4))
                ],
            )
        )
    rows = [
        (i, *case)
        for i, case in enumerate([*cases, (None, [(0, 1)]), ("unsearched", None)])
    ]
    texts_df = create_small_dataframe(
        spark,
        rows,
        "no int, text string, spans array<struct<start: bigint, end: bigint>>",
    )
    actual = dict(
        texts_df.select(
            "no", redact_spans(F.col("text"), F.col("spans"), REDACTION_MARKER)
        ).collect()
    )
    assert actual == dict(
        enumerate([*(mask_text(*case) for case in cases), None, "unsearched"])
    )
