"""Tests that banded edit distance agrees with the full dynamic programming algorithm."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import generate_text
from topicloom.llm import edit_distance


@pytest.mark.parametrize("strip_chars", [1, 3, 16])
def test_banded_alignment_matches_brute_force(strip_chars, monkeypatch):
    monkeypatch.setattr(edit_distance, "STRIP_CHARS", strip_chars)
    monkeypatch.setattr(edit_distance, "_aligns_quickly", lambda *args: False)
    rng = random.Random(strip_chars)
    for _ in range(400):
        left = right = "".join(rng.choices("abcé", k=rng.randrange(50)))
        for _ in range(rng.randrange(6)):
            pos = rng.randint(0, len(right))
            right = (
                right[:pos]
                + "".join(rng.choices("abx", k=rng.randrange(7)))
                + right[pos + rng.randrange(7) :]
            )
        distance = brute_force.edit_distance(left, right)
        for max_edits in {
            0,
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 1,
            60,
        }:
            assert edit_distance.within_edits(left, right, max_edits) == (
                distance <= max_edits
            )


def test_edit_threshold_is_exact_for_long_lines():
    line = generate_text(1, 8000)
    edited_line = (
        line[:9000] + "#" * 300 + line[9000:30_000] + "#" * 200 + line[30_200:]
    )
    assert [
        edit_distance.within_edits(line, edited_line, max_edits)
        for max_edits in (499, 500, 5000)
    ] == [False, True, True]
    assert not edit_distance.within_edits(line, generate_text(2, 8000), len(line) // 10)
