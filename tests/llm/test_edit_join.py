"""Tests that the segment-based similarity join matches all-pairs grouping. All texts and typos are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.samples import generate_text
from topicloom.llm import edit_join
from topicloom.llm.edit_distance import rows_within_edits, within_edits


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", "a", "x"]) + text[pos + rng.randrange(2) :]
    return text or "a"


@pytest.mark.parametrize("percent", [100, 90, 75, 40])
@pytest.mark.parametrize("hits_per_step", [2**21, 200])
def test_similarity_groups_match_all_pairs_comparison(
    percent, hits_per_step, monkeypatch
):
    monkeypatch.setattr(edit_join, "HITS_PER_STEP", hits_per_step)
    rng, texts = random.Random(percent), []
    for length in range(1, 140, 2):
        text, max_edits = (
            "".join(rng.choices("abcdéũ語", k=length)),
            length * (100 - percent) // 100,
        )
        evenly_edited = "".join(
            "#" if (pos + 1) * max_edits // length > pos * max_edits // length else c
            for pos, c in enumerate(text)
        )
        shifted = "#" * (max_edits // 2) + text[: length - max_edits // 2]
        texts += [
            text,
            rng.choice(
                [
                    evenly_edited,
                    shifted,
                    text[max_edits:],
                    apply_random_edits(text, 3 * max_edits // 2, rng),
                ]
            ),
        ]
    pairs = combinations(enumerate(texts), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if within_edits(a, b, max(len(a), len(b)) * (100 - percent) // 100)
    ]
    groups = edit_join.find_similar_groups(
        pa.array(texts), np.ones(len(texts), bool), percent / 100
    )
    nodes = range(len(texts))
    assert brute_force.find_connected_components(
        nodes, enumerate(groups)
    ) == brute_force.find_connected_components(nodes, edges)


@pytest.mark.parametrize("width", [64, 192])
def test_vectorized_edit_threshold_is_exact(width):
    rng = random.Random(width)
    longer = ["".join(rng.choices("abc", k=width)) for _ in range(40)]
    shorter = [
        apply_random_edits(text, rng.randrange(30), rng)[rng.randrange(9) :][:width]
        for text in longer
    ]
    distances = np.array(list(map(brute_force.edit_distance, longer, shorter)))
    byte_matrices = [
        np.array([list(text.ljust(width).encode()) for text in texts], np.uint8)
        for texts in (longer, shorter)
    ]
    length_diffs = width - np.array(list(map(len, shorter)))
    assert len(rows_within_edits(*byte_matrices, length_diffs, distances)) == len(
        longer
    )
    assert len(rows_within_edits(*byte_matrices, length_diffs, distances - 1)) == 0


def test_large_near_duplicate_group_generates_few_candidate_pairs(monkeypatch):
    rng = random.Random(0)
    line = generate_text(1, 50)
    candidate_counts = []
    original_filter = edit_join._SimilarityIndex.plausible
    monkeypatch.setattr(
        edit_join._SimilarityIndex,
        "plausible",
        lambda *args: candidate_counts.append(len(args[1])) or original_filter(*args),
    )
    texts = [apply_random_edits(line, 4, rng) for _ in range(4000)]
    assert (
        len(
            set(
                edit_join.find_similar_groups(
                    pa.array(texts), np.ones(len(texts), bool), 0.9
                )
            )
        )
        == 1
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_pairs_across_batches_are_aligned_once_in_bulk(monkeypatch):
    rng = random.Random(0)
    vectorized_calls = []
    scalar_calls = []
    monkeypatch.setattr(
        edit_join,
        "rows_within_edits",
        lambda *args: vectorized_calls.append(1) or rows_within_edits(*args),
    )
    monkeypatch.setattr(
        edit_join,
        "within_edits",
        lambda *args: scalar_calls.append(1) or within_edits(*args),
    )
    lines = ["".join(rng.choices("abcdefghijklmnoé", k=300)) for _ in range(2000)]
    texts = [*lines, *(apply_random_edits(line, 10, rng) for line in lines)]
    original_groups, copy_groups = edit_join.find_similar_groups(
        pa.array(texts), np.ones(len(texts), bool), 0.9
    ).reshape(2, -1)
    assert original_groups.tolist() == copy_groups.tolist() and len(
        set(original_groups)
    ) == len(lines)
    # One vectorized call covers every text's best candidate pair, and a second covers all remaining pairs.
    assert (len(vectorized_calls), len(scalar_calls)) == (2, 0)


def test_low_byte_collisions_do_not_cause_false_matches():
    rng = random.Random(0)
    lines = ["".join(rng.choices("abcdefgh", k=80)) + "é" * 20 for _ in range(200)]
    texts = [*lines, *(line.replace("é", rng.choice("ũ©")) for line in lines)]
    assert len(
        set(
            edit_join.find_similar_groups(
                pa.array(texts), np.ones(len(texts), bool), 0.9
            )
        )
    ) == len(texts)
