"""Screening retains every line with a near-duplicate and runs in bounded rounds. All texts and typos are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, generate_text
from tests.llm.test_edit_join import apply_random_edits
from topicloom.llm import hamming, piece_index, screening
from topicloom.llm.edit_distance import within_edits
from topicloom.llm.line_dedup import remove_repeated_lines
from topicloom.runtime import map_batches, create_small_dataframe


def get_candidate_indices(texts, min_similarity):
    index = piece_index.PieceIndex(pa.array(texts), min_similarity)
    return set(np.flatnonzero(index.screen(pa.array(texts)) | index.paired).tolist())


@pytest.mark.parametrize("percent", [95, 90, 75, 40])
def test_finds_matches_at_max_edit_distance_regardless_of_edit_positions(percent):
    rng = random.Random(percent)
    for length in [*range(20, 130, 7), 199, 200, 555, 1300]:
        text, max_edits = (
            "".join(rng.choices("abcdefghijkéũ語", k=length)),
            length * (100 - percent) // 100,
        )
        index = piece_index.PieceIndex(pa.array([text]), percent / 100)
        variants = [text[max_edits:], text[:-max_edits]]
        for _ in range(60):
            # Each edit alters a different segment. Edits of the same type are consecutive to maximise the offset shift.
            n_inserts = rng.randint(0, max_edits // 2)
            n_deletes = rng.randint(n_inserts, max_edits - n_inserts)
            edit_templates = sum(
                rng.sample(
                    [
                        ["#{}"] * n_inserts,
                        [""] * n_deletes,
                        ["#"] * (max_edits - n_inserts - n_deletes),
                    ],
                    3,
                ),
                [],
            )
            positions = sorted(
                rng.sample(
                    range(index.piece_chars // 2, length, index.piece_chars), max_edits
                )
            )
            edits = dict(zip(positions, edit_templates, strict=True))
            variants.append(
                "".join(
                    edits.get(pos, "{}").format(char) for pos, char in enumerate(text)
                )
            )
        assert index.screen(pa.array(variants)).all() and index.paired.all()


@pytest.mark.parametrize("percent", [100, 90, 75])
@pytest.mark.parametrize(
    ("hits_per_step", "crowd_hits"), [(2**18, 64), (200, 1), (200, 0.15)]
)
def test_screening_has_no_false_negatives(
    percent, hits_per_step, crowd_hits, monkeypatch
):
    monkeypatch.setattr(piece_index, "HITS_PER_STEP", hits_per_step)
    monkeypatch.setattr(piece_index, "CROWD_HITS_PER_CHAR", crowd_hits)
    rng = random.Random(percent)
    originals = [generate_text(seed, 40)[: 90 + seed % 20] for seed in range(60)]
    texts = sorted(
        {
            *originals,
            *(
                apply_random_edits(rng.choice(originals), rng.randrange(20), rng)
                for _ in range(120)
            ),
        }
    )
    pairs = combinations(enumerate(texts), 2)
    matches = [
        (i, j)
        for (i, a), (j, b) in pairs
        if within_edits(a, b, max(len(a), len(b)) * (100 - percent) // 100)
    ]
    assert get_candidate_indices(texts, percent / 100) >= {
        i for pair in matches for i in pair
    }


def test_keeps_dense_group_without_enumerating_pairs_and_drops_unrelated_lines(
    monkeypatch,
):
    rng = random.Random(0)
    line = generate_text(1, 80)[:300]
    hit_counts = []
    original_fn = piece_index.PieceIndex._counted
    monkeypatch.setattr(
        piece_index.PieceIndex,
        "_counted",
        lambda *args: hit_counts.append(args[1][2].sum()) or original_fn(*args),
    )
    near_duplicates = sorted({apply_random_edits(line, 4, rng) for _ in range(4000)})
    unrelated_lines = ["".join(rng.choices("abcdefgh ", k=300)) for _ in range(500)]
    assert get_candidate_indices(near_duplicates + unrelated_lines, 0.9) == set(
        range(len(near_duplicates))
    )
    assert sum(hit_counts) < 100 * len(near_duplicates)


def test_line_replication_per_shuffle_is_bounded(spark, monkeypatch):
    rng, shuffle_row_counts = random.Random(0), []
    lines = ["".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(260)]
    rows = list(
        enumerate([*lines, *(apply_random_edits(line, 12, rng) for line in lines[:10])])
    )

    def spy_map_batches(df, *args):
        shuffle_row_counts.append(df.count())
        return map_batches(df, *args)

    for module in (hamming, screening):
        monkeypatch.setattr(module, "map_batches", spy_map_batches)
    modified_df = remove_repeated_lines(documents(spark, rows), bucket_rows=1).filter(
        F.size("removed_lines") > 0
    )
    assert sorted(row.doc_id for row in modified_df.collect()) == list(
        range(len(lines), len(rows))
    )
    # These lines fill eight sub-buckets. Joining all pairs at once would shuffle each line seven times in two bands.
    assert max(shuffle_row_counts) <= 2 * len(rows)


def test_bucket_join_covers_all_pairs_across_rounds(spark, monkeypatch):
    nodes_df = create_small_dataframe(
        spark,
        [(node, 0, 0) for node in range(40)],
        "node bigint, fingerprint bigint, mask_no int",
    )
    rounds, original_fn = [], hamming.stored
    monkeypatch.setattr(
        hamming, "stored", lambda df: rounds.append(df) or original_fn(df)
    )

    def generate_all_pairs(batch):
        pairs = np.array(
            list(combinations(sorted(batch["node"].to_pylist()), 2)), np.int64
        ).reshape(-1, 2)
        return pa.record_batch(list(pairs.T.copy()), ["a", "b"])

    pairs_df = hamming.join_buckets(
        nodes_df,
        [0],
        generate_all_pairs,
        "a bigint, b bigint",
        carry=["node"],
        bucket_rows=4,
        wave_rows=60,
    )
    assert (
        set(pairs_df.collect()) == set(combinations(range(40), 2)) and len(rounds) == 3
    )
