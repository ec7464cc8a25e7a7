"""Tests for fingerprints, tiled Hamming search, pigeonhole masks and connected components."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from topicloom.llm import hamming
from topicloom.llm.batches import groups
from topicloom.llm.components import smallest_reachable
from topicloom.runtime import create_small_dataframe


def test_majority_bits_handles_ties_and_empty_and_large_groups():
    counts = np.array([0, 1, 2, 0, 255, 256, 1000, 4, 0])
    hashes = np.random.default_rng(0).integers(
        0, 2**64, counts.sum(), np.uint64
    ) | np.uint64(5)
    expected = [
        brute_force.compute_bitwise_majority(group.tolist())
        for group in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    assert hamming.majority_bits(hashes, counts).tolist() == expected


def test_tiled_search_finds_each_close_pair_once_and_prunes_distant_tiles():
    fingerprints = np.random.default_rng(1).integers(
        0, 2**18, 3000, np.uint64
    ) << np.uint64(46)
    actual_pairs = [
        sorted(pair)
        for tile in hamming.find_close_pairs(fingerprints, 2)
        for pair in np.transpose(tile).tolist()
    ]
    is_close = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, 1)
    assert sorted(actual_pairs) == np.argwhere(is_close).tolist()
    n_tiles = -(-len(fingerprints) // hamming.TILE_ROWS)
    assert (
        len(
            list(
                hamming.iter_candidate_tile_pairs(
                    np.sort(np.bitwise_count(fingerprints)), 2
                )
            )
        )
        < n_tiles * (n_tiles + 1) / 2
    )


def test_in_memory_join_finds_each_close_pair_within_group_once():
    rng = np.random.default_rng(2)
    fingerprints = np.bitwise_and.reduce(rng.integers(0, 2**64, (4, 900), np.uint64))
    group_ids = rng.integers(-1, 2, 900)
    actual_pairs = [
        sorted(pair)
        for batch in hamming.find_pairs_in_groups(fingerprints, group_ids, 3)
        for pair in zip(*batch)
    ]
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        group_ids[:, None] == group_ids
    )
    assert (
        actual_pairs
        and sorted(actual_pairs) == np.argwhere(np.triu(is_close, 1)).tolist()
    )


@settings(deadline=None)
@given(st.sets(st.integers(0, 63), max_size=5), st.integers(0, 32))
def test_close_fingerprints_match_under_at_least_one_mask(differing, key_bits):
    masks = hamming.build_pigeonhole_masks(len(differing), key_bits)
    assert {(mask % 2**64).bit_count() for mask in masks} == {key_bits}
    assert any(mask & sum(1 << bit for bit in differing) == 0 for mask in masks)


def test_skewed_bucket_is_split_without_losing_pairs(spark):
    fingerprints_df = spark.range(120).selectExpr(
        "0 AS mask_no", "id AS fingerprint", "id AS node"
    )
    sub_buckets = hamming.join_buckets(
        fingerprints_df,
        [0],
        lambda bucket: pa.record_batch(
            {"members": [bucket["fingerprint"].to_pylist()]}
        ),
        "members array<bigint>",
        bucket_rows=8,
    ).collect()
    assert max(len(row.members) for row in sub_buckets) < 60
    assert {
        pair for row in sub_buckets for pair in combinations(sorted(row.members), 2)
    } == {*combinations(range(120), 2)}


@pytest.mark.parametrize(
    ("min_rows", "expected"),
    [(1, [[1, 1, 1, 1], [2], [3, 3]]), (5, [[1, 1, 1, 1, 2], [3, 3]])],
)
def test_groups_are_not_split_at_batch_boundaries(min_rows, expected):
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1], [1, 2], [3, 3])
    ]
    assert [
        group["key"].to_pylist() for group in groups(batches, "key", min_rows)
    ] == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((500, leaf) for leaf in range(300, 400)),
        (7, 7),
        (999, 999),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = smallest_reachable(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
