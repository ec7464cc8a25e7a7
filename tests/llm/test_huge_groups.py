"""Large near-duplicate groups are processed with linear work and no loss of connectivity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import documents, generate_text, sort_rows
from topicloom.llm import hamming
from topicloom.llm.components import (
    label_by_component,
    smallest_reachable,
    union_components,
)
from topicloom.llm.line_dedup import remove_repeated_lines
from topicloom.llm.simhash import near_duplicate_groups
from topicloom.runtime import create_small_dataframe

GROUP_ROWS = 1200


def test_connected_group_is_compared_only_with_outside_rows(spark):
    # Outside the group, three nodes attach by one edge each, two connect only to each other, and one is isolated.
    sparse_edges = {(2000, 7), (2001, 1199), (2002, 2001), (3001, 3000)}
    nodes = [*range(GROUP_ROWS), 2000, 2001, 2002, 3000, 3001, 4000]
    nodes_df = create_small_dataframe(
        spark,
        [(node, 0, 0) for node in nodes],
        "node bigint, fingerprint bigint, mask_no int",
    )
    n_compared = spark.sparkContext.accumulator(0)

    def find_edges(batch):
        n_compared.add(len(batch))
        batch_nodes = set(batch["node"].to_pylist())
        members = [node for node in batch_nodes if node < GROUP_ROWS]
        pairs = [(node, members[0]) for node in members[1:]] + list(
            filter(batch_nodes.issuperset, sparse_edges)
        )
        return pa.record_batch(
            list(np.array(pairs, np.int64).reshape(-1, 2).T.copy()), ["node", "other"]
        )

    edges_df = hamming.join_buckets(
        nodes_df,
        [0],
        find_edges,
        "node bigint, other bigint",
        carry=["node"],
        bucket_rows=20,
        settle=label_by_component,
    )
    expected = dict.fromkeys([*range(1, GROUP_ROWS), 2000, 2001, 2002], 0) | {
        3001: 3000
    }
    assert dict(smallest_reachable(edges_df).collect()) == expected
    # Joining all 31 sub-buckets pairwise would compare every row 30 times.
    assert n_compared.value < 4 * len(nodes)


@pytest.mark.parametrize("n_kinds", [1, 3])
def test_dense_group_components_match_all_pairs_comparison(n_kinds):
    # Rows with close fingerprints link only if they are of the same kind, just as lines also need similar text.
    bit_flips = np.random.default_rng(0).random((GROUP_ROWS, hamming.BITS)) < 0.04
    fingerprints = ~np.packbits(bit_flips, axis=1).view(np.uint64).ravel()
    left, right = np.nonzero(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )
    same_kind = (left - right) % n_kinds == 0
    expected = union_components(
        np.arange(GROUP_ROWS), left[same_kind], right[same_kind]
    )

    labels = np.arange(GROUP_ROWS)
    dense_groups = []
    n_candidates = 0

    def merge_matches(left_ids, right_ids):
        is_match = (left_ids - right_ids) % n_kinds == 0
        labels[:] = union_components(labels, left_ids[is_match], right_ids[is_match])
        return len(left_ids)

    for pairs in hamming.find_pairs_in_groups(
        fingerprints, np.zeros(GROUP_ROWS, np.int64), 4, dense_groups.append
    ):
        merge_matches(*pairs)
    for group in dense_groups:
        n_candidates += sum(
            merge_matches(*pairs)
            for pairs in hamming.find_pairs_across_labels(
                fingerprints, group, labels, 4
            )
        )
    assert dense_groups and labels.tolist() == expected.tolist()
    assert n_kinds > 1 or n_candidates < 2 * GROUP_ROWS


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_lines])
def test_two_pass_result_matches_single_pass(spark, operator, monkeypatch):
    rng = random.Random(0)
    words = generate_text(1, 300).split()
    texts = []
    for _ in range(120):
        changed_indices = set(
            rng.sample(range(len(words)), rng.choice([1, 1, 1, 3, 12]))
        )
        texts.append(
            " ".join(
                word[::-1] + "x" if i in changed_indices else word
                for i, word in enumerate(words)
            )
        )
    docs = documents(
        spark,
        list(enumerate([*texts, *(generate_text(seed, 40) for seed in range(2, 12))])),
    )
    expected = sort_rows(operator(docs).collect())

    monkeypatch.setattr(hamming, "CROWD_ROWS", 3)
    second_pass_calls = []
    original_fn = hamming._remaining_meetings
    monkeypatch.setattr(
        hamming,
        "_remaining_meetings",
        lambda *args: second_pass_calls.append(args) or original_fn(*args),
    )
    assert sort_rows(operator(docs, bucket_rows=2).collect()) == expected
    assert second_pass_calls
