"""Test executor-side numerical routines on random blocks against the per-document reference implementation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import ReferenceModel
from topicloom.errors import ConvergenceError
from topicloom.functions import blocks, inference
from topicloom.functions.blocks import Block, build_count_vectors

N_TERMS, K = 40, 4
DOCUMENTS = st.lists(
    st.dictionaries(st.integers(0, N_TERMS - 1), st.integers(1, 300)),
    min_size=1,
    max_size=12,
)
COUNTS = np.random.default_rng(0).gamma(0.3, 50, (N_TERMS, K)) + 1e-9
deterministic_settings = settings(
    max_examples=40, deadline=None, database=None, derandomize=True
)


def make_batch(documents):
    long_list_type = pa.list_(pa.int64())
    term_ids = pa.array([sorted(document) for document in documents], long_list_type)
    counts = pa.array(
        [[document[term] for term in sorted(document)] for document in documents],
        long_list_type,
    )
    return pa.record_batch(
        {"did": np.arange(len(documents)), "term_ids": term_ids, "term_counts": counts}
    )


def batch_to_vectors(batch):
    return [
        (np.array(row["term_ids"], int), np.array(row["term_counts"], int))
        for row in batch.to_pylist()
    ]


def test_digamma_matches_known_values():
    harmonic = sum(1 / n for n in range(1, 100))
    expected = np.array([-1e9, -2 * math.log(2), 0, 1, harmonic]) - np.euler_gamma
    assert inference.digamma(np.array([1e-9, 0.5, 1, 2, 100])) == pytest.approx(
        expected, rel=1e-11
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 9))))
def test_count_vectors_sum_duplicate_entries(entries):
    rows, terms = np.array(entries, dtype=np.int64).reshape(-1, 2).T
    vectors = pa.record_batch(build_count_vectors(5, rows, terms, np.ones_like(rows)))
    actual = [
        ((row, term), n)
        for row, vector in enumerate(batch_to_vectors(vectors))
        for term, n in zip(*vector)
    ]
    assert actual == sorted(Counter(entries).items())


@deterministic_settings
@given(DOCUMENTS)
def test_block_splitting_and_serialization_round_trip(documents):
    batch = make_batch([*documents, {0: 2**40}])
    packed = (
        block.pack()
        for block in Block.cut(batch, n_topics=blocks.MAX_BLOCK_CELLS // 10)
    )
    unpacked = (Block.unpack(row["terms"][0], row["documents"][0]) for row in packed)
    assert (
        pa.concat_batches(
            [pa.record_batch(block.columns | block.vectors()) for block in unpacked]
        )
        == batch
    )


@deterministic_settings
@given(DOCUMENTS, st.sampled_from([0.05, 1.1, 5]))
def test_variational_fixed_point_matches_per_document_reference(documents, alpha):
    batch = make_batch(documents)
    model = ReferenceModel(COUNTS, {}, alpha, eta=1.1)
    [block] = Block.cut(batch, K)
    affinities = inference.term_affinities(
        COUNTS, COUNTS.sum(axis=0, keepdims=True), N_TERMS
    )
    gamma = inference.variational_fixed_point(
        block, affinities[block.terms], alpha, tolerance=1e-10
    )
    expected = [model.mixture(*vector) for vector in batch_to_vectors(batch)]
    np.testing.assert_allclose(inference.normalize_rows(gamma), expected, atol=1e-6)


@deterministic_settings
@given(DOCUMENTS)
def test_summed_topic_allocations_match_reference_em_pass(documents):
    batch = make_batch(documents)
    model = ReferenceModel(COUNTS, {}, alpha=2, eta=1.1)
    [block] = Block.cut(batch, K)
    doc_counts = COUNTS[: len(documents)]
    allocations, _ = inference.allocate_topic_counts(
        block, model.phi[block.terms], doc_counts + model.alpha - 1
    )
    updated_model, doc_counts = model.em_pass(batch_to_vectors(batch), doc_counts)
    np.testing.assert_allclose(
        block.sum_by_term(allocations), updated_model.counts[block.terms]
    )
    np.testing.assert_allclose(block.sum_by_document(allocations), doc_counts)


def test_unconverged_document_raises_convergence_error(monkeypatch):
    monkeypatch.setattr(inference, "MAX_FIXED_POINT_STEPS", 3)
    [block] = Block.cut(make_batch([dict.fromkeys(range(N_TERMS), 9)]), K)
    with pytest.raises(ConvergenceError):
        inference.variational_fixed_point(block, COUNTS, alpha=0.05, tolerance=1e-9)


@pytest.mark.parametrize("alpha", [0, 0.05, 5])
def test_accelerated_iteration_converges_to_same_fixed_point(monkeypatch, alpha):
    rng = np.random.default_rng(1)
    [block] = Block.cut(
        make_batch(
            [Counter((rng.zipf(1.3, 40 * n) % 300).tolist()) for n in range(12)]
        ),
        10,
    )
    affinities = rng.gamma(100, 0.01, (len(block.terms), 10))
    accelerated = inference.variational_fixed_point(
        block, affinities, alpha, tolerance=1e-10
    )
    monkeypatch.setattr(inference, "LEAP_EVERY", 10**9)
    baseline = inference.variational_fixed_point(
        block, affinities, alpha, tolerance=1e-10
    )
    np.testing.assert_allclose(
        inference.normalize_rows(accelerated),
        inference.normalize_rows(baseline),
        atol=1e-6,
    )
