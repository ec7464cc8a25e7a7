"""Tests for exact top-k inner product search using M-trees."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import load_sample_rows, sort_rows
from topicloom.llm import queries
from topicloom.llm.mtree import MAX_SCORE, MTree
from topicloom.llm.top_k import highest_inner_products, quantise
from topicloom.runtime import create_small_dataframe

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def generate_clustered_vectors(n, spread, scale=1):
    rng = np.random.default_rng(n)
    return (
        rng.integers(-100, 100, (40, 6))[rng.integers(0, 40, n)] * scale
    ) + rng.integers(0, spread, (n, 6))


@pytest.mark.parametrize(("spread", "scale"), [(1, 1), (4, 1), (4, 10**7)])
def test_mtree_search_is_exact_and_prunes_most_vectors(spread, scale):
    vectors = generate_clustered_vectors(3000, spread, scale)
    ids = np.random.default_rng(0).permutation(3000) - 50
    tree = MTree(ids, vectors, page_rows=8)
    actual_ids, scores = tree.search(ids[:60], vectors[:60], 5)
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist(), strict=True))
    expected = brute_force.top_k(
        vectors_by_id,
        {vec_id: vectors_by_id[vec_id] for vec_id in ids[:60].tolist()},
        5,
    )
    assert np.dstack([actual_ids, scores]).reshape(-1, 2).tolist() == [
        list(row[2:]) for row in expected
    ]
    assert tree.n_scored < 0.3 * 60 * 3000


@pytest.mark.parametrize("part_rows", [40, 16_384])
def test_results_are_independent_of_shard_and_block_size(spark, part_rows):
    vectors = dict(
        enumerate(
            [
                *generate_clustered_vectors(300, 3).tolist(),
                *[[90] * 6] * 150,
                [0] * 6,
                [],
                [7, -7],
            ]
        )
    )
    edge_cases = [
        (None, [999] * 6),
        (600, None),
        (604, [1, None]),
        (0, vectors[0]),
        (4, [500] * 6),
    ]
    df = create_small_dataframe(
        spark, [*vectors.items(), *edge_cases], VECTOR_SCHEMA
    ).withColumns({"score": F.lit(1), "shard": F.lit("")})
    actual_df = highest_inner_products(
        df, df.filter("vec_id % 2 = 0 OR vec_id > 449"), 7, part_rows, part_rows
    )
    query_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 2 == 0 or vec_id > 449
    }
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force.top_k(vectors, query_vectors, 7)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_fewer_than_k_vectors(spark, n_rows):
    vectors = {vec_id: [vec_id - 1, 2] for vec_id in range(n_rows)}
    df = create_small_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    assert sort_rows(highest_inner_products(df, df, 20).collect()) == brute_force.top_k(
        vectors, vectors, 20
    )


def test_large_magnitude_vectors_are_ranked_with_scores_clamped_to_int64(spark):
    vectors = {1: [2**40, 1], 2: [2**41, 0], 3: [-(2**42), 5], 4: [2**20 + 1, 1]}
    df = create_small_dataframe(spark, vectors.items(), VECTOR_SCHEMA)
    expected = [
        (*row[:3], max(-MAX_SCORE, min(row[3], MAX_SCORE)))
        for row in brute_force.top_k(vectors, vectors, 3)
    ]
    assert sort_rows(highest_inner_products(df, df, 3).collect()) == expected


def test_quantise_maps_non_finite_components_to_null(spark):
    df = create_small_dataframe(
        spark, [([0.5, -0.001, math.nan, math.inf, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantise(F.col("v"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_query_matches_brute_force_on_sample_data(spark, sample_dir):
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in load_sample_rows(
            sample_dir, "embeddings", "vec_id", "embedding"
        )
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    expected = brute_force.top_k(
        vectors,
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0},
        20,
    )
    assert sort_rows(queries.nearest_vectors(spark, sample_dir).collect()) == sort_rows(
        expected
    )
