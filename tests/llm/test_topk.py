"""Tests for top-k search, using brute-force pairwise scoring as the reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from parcelscope.llm.topk import quantize, top_k_search
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import with_clashing_columns


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, candidate))
            for vec_id, candidate in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("n_slices", "shard_rows", "k"), [(2, 40, 5), (3, 12, 20), (1, 1000, 1)]
)
def test_matches_brute_force_with_ties_and_many_duplicate_vectors(
    spark, n_slices, shard_rows, k
):
    rng = random.Random(k)
    duplicate_vector = [4, -4, 4, 0, 1, 2, 3]
    candidates = {
        i: [rng.randint(-4, 4) for _ in range(7)] if i % 3 else duplicate_vector
        for i in range(-50, 250)
    }
    queries = {i: candidates[i] for i in range(-50, 250, 10)} | {900: [0] * 7}
    input_dfs = create_vectors_df(spark, queries.items()), create_vectors_df(
        spark, candidates.items()
    )
    assert_rows(
        top_k_search(*input_dfs, k, n_slices, shard_rows, block_rows=8),
        brute_force_top_k(queries, candidates, k),
    )


def test_handles_negative_score_threshold(spark):
    rng = random.Random(1)
    candidates = {i: [rng.randint(1, 9) for _ in range(6)] for i in range(100)}
    queries = {-i: [rng.randint(-9, -1) for _ in range(6)] for i in range(1, 10)}
    result_df = top_k_search(
        create_vectors_df(spark, queries.items()),
        create_vectors_df(spark, candidates.items()),
        4,
        3,
        shard_rows=30,
    )
    assert_rows(result_df, brute_force_top_k(queries, candidates, 4))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [2**30 + 1, 1], 2: [2**30 + 3, 2], 3: [], 4: [1, -2, 3], 5: [7]}
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_vectors.items(),
            (5, [7]),
            (5, [6]),
            (6, None),
            (7, [1, None]),
            (None, [1, 1]),
        ],
    )
    assert_rows(
        top_k_search(vectors_df, vectors_df, 20, shard_rows=2),
        brute_force_top_k(valid_vectors, valid_vectors, 20),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k_search(vectors_df, empty_df, 3).collect()
        == top_k_search(empty_df, vectors_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0156],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    quantized_df = create_dataframe(spark, rows, "embedding array<float>").select(
        quantize(F.col("embedding"), 64)
    )
    assert_rows(quantized_df, [([32, -1, 0],), *[(None,)] * 4])
