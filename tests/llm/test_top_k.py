"""Test top-k inner product search against brute force."""

import math

import numpy as np
import pytest

from hooplake.llm.top_k import best_matching_embeddings, top_k
from tests.llm.support import run_reference_sql, with_clashing_columns
from tests.support import assert_same_rows


def make_vectors_df(spark, rows: list[tuple], element_type: str = "bigint"):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int, skip_own: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id or not skip_own
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def generate_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(4)
    gaussian = rng.normal(size=(1200, 6))
    vectors = {
        "skewed lengths": gaussian * rng.lognormal(3, 1.5, (1200, 1)),
        "equal lengths": 200
        * gaussian
        / np.linalg.norm(gaussian, axis=1, keepdims=True),
        "ties": gaussian * 0.7,
        "just within doubles": 2.7e7 + gaussian * 2,
        "beyond doubles": 9e8 + gaussian * 2,
    }[distribution].round()
    vectors[::3] = vectors[0]
    return vectors.astype(np.int64)


@pytest.mark.parametrize(
    "shape",
    [
        "skewed lengths",
        "equal lengths",
        "ties",
        "just within doubles",
        "beyond doubles",
    ],
)
def test_pruned_search_matches_brute_force(spark, shape):
    rows = list(enumerate(generate_vectors(shape).tolist()))
    queries = [*rows[::13], (-1, [0] * 6), (-2, [-x for x in rows[1][1]])]
    actual = top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        5,
        slab_vectors=300,
        block_queries=40,
    )
    assert_same_rows(actual, brute_force_top_k(queries, rows, 5))


def test_handles_float_vectors_and_k_larger_than_vector_block(spark):
    rows = list(
        enumerate((np.random.default_rng(5).integers(-64, 64, (60, 3)) / 8).tolist())
    )
    vectors = make_vectors_df(spark, rows, "float")
    actual = top_k(vectors, vectors, 25, skip_own=False, slab_vectors=10)
    assert_same_rows(actual, brute_force_top_k(rows, rows, 25, skip_own=False))


def test_drops_invalid_vectors_pads_short_ones_and_ranks_duplicates_separately(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 0.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
        (9, [1e200]),
        (None, [1.0]),
    ]
    vectors = make_vectors_df(
        spark, [*valid_rows, valid_rows[0], *invalid_rows], "double"
    )
    assert_same_rows(
        top_k(vectors, vectors, 9),
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[0]], 9),
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k(*inputs, k=3).count()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    ] == [0, 0, 0]


def test_best_matching_embeddings_matches_reference_sql(spark, folders):
    actual = best_matching_embeddings(spark, folders["small"])
    assert_same_rows(
        actual, run_reference_sql(folders["small"], "best_matching_embeddings")
    )
