"""Tests for pruned top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from patentloom.llm import vector_search
from patentloom.llm.vector_search import quantize, top_inner_products
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(3)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-math.sumprod(query, vector), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def make_anisotropic_vectors(count, dim=16):
    """Generate vectors with skewed norms and decaying singular values, like trained embeddings."""
    rng = np.random.default_rng(8)
    latent = rng.normal(size=(count, dim)) * 0.7 ** np.arange(dim)
    latent *= rng.lognormal(size=(count, 1))
    return (latent @ rng.normal(size=(dim, dim)) * 300).astype(int)


@pytest.mark.parametrize("block_values", [1 << 20, 640])
def test_results_with_ties_are_exact_for_any_block_size(spark, block_values):
    matrix = make_anisotropic_vectors(900)
    matrix[::3], matrix[10] = matrix[0] * 3, 0
    rows = list(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10, True, block_values
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::10], rows, 10))


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [2**30, 2**30, n]) for n in range(300)]
    result_df = top_inner_products(
        create_vectors_df(spark, rows[1:2]), create_vectors_df(spark, rows), 3, True
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[1:2], rows, 3))


def test_most_pairs_are_pruned_before_scoring(monkeypatch):
    matrix = make_anisotropic_vectors(20_000)
    pair_counts = []
    rotation = np.linalg.svd(matrix, full_matrices=False).Vh.T
    table = pa.table({"id": np.arange(len(matrix)), "values": matrix.tolist()})
    prepared = vector_search._prepare_vectors(table, rotation)
    original_exact_scores = vector_search._exact_scores

    def spy_exact_scores(left, left_rows, right, right_rows):
        pair_counts.append(len(left_rows))
        return original_exact_scores(left, left_rows, right, right_rows)

    monkeypatch.setattr(vector_search, "_exact_scores", spy_exact_scores)
    _, scores = vector_search._search_tile(
        prepared.take(slice(50)), prepared, 10, False
    )
    assert (scores == -np.sort(-matrix[:50] @ matrix.T)[:, :10]).all()
    assert sum(pair_counts) < 0.02 * 50 * len(matrix)


def test_low_norm_candidates_are_pruned_before_shuffle(spark, monkeypatch):
    rows = list(enumerate(make_anisotropic_vectors(3_000).tolist()))
    shuffled_counts = {}
    original_assign_blocks = vector_search._dealt

    def spy_assign_blocks(df, block_col, *args):
        shuffled_counts[block_col] = df.count()
        return original_assign_blocks(df, block_col, *args)

    monkeypatch.setattr(vector_search, "_dealt", spy_assign_blocks)
    vectors_df = create_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, 10, True, 16_000
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::100], rows, 10))
    assert shuffled_counts["block"] < len(rows) / 4


def test_handles_null_non_finite_ragged_and_duplicate_vectors(spark):
    rows = [(0, [1.0, -0.5]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0])]
    rows += [
        (5, [1e30, 0.0]),
        (None, [1.0, 1.0]),
        (6, []),
        (7, [0.5]),
        (7, [0.5]),
        (7, [0.25]),
    ]
    rows += [(4, [math.inf, 0.0]), (8, [-0.0001, 0.0, 9.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantize(col("embedding")))
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 6"), vectors_df, skip_own_id=True
    )
    assert_rows_equal(
        result_df, [(0, 1, 7, 1024 * 512), (0, 2, 6, 0), (0, 3, 8, -1024)]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df).count()
        == top_inner_products(single_row_df, empty_df).count()
        == 0
    )
