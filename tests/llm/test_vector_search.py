import math
import random

import numpy as np
import pytest

from chartmill.llm import vector_search
from chartmill.llm.vector_search import (
    build_approximation_file,
    to_fixed_point,
    search_top_k,
)
from chartmill.session import create_literal_df
from tests.support import assert_same_rows


def vectors(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<bigint>"
    ).repartition(3)


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    "bits, page_rows, block_values", [(6, 2048, 2**20), (1, 37, 400), (8, 3, 2**20)]
)
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, bits, page_rows, block_values
):
    rng = random.Random(0)
    embeddings = [[rng.randint(-9, 9) for _ in range(8)] for _ in range(400)]
    embeddings += [embeddings[0]] * 200 + [[0] * 8, [], [5, -5], [1] * 11]
    rows = list(
        zip(rng.sample(range(-50, 5000), len(embeddings)), embeddings, strict=True)
    )
    queries = rows[::20] + rows[-3:]
    index_df = build_approximation_file(
        vectors(spark, rows), bits=bits, page_rows=page_rows
    )
    result_df = search_top_k(
        index_df, vectors(spark, queries), 5, block_values=block_values
    )
    assert_same_rows(result_df, brute_force_top_k(rows, queries, 5))


def test_score_bounds_prune_most_candidates(spark):
    matrix = np.random.default_rng(0).integers(-100, 100, (2000, 32))
    (page,) = (
        build_approximation_file(vectors(spark, enumerate(matrix.tolist())).coalesce(1))
        .toArrow()
        .to_struct_array()
    )
    search = vector_search._TopKSearch(np.arange(20), matrix[:20], 5, skip_own=True)
    assert search.visit(vector_search._Page(page)) < 0.02 * 20 * 2000


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, -0.001]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (None, [9.0, 9.0]),
        (3, None),
    ]
    rows += [(4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [-math.inf, 1.0])]
    float_df = create_literal_df(spark, rows, "vec_id bigint, embedding array<float>")
    fixed_point_df = float_df.withColumn(
        "embedding", to_fixed_point("embedding", 256)
    ).selectExpr("*", "1 AS score", "2 AS id")
    result_df = search_top_k(
        build_approximation_file(fixed_point_df), fixed_point_df, 5
    )
    assert_same_rows(result_df, [(1, 1, 2, 32640), (1, 2, 2, 32640), (2, 1, 1, 32640)])


def test_large_scores_are_exact_and_clamped_to_int64_range(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0]), (4, [-(2**40), 0])]
    result_df = search_top_k(
        build_approximation_file(vectors(spark, rows)),
        vectors(spark, rows[:1]),
        4,
        skip_own=False,
    )
    assert_same_rows(
        result_df,
        [
            (1, 1, 3, 2**63 - 1),
            (1, 2, 2, 2**62 + 2),
            (1, 3, 1, 2**62 + 1),
            (1, 4, 4, -(2**63)),
        ],
    )


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_top_k(
            build_approximation_file(vectors_df), queries_df, 5
        ).isEmpty()
