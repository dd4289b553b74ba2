"""Tests for exact top-k search against a brute-force reference."""

import math
import random

import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows
from tillroll.llm import queries
from tillroll.llm.search import find_top_k_matches


def create_vectors_df(spark, rows, element_type="long"):
    return create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-math.sumprod(query, vector), n)
            for n, vector in candidate_rows
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "largest", [1, 100, 2**29], ids=["ties", "plain", "beyond doubles"]
)
@pytest.mark.parametrize(
    "grid", [{}, {"tile_values": 60, "fan_in": 3}], ids=["flat", "deep"]
)
def test_top_k_matches_brute_force(spark, largest, grid):
    rng = random.Random(largest)
    candidate_rows = [
        (n, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(-20, 200)
    ]
    query_rows = candidate_rows[::5]
    candidates_df = with_conflicting_columns(
        create_vectors_df(spark, candidate_rows), "tile asks score rank col"
    )
    matches_df = find_top_k_matches(
        create_vectors_df(spark, query_rows), candidates_df, 5, **grid
    )
    assert_same_rows(matches_df, brute_force_top_k(query_rows, candidate_rows, 5))
    assert "Cartesian" not in get_physical_plan(
        matches_df
    ) and "Broadcast" not in get_physical_plan(matches_df)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 0.0]),
        (4, [1.0, 1.0]),
        (None, [9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, *rows, *enumerate(invalid_vectors, start=10)], "float"
    )
    matches_df = find_top_k_matches(
        vectors_df.filter("vec_id IN (1, 10, 11, 12, 13)"),
        vectors_df,
        9,
        exclude_own=False,
    )
    assert_same_rows(
        matches_df, [(1, 1, 1, 5.0), (1, 2, 4, 3.0), (1, 3, 2, 0.5), (1, 4, 3, 0.0)]
    )


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [2**62, 1]), (1, [2**62, 0]), (2, [-(2**62), 0]), (3, [0, 7])]
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 3, 7), (0, 3, 2, -(2**63))]
    assert_same_rows(
        find_top_k_matches(vectors_df.filter("vec_id = 0"), vectors_df, 5), expected
    )


def test_returns_no_matches_without_queries_or_candidates(spark):
    single_df = create_vectors_df(spark, [(0, [1])])
    empty_df = create_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ]:
        assert collect_rows(find_top_k_matches(queries_df, candidates_df, 5)) == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = run_corpus_sql(data_dir, queries.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)
