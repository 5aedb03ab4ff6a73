"""Tests that term-at-a-time search exactly matches a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpus import run_reference_sql, table, with_conflicting_columns
from tests.support import assert_tables_equal, get_executed_plan, to_sorted_rows
from varloom.llm.queries import nearest_embeddings
from varloom.llm.search import quantize, find_top_k_matches

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = [
            (-sum(math.floor(a) * math.floor(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(rows)


@pytest.mark.parametrize("size", [2, 1_000, 10**8])
def test_sparse_and_dense_terms_match_brute_force_across_blocks(spark, size):
    rng = random.Random(size)

    def generate_vector() -> list[float]:
        terms = range(rng.randint(0, 40))
        return [rng.uniform(-size, size) * (rng.random() < 2 / (t + 2)) for t in terms]

    duplicate_vector = generate_vector()
    vectors = {
        vec_id: duplicate_vector if vec_id % 3 == 0 else generate_vector()
        for vec_id in range(-20, 400)
    }
    vectors_df = quantize(table(spark, vectors.items(), EMBEDDINGS_SCHEMA), scale=1)
    matches_df = find_top_k_matches(
        vectors_df.where("vec_id % 4 = 0"),
        vectors_df,
        7,
        query_block=50,
        candidate_block=120,
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 4 == 0}
    assert to_sorted_rows(matches_df) == brute_force_top_k(queries, vectors, 7)
    assert "Join" not in get_executed_plan(matches_df)


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, -0.5]),
        (1, []),
        (2, [-3.0]),
        (3, [2.0, 2.0, 9.0]),
        (3, [2.0, 2.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            table(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA), "terms"
        ),
        scale=1,
    )
    vectors_df = with_conflicting_columns(vectors_df, "score", "id", "down")
    actual = to_sorted_rows(
        find_top_k_matches(
            vectors_df.where("vec_id IS NULL OR vec_id IN (0, 6)"), vectors_df, 20
        )
    )
    assert actual == [(0, 1, 1, 0), (0, 2, 3, 0), (0, 3, 3, 0), (0, 4, 2, -3)]
    assert find_top_k_matches(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert find_top_k_matches(vectors_df.limit(0), vectors_df, 5).count() == 0


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(nearest_embeddings, sample_dir, "embeddings")
    assert_tables_equal(nearest_embeddings(spark, sample_dir), expected)
