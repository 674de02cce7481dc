"""Test that bit-sliced search returns exactly the same rows as brute-force dot-product search."""

from math import floor, inf, nan
from random import Random

import pytest

from starmart.llm.bit_sliced import build_index, search
from tests.support import sort_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(rows: list, queries: list, k: int) -> list[tuple]:
    def quantized_dot(left, right) -> int:
        return sum(
            floor(64 * x) * floor(64 * y) for x, y in zip(left, right, strict=False)
        )

    neighbours = []
    for query_id, query in queries:
        top_k = sorted(
            (-quantized_dot(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sort_rows(neighbours)


@pytest.mark.parametrize(("spread", "width"), [(0.02, 3), (1, 40), (1e7, 5)])
def test_top_k_matches_brute_force_including_ties_and_large_scores(
    table, spread, width
):
    rng = Random(width)
    ids = rng.sample(range(-500, 500), 300)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(width)]) for vec_id in ids
    ]
    index = build_index(table(VECTORS_SCHEMA, rows).coalesce(2), block_rows=70)
    result_df = search(index, table(VECTORS_SCHEMA, rows[:45]), k=9, block_rows=20)
    assert collect_sorted_rows(result_df) == brute_force_neighbours(rows, rows[:45], 9)


def test_skips_invalid_vectors_and_keeps_duplicates(table, with_clashes):
    valid_rows = [
        (1, [1.0, -1.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-2.0, 0.0, 3.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan]),
        (8, [inf]),
        (9, [1e300]),
        (None, [1.0]),
    ]
    vectors = with_clashes(table(VECTORS_SCHEMA, valid_rows + invalid_rows)).coalesce(3)
    assert collect_sorted_rows(
        search(build_index(vectors), vectors, k=20)
    ) == brute_force_neighbours(valid_rows, valid_rows, 20)


def test_returns_self_match_when_exclude_own_is_false(table):
    vectors = table(VECTORS_SCHEMA, [(1, [1.0]), (2, [0.5])])
    result_df = search(
        build_index(vectors), vectors.filter("vec_id = 1"), k=1, exclude_own=False
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 4096)]


def test_returns_empty_result_without_candidates_or_queries(table):
    single_row_df = table(VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = table(VECTORS_SCHEMA, [])
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert collect_sorted_rows(search(build_index(vectors), queries, k=3)) == []
