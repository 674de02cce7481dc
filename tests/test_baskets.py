"""Test frequent pairs and connected components against brute-force Python implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from starmart.operators.baskets import (
    find_frequent_pairs,
    find_spanning_edges,
    with_degrees,
)
from starmart.operators.components import connected_components
from tests.support import collect_sorted_rows


def generate_baskets(seed: int) -> list[set[int]]:
    """Generate many small and two large overlapping baskets, with a hot key in a third of them."""
    rng = Random(seed)
    baskets = [set(rng.sample(range(60), rng.randint(1, 4))) for _ in range(90)]
    baskets += [set(range(40, 80)), set(range(70, 100))]
    return [
        basket | {0} if basket_id % 3 == 0 else basket
        for basket_id, basket in enumerate(baskets)
    ]


def build_memberships(table, baskets):
    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(baskets)
        for member in basket
    ]
    return with_degrees(table("basket int, member int", rows))


def expected_repeated_pairs(baskets) -> dict[tuple[int, int], int]:
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return {pair: count for pair, count in counts.items() if count > 1}


def expected_components(edges) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for edge in map(set, edges):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    return sorted(
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    )


@pytest.mark.parametrize(("seed", "tile_members"), [(1, 256), (2, 3)])
def test_frequent_pairs_match_brute_force(table, seed, tile_members):
    baskets = generate_baskets(seed)
    degree = Counter(member for basket in baskets for member in basket)
    pairs = expected_repeated_pairs(baskets)
    expected = [(a, b, count, degree[a], degree[b]) for (a, b), count in pairs.items()]
    assert collect_sorted_rows(
        find_frequent_pairs(build_memberships(table, baskets), tile_members)
    ) == sorted(expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_spanning_edges_preserve_connected_components(table, seed):
    baskets = generate_baskets(seed)
    edges = collect_sorted_rows(find_spanning_edges(build_memberships(table, baskets)))
    assert expected_components(edges) == expected_components(
        expected_repeated_pairs(baskets)
    )


def test_large_basket_avoids_pair_explosion(table):
    """Enumerating every pair in the large basket would produce five billion rows."""
    num_members = 100_000
    baskets = [set(range(num_members)), *({n, n + 1} for n in range(0, num_members, 2))]
    memberships_df = build_memberships(table, baskets)
    assert (
        find_frequent_pairs(memberships_df).count()
        == find_spanning_edges(memberships_df).count()
        == num_members // 2
    )


def test_connected_components_handles_chain_star_self_loop_and_reversed_edges(table):
    chain = Random(5).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(30)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    assert collect_sorted_rows(
        connected_components(table("a int, b int", edges))
    ) == expected_components(edges)
