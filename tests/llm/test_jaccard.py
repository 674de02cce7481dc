"""Tests that the filtered Jaccard join finds the same pairs and components as brute force."""

import re
from itertools import combinations
from random import Random

import pytest

from starmart.llm import jaccard
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_documents
from tests.support import sort_rows, collect_sorted_rows


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width])
        for n in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(
    rows: list, threshold_pct: int = 80, width: int = 5
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    )
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def expected_components(
    rows: list, threshold_pct: int = 80, width: int = 5
) -> list[tuple]:
    components = [{row} for row in range(len(rows))]
    for a, b, *_ in brute_force_similar_pairs(rows, threshold_pct, width):
        for row in (merged := components[a] | components[b]):
            components[row] = merged
    min_ids = (
        min((rows[r][0] for r in c if rows[r][0] is not None), default=None)
        for c in components
    )
    return sort_rows(
        (doc_id, len(shingles(text, width)), next(min_ids)) for doc_id, text in rows
    )


def generate_near_duplicate_texts(count: int) -> list[tuple]:
    """Generate chains of distinct, small-vocabulary texts by lightly editing earlier ones."""
    rng = Random(count)
    texts = [[f"w{rng.randrange(60)}" for _ in range(size)] for size in (4, 12, 30, 60)]
    while len(texts) < count:
        words = list(rng.choice(texts[-12:]))
        for _ in range(rng.randint(1, 4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = [f"w{rng.randrange(90)}"]
        if words not in texts:
            texts.append(words)
    return list(zip(rng.sample(range(1000), count), map(" ".join, texts), strict=True))


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 3)


@pytest.mark.parametrize(("percent", "width"), [(80, 1), (55, 3)])
def test_similar_pairs_match_brute_force(table, percent, width):
    rows = generate_near_duplicate_texts(250)
    pairs_df, _ = jaccard.find_similar_pairs(
        table(DOCUMENTS_SCHEMA, rows), percent / 100, width
    )
    index_pairs = brute_force_similar_pairs(rows, percent, width)
    expected = sort_rows(
        (*sorted([rows[a][0], rows[b][0]]), *sizes) for a, b, *sizes in index_pairs
    )
    assert len(expected) > 200 and collect_sorted_rows(pairs_df) == expected


def test_components_include_transitive_matches(table):
    rows = generate_near_duplicate_texts(300)
    components_df = jaccard.components(table(DOCUMENTS_SCHEMA, rows), 0.8, 2)
    assert collect_sorted_rows(components_df) == expected_components(rows, 80, 2)


def test_components_handle_edge_cases_and_exact_threshold(table, with_clashes):
    rows = [
        *edge_case_documents(),
        (900, "a b c d e f g h i"),
        (901, "A\tb  c d\ne f g h"),
        (902, "b c d e f g h i j"),
        (903, "É short"),
        (904, "é short"),
        (905, "é SHORT "),
        (None, "é short"),
    ]
    actual = collect_sorted_rows(
        jaccard.components(with_clashes(table(DOCUMENTS_SCHEMA, rows)))
    )
    assert actual == expected_components(rows)
    assert {
        (901, 4, 900),
        (902, 5, 902),
        (903, 1, 903),
        (905, 1, 904),
        (None, 1, 904),
    } <= {*actual}


@pytest.fixture
def tried(monkeypatch):
    """Record the candidate pairs submitted for verification."""
    original_verify = jaccard._Join.verified
    recorded_pairs = []

    def verify_spy(join, pairs):
        recorded_pairs.extend(pairs.collect())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._Join, "verified", verify_spy)
    return recorded_pairs


def test_large_near_duplicate_component_avoids_all_pairs_verification(table, tried):
    words = [f"w{n}" for n in range(120)]
    rows = [
        (n, " ".join([*words[: n % 120], f"own{n}", *words[n % 120 :]]))
        for n in range(600)
    ]
    sizes_df = (
        jaccard.components(table(DOCUMENTS_SCHEMA, rows))
        .groupBy("component_id")
        .count()
    )
    assert collect_sorted_rows(sizes_df) == [(0, 600)]
    assert len(set(tried)) == len(tried) < 15 * 600


def test_component_without_hub_avoids_all_pairs_verification(table, tried, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 40)
    edits = [Random(n).sample(range(40), 3) for n in range(600)]
    words = [
        [f"{n}.{w}" if w in edits[n] else str(w) for w in range(40)] for n in range(600)
    ]
    rows = list(enumerate(map(" ".join, words)))
    components_df = jaccard.components(table(DOCUMENTS_SCHEMA, rows), 0.77, width=1)
    assert collect_sorted_rows(components_df) == expected_components(rows, 77, 1)
    assert (
        len(set(tried)) == len(tried) < len(brute_force_similar_pairs(rows, 77, 1)) / 4
    )


@pytest.mark.parametrize("broadcast_rows", [0, jaccard.BROADCAST_ROWS])
def test_deduplicate_keeps_one_unchanged_row_per_component(
    table, with_clashes, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(jaccard, "BROADCAST_ROWS", broadcast_rows)
    text = " ".join(map(str, range(50)))
    expected = [
        (1, f"{text} more"),
        (4, "alone"),
        (4, "same id"),
        (5, None),
        (5, None),
        (None, "none"),
    ]
    duplicates = [(1, f"{text} more"), (2, text), (None, text), (None, "none")]
    docs = with_clashes(table(DOCUMENTS_SCHEMA, expected + duplicates))
    deduped_df = jaccard.deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        with_clashes(table(DOCUMENTS_SCHEMA, expected))
    )


def test_exact_duplicates_share_a_representative(table):
    docs = table(DOCUMENTS_SCHEMA, [(3, "a"), (2, "a"), (5, "A"), (6, "")])
    pairs_df, members_df = jaccard.find_similar_pairs(docs)
    assert collect_sorted_rows(pairs_df) == [(2, 5, 1, 1)]
    assert collect_sorted_rows(members_df) == [
        (2, 1, 2),
        (3, 1, 2),
        (5, 1, 5),
        (6, 0, 6),
    ]


def test_empty_input_produces_no_components(no_docs):
    assert collect_sorted_rows(jaccard.components(no_docs)) == []
