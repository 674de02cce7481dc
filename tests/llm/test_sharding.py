"""Tests that only oversized hash buckets are split and that shards respect the size limit."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest

from starmart.llm import sharding
from starmart.llm.sharding import assign_shards, write_shards
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_documents
from tests.support import sort_rows, collect_sorted_rows

HASH_ADDRESS_EXPR = (
    "lpad(bin(shiftrightunsigned(xxhash64(doc_id, n_bytes), 2)), 62, '0') AS address"
)


def documents(count: int) -> list[tuple]:
    rng = Random(3)
    return [(n, "x" * int(rng.expovariate(1 / 150))) for n in range(count)]


def split_recursively(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if sum(row.n_bytes for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"s{prefix}" for row in rows}
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_rows = [row for row in rows if row.address.startswith(child_prefix)]
        shards |= split_recursively(child_rows, max_bytes, child_prefix)
    return shards


@pytest.mark.parametrize("broadcast_entries", [0, sharding.BROADCAST_ENTRIES])
def test_shard_assignment_matches_recursive_bucket_splitting(
    table, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(sharding, "BROADCAST_ENTRIES", broadcast_entries)
    rows = (
        assign_shards(table(DOCUMENTS_SCHEMA, documents(400)), 500)
        .selectExpr("*", HASH_ADDRESS_EXPR)
        .collect()
    )
    assert {row.doc_id: row.shard for row in rows} == split_recursively(rows, 500)
    assert len(rows) == 400 and len({row.depth for row in rows}) > 4


def test_corpus_growth_moves_rows_only_to_descendant_shards(table):
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(table(DOCUMENTS_SCHEMA, documents(n)), 5000)[
                    ["doc_id", "shard"]
                ]
            )
        )
        for n in (240, 290)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 200


def test_rows_with_identical_hashes_fill_overflow_pages(
    table, with_clashes, many_partitions
):
    rows = [*documents(30), *[(7, "a copy")] * 1000, *[(None, "x" * 900)] * 2]
    assigned = assign_shards(with_clashes(table(DOCUMENTS_SCHEMA, rows)), 800).collect()
    assert sort_rows((row.doc_id, row.text) for row in assigned) == sort_rows(rows)
    sizes = Counter()
    counts = Counter(row.shard for row in assigned)
    for row in assigned:
        sizes[row.shard] += row.n_bytes
    assert all(
        counts[r.shard] == 1 if r.oversized else sizes[r.shard] <= 800 for r in assigned
    )
    assert len({row.shard for row in assigned if row.text == "a copy"}) == 8


def test_edge_case_documents_are_written_once_with_one_file_per_shard(
    odd_docs, tmp_path
):
    written = write_shards(
        assign_shards(odd_docs, 30_000), str(tmp_path / "shards")
    ).collect()
    assert sort_rows(
        (r.doc_id, r.text, r.n_bytes, r["_address"]) for r in written
    ) == sort_rows(
        (doc_id, text, len((text or "").encode()), "extra")
        for doc_id, text in edge_case_documents()
    )
    assert [row.doc_id for row in written if row.oversized] == [4]
    file_counts = Counter(
        file.parent.name for file in Path(tmp_path).rglob("*.parquet")
    )
    assert file_counts == {f"shard={row.shard}": 1 for row in written}


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert (
        write_shards(assign_shards(no_docs), str(tmp_path / "shards")).collect() == []
    )
