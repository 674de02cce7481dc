"""Tests that histogram-based packing matches sequential best-fit and respects capacity limits."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from starmart.llm.packing import (
    SequenceCapacity,
    FitHeuristic,
    assemble_sequences,
    tokenize_and_split,
    place,
    plan_packing,
)
from tests.llm.support import ids_of, edge_case_documents
from tests.support import sort_rows, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_sequentially(
    lengths: list[int], capacity: SequenceCapacity, fit: FitHeuristic
) -> list[list[int]]:
    limits, sequences = capacity.vector, []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        candidates = []
        for sequence_id, sequence in enumerate(sequences):
            remaining = limits - [
                sum(sequence),
                len(sequence),
                sum(n * n for n in sequence),
            ]
            if (remaining >= demand).all():
                candidates.append(
                    (fit.slack(remaining / limits, demand / limits), sequence_id)
                )
        if candidates:
            sequences[min(candidates)[1]].append(length)
        else:
            sequences.append([length])
    return sequences


@pytest.mark.parametrize(
    "fit",
    [
        FitHeuristic(),
        FitHeuristic("norm"),
        FitHeuristic("norm", (1, 1, 1)),
        FitHeuristic("dot", (1, 2, 3)),
    ],
)
@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(64), SequenceCapacity(64, 3), SequenceCapacity(64, 8, 1100)],
)
def test_plan_matches_sequential_packing(capacity, fit):
    rng = Random(1)
    lengths = [
        min(capacity.longest_piece, 1 + int(rng.expovariate(0.06))) for _ in range(300)
    ]
    planned = defaultdict(list)
    for slots in plan_packing(Counter(lengths), capacity, fit):
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.count
        ):
            assert slots.first_offset == sum(planned[sequence_id])
            planned[sequence_id] += [slots.length] * slots.copies
    assert [planned[n] for n in range(len(planned))] == pack_sequentially(
        lengths, capacity, fit
    )


def test_plan_for_trillion_pieces_is_compact_with_low_padding():
    rng = Random(2)
    histogram = {n: int(rng.uniform(2e9, 3e9) * 0.998**n) for n in range(1, 1025)}
    slots = plan_packing(histogram, SequenceCapacity(), FitHeuristic())
    n_sequences = max(s.first_sequence + s.count for s in slots)
    assert len(slots) < 5000
    assert n_sequences * 1024 < 1.002 * sum(
        length * n for length, n in histogram.items()
    )


def test_packing_edge_case_documents_is_lossless(
    odd_docs, tokenizer_path, document_ids, many_partitions
):
    capacity = SequenceCapacity(tokens=128, documents=6, attention=100**2)
    placed_df = place(
        tokenize_and_split(odd_docs, tokenizer_path, 2, capacity), capacity
    )
    expected = []
    for doc_id, text in edge_case_documents():
        ids = document_ids(text)
        ends = range(len(ids) % 100 or 100, len(ids) + 1, 100)
        spans = enumerate(zip([0, *ends[:-1]], ends, strict=True))
        expected += [
            (doc_id, piece, start, ids[start:end]) for piece, (start, end) in spans
        ]
    pieces = placed_df.collect()
    actual = [(p.doc_id, p.piece, p.start, ids_of(p.ids)) for p in pieces]
    assert sort_rows(actual) == sort_rows(expected)

    sequences = sorted(assemble_sequences(placed_df).collect())
    assert [s.lengths for s in sequences] == pack_sequentially(
        [p.length for p in pieces], capacity, FitHeuristic()
    )
    for p in pieces:
        assert ids_of(sequences[p.sequence_id].ids)[p.offset :][: p.length] == ids_of(
            p.ids
        )


def test_place_breaks_ties_by_doc_id_and_preserves_extra_columns(table):
    rows = [(doc_id, 0, 4, "old", "mine") for doc_id in (3, 1, 1, None, 2)]
    placed_df = place(
        table(f"{PIECES_SCHEMA}, offset string, _row string", rows), SequenceCapacity(8)
    )
    assert collect_sorted_rows(
        placed_df.select("sequence_id", "offset", "doc_id", "_row")
    ) == [
        (0, 0, None, "mine"),
        (0, 4, 1, "mine"),
        (1, 0, 1, "mine"),
        (1, 4, 2, "mine"),
        (2, 0, 3, "mine"),
    ]


def test_empty_input_produces_no_sequences(no_docs, tokenizer_path):
    assert (
        assemble_sequences(
            place(tokenize_and_split(no_docs, tokenizer_path, 2))
        ).collect()
        == []
    )


def test_place_rejects_piece_exceeding_capacity(table):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        place(table(PIECES_SCHEMA, [(1, 0, 9)]), SequenceCapacity(8))
