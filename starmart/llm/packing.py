"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Each piece is assigned to the open sequence with the tightest fit among those
with enough capacity in all three.

A piece's demand depends only on its length, so packing is planned on the length histogram, one run
of identically filled sequences at a time (following Krell et al., 2021). This packs the entire
corpus globally, with a plan whose size depends only on the sequence length. Spark assigns each
piece a row number, which maps to a slot in the plan.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import isqrt
from pathlib import Path
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import resident, rebatch_by_text_size, sanitized_text
from starmart.llm.token_ids import DocumentEncoder
from starmart.operators.frames import create_literal_df, named_columns, temp_column_name
from starmart.operators.numbering import with_global_row_number
from starmart.scratch import materialize
from starmart.tasks import Batches, Columns, map_batches

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` defaults to the cost of a single full-length piece."""

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None

    def __post_init__(self):
        if self.vector.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def vector(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.vector[2]))


@dataclass(frozen=True)
class FitHeuristic:
    """Best-fit scoring on normalized capacities, with weights for tokens, documents and attention.

    ``norm`` picks the sequence whose residual capacity has the smallest norm after placement.
    ``dot`` picks the one whose residual capacity has the smallest dot product with the demand.
    """

    rule: Literal["norm", "dot"] = "dot"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.rule not in ("norm", "dot") or min(self.weights) < 0:
            raise ValueError("a fit is 'norm' or 'dot', with weights of 0 or more")

    def slack(self, residual: np.ndarray, demand: np.ndarray) -> np.ndarray:
        terms = (residual - demand) ** 2 if self.rule == "norm" else residual * demand
        return (terms * self.weights).sum(axis=-1)


class Slots(NamedTuple):
    """``count`` sequences from ``first_sequence``, each assigned ``copies`` equal-length pieces."""

    length: int
    first_number: int
    first_sequence: int
    count: int
    copies: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds a sequence's capacity.

    Returns ``doc_id, piece, start, length, ids``. All pieces except a document's first have the
    maximum length. Null or empty text yields one piece containing only ``eos_id``. Every row is a
    separate document regardless of its id. Other columns are ignored.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()
    max_length = capacity.longest_piece

    def generate_pieces(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = resident(DocumentEncoder, tokenizer_bytes, eos_id)(
                batch["text"]
            )
            counts = -(-np.diff(offsets) // max_length)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = ragged.concat_ranges(0, counts)
            piece_offsets = np.append(
                0, offsets[row + 1] - (counts[row] - 1 - piece) * max_length
            )
            yield {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece,
                "start": piece_offsets[:-1] - offsets[row],
                "length": np.diff(piece_offsets),
                "ids": ragged.to_binary(ids, piece_offsets),
            }

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    return map_batches(texts, generate_pieces, _PIECE_SCHEMA)


def place(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    fit: FitHeuristic = FitHeuristic(),
) -> DataFrame:
    """Add zero-based, gapless ``sequence_id`` and ``offset`` to :func:`tokenize_and_split` rows.

    Equal-length pieces are placed in ``doc_id``, ``piece`` order, and ties between sequences go to
    the oldest. Duplicate rows are placed separately. Other columns are preserved but excluded from
    the sort.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = temp_column_name(pieces, "row")
    indexed = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    valid_length_expr = (
        f"IF(length BETWEEN 1 AND {capacity.longest_piece}, length, NULL)"
    )
    histogram = dict(indexed.groupBy(F.expr(valid_length_expr)).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have 1 to {capacity.longest_piece} tokens")

    slot_schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    slots = create_literal_df(
        pieces.sparkSession, plan_packing(histogram, capacity, fit), slot_schema
    )
    numbered = with_global_row_number(
        indexed.select(row_id_col, "length", "doc_id", "piece"),
        [F.desc("length"), "doc_id", "piece", row_id_col],
        "number",
    )
    assignments = (
        numbered.join(F.broadcast(slots), "length")
        .withColumn("slot", F.expr("number - first_number"))
        .filter("slot >= 0 AND slot < count * copies")
        .selectExpr(
            row_id_col,
            "first_sequence + slot DIV copies AS sequence_id",
            "first_offset + slot % copies * length AS offset",
        )
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Build one row per sequence: ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, length)))"
    sequences = placed.groupBy("sequence_id").agg(
        *named_columns(
            ids="listagg(ids) WITHIN GROUP (ORDER BY offset)", parts=parts_expr
        )
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def plan_packing(
    histogram: Mapping[int, int], capacity: SequenceCapacity, fit: FitHeuristic
) -> list[Slots]:
    """Run best-fit decreasing on ``histogram[length]`` pieces of each length, numbered from 1.

    Placing a piece makes a sequence a tighter fit, so it keeps receiving equal-length pieces until
    it is full, followed by the other sequences in its run. Each length adds at most two runs, so
    there are at most twice as many runs as lengths, each with one slot per length it holds.
    """
    limits = capacity.vector
    # Per run: first sequence, sequence count and residual capacity. The last run is never exhausted.
    runs = np.array([[0, sum(histogram.values()) + 1, *limits]])
    slots, number = [], 1
    for length, remaining in sorted(histogram.items(), reverse=True):
        demand = np.array([length, 1, length**2])
        while remaining:
            residuals = runs[:, 2:]
            slack = fit.slack(residuals / limits, demand / limits)
            best = np.where((residuals >= demand).all(axis=1), slack, np.inf).argmin()
            (start, run_size), residual = runs[best, :2].tolist(), residuals[best]
            copies = min(remaining, int((residual // demand).min()))
            count = min(run_size, remaining // copies)
            slots.append(
                Slots(
                    length, number, start, count, copies, int(limits[0] - residual[0])
                )
            )
            updated_run = [start, count, *(residual - copies * demand)]
            unchanged = (
                [[start + count, run_size - count, *residual]]
                if count < run_size
                else []
            )
            runs = np.vstack([runs[:best], updated_run, *unchanged, runs[best + 1 :]])
            number = number + count * copies
            remaining = remaining - count * copies
    return slots
