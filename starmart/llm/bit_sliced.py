"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

A block of rows is stored as one bitmap per attribute and bit of its quantised two's complement
values. Scores are summed in that form, 64 rows per machine word, and the top rows are selected by
scanning from the sign slice downward. Query blocks are cross joined with index blocks, and each
pair emits up to k rows per query; no block is ever broadcast or collected.

In the bit-sliced arrays, the first axis indexes slices (least significant first) and the last axis
indexes words.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.scratch import materialize
from starmart.tasks import Batches, Columns, iter_rows, map_batches

SCALE = 64
INDEX_BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 1024

# Inner products of vectors whose squared norm is below this limit fit in 64 bits.
MAX_SQUARED_LENGTH = 2.0**62

_INDEX_SCHEMA = (
    "ids binary, n_slices int, n_attributes int, longest double, slices binary"
)
_QUERY_SCHEMA = "query_ids binary, weights binary"
_HIT_SCHEMA = (
    "query_block bigint, query int, query_id bigint, vec_id bigint, score bigint"
)

# Attributes and queries are summed in batches so that the operands stay in the CPU cache.
_ATTRIBUTE_BATCH_SIZE = 32
_QUERY_BATCH_SIZE = 16
_BLOCKS_PER_TILE = 8


def build_index(
    vectors: DataFrame, scale: int = SCALE, block_rows: int = INDEX_BLOCK_ROWS
) -> DataFrame:
    """Index ``(vec_id, embedding)`` rows as ``floor(scale * x)``: one row per block, no shuffle.

    A row is skipped if its id or vector is null, a component is null or not finite, or its norm is
    large enough to overflow a score. Shorter vectors are zero-padded, duplicates are kept, and other
    columns are ignored. The index is materialized eagerly so it can be reused across searches.
    """

    def build_index_blocks(batches: Batches) -> Iterator[Columns]:
        for ids, values in _iter_quantised_blocks(batches, scale, block_rows):
            n_slices = int(np.abs(values).max()).bit_length() + 1
            slices = np.stack(
                [_pack_bitmaps(values.T >> bit & 1) for bit in range(n_slices)]
            )
            yield {
                "ids": [ids.tobytes()],
                "n_slices": [n_slices],
                "n_attributes": [values.shape[1]],
                "longest": [_max_norm(values)],
                "slices": [slices.tobytes()],
            }

    return materialize(
        map_batches(_select_vector_columns(vectors), build_index_blocks, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    block_rows: int = QUERY_BLOCK_ROWS,
    exclude_own: bool = True,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query as ``query_id, rank, vec_id, score``.

    Queries are ``(vec_id, embedding)`` rows that follow the rules of :func:`build_index`, and each
    is searched independently. Ties are broken by ascending ``vec_id``. With ``exclude_own``, rows
    with the same id as the query are excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def build_query_blocks(batches: Batches) -> Iterator[Columns]:
        for ids, weights in _iter_quantised_blocks(batches, scale, block_rows):
            yield {"query_ids": [ids.tobytes()], "weights": [weights.tobytes()]}

    def search_blocks(batches: Batches) -> Iterator[Columns]:
        return (_search_block(pair, k, exclude_own) for pair in iter_rows(batches))

    query_vectors = _select_vector_columns(queries)
    query_vectors = query_vectors.repartition(
        max(1, -(-query_vectors.count() // block_rows))
    )
    query_blocks = map_batches(query_vectors, build_query_blocks, _QUERY_SCHEMA)
    query_blocks = materialize(
        query_blocks.withColumn("query_block", F.monotonically_increasing_id())
    )
    hits = map_batches(
        _cross_join_blocks(index, query_blocks), search_blocks, _HIT_SCHEMA
    )
    rank_window = Window.partitionBy("query_block", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    top_hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _cross_join_blocks(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Cross join index and query blocks over a grid of tiles, with a few blocks per task."""
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_rows, n_cols = (
        max(1, -(-df.count() // _BLOCKS_PER_TILE)) for df in (index, queries)
    )
    grid = {"tile_row": max(n_rows, -(-parallelism // n_cols)), "tile_column": n_cols}

    def assign_tiles(
        blocks: DataFrame, id_col: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return blocks.selectExpr(
            "*",
            f"pmod(xxhash64({id_col}), {grid[hash_axis]}) AS {hash_axis}",
            f"explode(sequence(0L, {grid[replicate_axis] - 1})) AS {replicate_axis}",
        ).repartition(grid[hash_axis] * grid[replicate_axis], *grid)

    tiled_queries = assign_tiles(
        queries, "query_block", "tile_column", "tile_row"
    ).hint("shuffle_hash")
    return assign_tiles(index, "ids", "tile_row", "tile_column").join(
        tiled_queries, list(grid)
    )


def _select_vector_columns(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding::array<double> AS embedding"
    )
    return typed_df.dropna()


def _iter_quantised_blocks(
    batches: Iterable[pa.RecordBatch], scale: int, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and quantised vectors of valid rows in blocks, each sorted by id."""
    for batch in batches:
        for chunk in ragged.balanced_slices(np.ones(len(batch), int), block_rows):
            ids = batch["vec_id"][chunk].to_numpy()
            embeddings = batch["embedding"][chunk]
            sizes = embeddings.value_lengths().to_numpy()
            values = np.zeros((len(ids), max(1, sizes.max())))
            value_mask = np.arange(values.shape[1]) < sizes[:, None]
            with np.errstate(over="ignore", invalid="ignore"):
                values[value_mask] = np.floor(
                    scale * embeddings.flatten().to_numpy(zero_copy_only=False)
                )
                valid_indices = np.flatnonzero(
                    np.square(values).sum(axis=1) < MAX_SQUARED_LENGTH
                )
            if len(valid_indices):
                order = valid_indices[np.argsort(ids[valid_indices], kind="stable")]
                yield ids[order], values[order].astype(np.int64)


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors, axis=1).max())


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits.astype(bool), axis=1, bitorder="little")
    padded = np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
    return np.ascontiguousarray(padded).view(np.uint64)


def _members(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, in ascending order."""
    return np.nonzero(
        np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
    )


def _search_block(pair: dict, k: int, exclude_own: bool) -> Columns:
    ids, query_ids = (
        np.frombuffer(pair[name], np.int64) for name in ("ids", "query_ids")
    )
    shape = pair["n_slices"], pair["n_attributes"], -1
    attributes = np.frombuffer(pair["slices"], np.uint64).reshape(shape)
    weights = np.frombuffer(pair["weights"], np.int64).reshape(len(query_ids), -1)

    # Scores are bounded by the product of the norms (Cauchy-Schwarz), so intermediate overflow is safe.
    bit_width = min(
        64, int(pair["longest"] * _max_norm(weights) * (1 + 1e-9) + 1).bit_length() + 1
    )
    scores = _weighted_sum(attributes, weights, bit_width)
    candidates = _pack_bitmaps((query_ids[:, None] != ids) | (not exclude_own))
    query_idx, row_idx = _select_top_k(scores, candidates, k)

    bits = (
        scores[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    ).astype(np.int64)
    place_values = np.array(
        [*(1 << bit for bit in range(bit_width - 1)), -(1 << (bit_width - 1))], np.int64
    )
    return {
        "query_block": np.full(len(query_idx), pair["query_block"]),
        "query": query_idx,
        "query_id": query_ids[query_idx],
        "vec_id": ids[row_idx],
        "score": place_values @ bits,
    }


def _weighted_sum(
    attributes: np.ndarray, weights: np.ndarray, bit_width: int
) -> np.ndarray:
    """Compute the bit-sliced weighted sum of the attributes for each query.

    Quantised queries have few distinct weights, so each multiple of an attribute is computed once.
    """
    n_shared_attributes = min(attributes.shape[1], weights.shape[1])
    sign_extended = np.minimum(np.arange(bit_width), len(attributes) - 1)
    scores = np.zeros((bit_width, len(weights), attributes.shape[2]), np.uint64)
    for attribute_start in range(0, n_shared_attributes, _ATTRIBUTE_BATCH_SIZE):
        products = []
        for attribute in range(
            attribute_start,
            min(n_shared_attributes, attribute_start + _ATTRIBUTE_BATCH_SIZE),
        ):
            factors, factor_idx = np.unique(weights[:, attribute], return_inverse=True)
            products.append(
                (
                    _compute_multiples(attributes[sign_extended, attribute], factors),
                    factor_idx,
                )
            )
        for query_start in range(0, len(weights), _QUERY_BATCH_SIZE):
            query_batch = slice(query_start, query_start + _QUERY_BATCH_SIZE)
            terms = (
                multiples.take(factor_idx[query_batch], axis=1)
                for multiples, factor_idx in products
            )
            scores[:, query_batch] = _carry_save_add(
                chain([scores[:, query_batch]], terms)
            )
    return scores


def _compute_multiples(slices: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a bit-sliced attribute by each factor using shift-and-add."""

    def compute_partial_product(bit: int) -> np.ndarray:
        term = np.zeros((len(slices), len(factors), slices.shape[1]), np.uint64)
        term[bit:, (factors >> bit & 1).astype(bool)] = slices[
            : len(slices) - bit, None
        ]
        return term

    return _carry_save_add(map(compute_partial_product, range(len(slices))))


def _carry_save_add(terms: Iterator[np.ndarray]) -> np.ndarray:
    """Sum bit-sliced numbers using carry-save addition and a single final ripple-carry pass."""
    total = next(terms).copy()
    carries = np.zeros_like(total)
    for term in terms:
        half_sum = total ^ carries
        total &= carries
        np.bitwise_or(total[:-1], half_sum[:-1] & term[:-1], out=carries[1:])
        np.bitwise_xor(half_sum, term, out=total)
    ripple_carry = np.zeros_like(total[0])
    for bits, saved_carry in zip(total, carries, strict=True):
        half_sum = bits ^ saved_carry
        bits[...], ripple_carry = half_sum ^ ripple_carry, (bits & saved_carry) | (
            half_sum & ripple_carry
        )
    return total


def _select_top_k(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` candidates.

    Slices are scanned from most to least significant, tracking rows ``confirmed`` in the top k and
    rows still ``tied`` with the k-th. Rows tied after the last slice have equal scores and fill the
    remaining slots in row order.
    """
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for higher_mask in chain([~scores[-1]], scores[-2::-1]):
        tentative = confirmed | (tied & higher_mask)
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, tentative)
        tied = tied & np.where(exceeds_k, higher_mask, ~higher_mask)
    remaining_slots = k - np.bitwise_count(confirmed).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = _members(tied)
    is_selected = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < remaining_slots[query_idx]
    )
    confirmed_query_idx, confirmed_row_idx = _members(confirmed)
    return np.append(confirmed_query_idx, query_idx[is_selected]), np.append(
        confirmed_row_idx, row_idx[is_selected]
    )
