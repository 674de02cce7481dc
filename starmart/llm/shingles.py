"""Build the word shingle set of each distinct text, ordered by ascending document frequency.

Most shingles occur in only one text and can never match, so they are counted but not stored. To
find the rest, distinct texts are hash-partitioned into blocks. Each block sends packed partial
counts to the shingles' hash buckets, which return the shared shingles and their document
frequencies. This limits skew: even a very common shingle costs its bucket one entry per block.

Shingles are identified by a 64-bit hash but counted under a shorter key, so collisions may inflate
a count. That can change the ordering, which stays consistent across texts, but never set contents.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm import ragged
from starmart.llm.batches import release_memory, sanitized_text
from starmart.llm.words import split_words
from starmart.tasks import Batches, Columns, to_pyarrow_schema, map_batches

BLOCK_BYTES = 3 * 2**20
BLOCKS_PER_BUCKET = 3

_DEDUP_CACHE_SIZE = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COUNT_SCHEMA = "bucket bigint, block bigint, marks binary, counts binary"
_SET_SCHEMA = "node bigint, digest binary, n_shingles bigint, shared array<bigint>"


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's text, truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(sanitized_text(), 256)), 1, 16).alias("digest")


def build_ordered_shingle_sets(
    docs: DataFrame, text_bytes: int, width: int
) -> DataFrame:
    """Return a ``node`` id, ``digest``, ``n_shingles`` and ``shared`` shingles per distinct text.

    ``shared`` is the suffix of the shingle set in ascending frequency order. ``text_bytes`` is the
    total text size, used to choose the number of blocks.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(2 * parallelism, -(-text_bytes // BLOCK_BYTES))
    n_buckets = max(2 * parallelism, n_blocks // BLOCKS_PER_BUCKET)
    count_schema = to_pyarrow_schema(_COUNT_SCHEMA)
    set_schema = to_pyarrow_schema(_SET_SCHEMA)

    def count_block(texts: pa.Table) -> pa.Table:
        return _to_arrow_table(
            _count_block_shingles(texts, width, n_buckets), count_schema
        )

    def aggregate_bucket(counts: pa.Table) -> pa.Table:
        shared_counts = _to_arrow_table(_aggregate_bucket_counts(counts), count_schema)
        return shared_counts.filter(
            pc.greater(pc.binary_length(shared_counts["marks"]), 0)
        )

    def order_block(texts: pa.Table, totals: pa.Table) -> pa.Table:
        return _to_arrow_table(
            _order_by_frequency(texts, totals, width, n_buckets), set_schema
        )

    texts = (
        map_batches(
            docs.select(text_digest(), sanitized_text()),
            _unseen,
            "digest binary, text string",
        )
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
        .repartition(n_buckets, "block")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY block, digest ORDER BY digest) AS copy",
        )
        .where("copy = 1")
        .drop("copy")
    )
    counts = texts.groupBy("block").applyInArrow(count_block, _COUNT_SCHEMA)
    by_bucket = counts.repartition(n_buckets, "bucket").groupBy("bucket")
    totals = by_bucket.applyInArrow(aggregate_bucket, _COUNT_SCHEMA).repartition(
        n_buckets, "block"
    )
    cogrouped = texts.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(order_block, _SET_SCHEMA)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    # Zero-pad the end of each text so that a short text still fills one shingle.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = ragged.concat_ranges(
        offsets[:-1] + (width - 1) * np.arange(len(word_counts)), shingle_counts
    )
    window_hashes = np.zeros(max(0, len(padded) - width + 1), np.uint64)
    for i in range(width):
        window_hashes += padded[i : i + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 29

    shingles = window_hashes[starts]
    offsets = ragged.offsets_from_sizes(shingle_counts)
    for segment in np.split(shingles, offsets[1:-1]):
        segment.sort()
    is_first = np.append(shingles != np.roll(shingles, 1), True)
    is_first[offsets] = True
    return shingles[is_first[:-1]], ragged.offsets_from_sizes(is_first[:-1])[offsets]


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    release_memory()
    return pa.table(columns, schema=schema)


def _unseen(batches: Batches) -> Iterator[Columns]:
    """Apply best-effort map-side deduplication before the shuffle, like a partial aggregate."""
    seen: set[bytes] = set()
    for batch in batches:
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        unseen = batch.take(
            np.array(
                [
                    row_by_digest[digest]
                    for digest in row_by_digest
                    if digest not in seen
                ],
                int,
            )
        )
        yield {"digest": unseen["digest"], "text": unseen["text"]}
        if len(seen) > _DEDUP_CACHE_SIZE:
            seen.clear()
        seen.update(row_by_digest)


def _counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket (high 32 bits) and fingerprint (low 32 bits) into one key."""
    return ((shingles >> 32) * np.uint64(n_buckets)) >> 32 << 32 | shingles & 0xFFFFFFFF


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = ragged.to_bytes(column.combine_chunks())
    return data.view(np.uint32), byte_offsets // 4


def _count_block_shingles(texts: pa.Table, width: int, n_buckets: int) -> Columns:
    """Count a block's shingle fingerprints (``marks``), returning one row per bucket.

    Repeated fingerprints come first, and only their counts are stored.
    """
    shingles, _ = hash_shingles(texts["text"].combine_chunks(), width)
    keys, counts = np.unique(_counter_keys(shingles, n_buckets), return_counts=True)
    order = np.argsort(keys >> 32 << 1 | (counts == 1), kind="stable")
    keys, counts = keys[order], counts[order]
    bucket_ids, sizes = np.unique(keys >> 32, return_counts=True)
    offsets = ragged.offsets_from_sizes(sizes)
    repeat_counts = counts[counts > 1].astype(np.uint32)
    return {
        "bucket": bucket_ids,
        "block": pa.repeat(texts["block"][0], len(bucket_ids)),
        "marks": ragged.to_binary(keys.astype(np.uint32), offsets),
        "counts": ragged.to_binary(
            repeat_counts, ragged.offsets_from_sizes(counts > 1)[offsets]
        ),
    }


def _aggregate_bucket_counts(partials: pa.Table) -> Columns:
    """Return the input rows with only their shared fingerprints, each with its corpus-wide count."""
    (fingerprints, offsets), (repeat_counts, repeat_offsets) = map(
        _unpack_uint32, (partials["marks"], partials["counts"])
    )
    counts = np.ones(len(fingerprints))
    counts[ragged.concat_ranges(offsets[:-1], np.diff(repeat_offsets))] = repeat_counts
    codes = pd.factorize(fingerprints)[0]
    totals = np.bincount(codes, counts).clip(max=2**32 - 1).astype(np.uint32)[codes]
    is_shared = totals > 1
    shared_offsets = ragged.offsets_from_sizes(is_shared)[offsets]
    return {
        "bucket": partials["bucket"],
        "block": partials["block"],
        "marks": ragged.to_binary(fingerprints[is_shared], shared_offsets),
        "counts": ragged.to_binary(totals[is_shared], shared_offsets),
    }


def _order_by_frequency(
    texts: pa.Table, totals: pa.Table, width: int, n_buckets: int
) -> Columns:
    texts = texts.sort_by("digest")
    shingles, offsets = hash_shingles(texts["text"].combine_chunks(), width)
    (fingerprints, fingerprint_offsets), (counts, _) = map(
        _unpack_uint32, (totals["marks"], totals["counts"])
    )
    bucket_ids = np.repeat(
        totals["bucket"].to_numpy().astype(np.uint64), np.diff(fingerprint_offsets)
    )
    count_indices = pd.Index(bucket_ids << 32 | fingerprints).get_indexer(
        _counter_keys(shingles, n_buckets)
    )

    is_shared = count_indices >= 0
    shared_offsets = ragged.offsets_from_sizes(is_shared)[offsets]
    sort_keys = (
        ragged.segment_ids(shared_offsets) << 32 | counts[count_indices[is_shared]]
    )
    shared = shingles[is_shared][np.argsort(sort_keys, kind="stable")]
    return {
        "node": texts["block"].to_numpy() << 32 | np.arange(len(texts)),
        "digest": texts["digest"],
        "n_shingles": np.diff(offsets),
        "shared": pa.ListArray.from_arrays(shared_offsets, shared.view(np.int64)),
    }
