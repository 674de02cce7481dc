"""Split batches of texts into words and lines, and cache per-word results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import ragged
from starmart.llm.batches import slice_by_bytes

MAX_CACHE_BYTES = 24 * 2**20

_COMPUTE_BATCH_BYTES = 2**15


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    flat = tokens.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return (
        flat.filter(is_word),
        ragged.offsets_from_sizes(is_word)[tokens.offsets.to_numpy()],
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on newlines and return the flattened lines with per-text offsets."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.offsets.to_numpy()


class MemoizedFunction:
    """Wraps a vectorized string function and caches its result for each distinct string.

    Words repeat often in natural language, so caching saves most of the work. When the cache
    exceeds ``max_bytes``, all entries not used by the latest call are evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.string())
        self._results = compute(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        unique_keys = encoded.dictionary.cast(pa.string())
        hits = pc.index_in(self._keys, unique_keys)
        cache_indices = np.full(len(unique_keys), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        is_miss = cache_indices < 0
        new_keys = unique_keys.filter(is_miss)
        cache_indices[is_miss] = len(self._keys) + np.arange(len(new_keys))
        new_results = [
            self._compute(new_keys[batch])
            for batch in slice_by_bytes(new_keys, _COMPUTE_BATCH_BYTES)
        ]
        cache = pa.concat_arrays([self._keys, new_keys]), pa.concat_arrays(
            [self._results, *new_results]
        )

        results = cache[1].take(cache_indices)
        within_limit = sum(array.nbytes for array in cache) <= self._max_bytes
        self._keys, self._results = cache if within_limit else (unique_keys, results)
        return results.take(encoded.indices)
