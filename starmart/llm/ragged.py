"""Ragged arrays: variable-length segments in one flat array, as in Arrow strings and lists.

Segment ``i`` of an array is ``array[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and value offsets for a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one segment."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into the fewest slices of similar total size that average at most ``limit``.

    A slice may exceed the limit, but by less than the size of its last element.
    """
    offsets = offsets_from_sizes(np.maximum(sizes, 1))
    target_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)
    split_points = np.unique(np.searchsorted(offsets, target_offsets)).tolist()
    return map(slice, split_points, split_points[1:])
