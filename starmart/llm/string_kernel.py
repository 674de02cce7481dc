"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a small set of landmarks.

Similarity is based on shared three-character subsequences, with word boundaries counted as
characters. A subsequence's weight is multiplied by :data:`DECAY` for every character it skips, so
an inserted character weakens a match but does not break it. Subsequences that skip more than
:data:`MAX_GAP` characters are excluded, which keeps the cost linear in word length.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import ragged

DECAY = 0.7
MAX_GAP = 2

_CODE_POINT_BITS = 21
_WORD_BOUNDARY = " "


class Landmarks:
    """Inverted index from subsequences to the landmark words that contain them."""

    def __init__(self, words: pa.Array):
        self._count = len(words)
        word_ids, subsequences, weights = _unit_vectors(words)
        order = np.argsort(subsequences, kind="stable")
        uniques, counts = np.unique(subsequences, return_counts=True)
        self._subsequences = pd.Index(uniques)
        self._bounds = ragged.offsets_from_sizes(counts)
        self._landmark = word_ids[order]
        self._weight = weights[order]

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the normalised ``(word, landmark)`` kernel matrix, with values from 0 to 1."""
        word_ids, subsequences, weights = _unit_vectors(words)
        indices = self._subsequences.get_indexer(subsequences)
        word_ids, weights, indices = (
            values[indices >= 0] for values in (word_ids, weights, indices)
        )
        landmark_counts = np.diff(self._bounds)[indices]
        postings = ragged.concat_ranges(self._bounds[indices], landmark_counts)
        flat_indices = (
            np.repeat(word_ids * self._count, landmark_counts)
            + self._landmark[postings]
        )
        products = np.repeat(weights, landmark_counts) * self._weight[postings]
        shape = len(words), self._count
        return np.bincount(flat_indices, products, np.prod(shape)).reshape(shape)


def _unit_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse feature vectors as ``(word id, subsequence, weight)`` arrays."""
    padded = "".join(
        f"{_WORD_BOUNDARY}{word}{_WORD_BOUNDARY}" for word in words.to_pylist()
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
    offsets = ragged.offsets_from_sizes(
        pc.utf8_length(words).to_numpy() + 2 * len(_WORD_BOUNDARY)
    )
    char_to_word = ragged.segment_ids(offsets)
    chars_remaining = offsets[char_to_word + 1] - np.arange(len(code_points))

    skipgrams = []
    for second, third in combinations(range(1, MAX_GAP + 3), 2):
        starts = np.flatnonzero(chars_remaining > third)
        bigrams = code_points[starts] << _CODE_POINT_BITS | code_points[starts + second]
        trigrams = bigrams << _CODE_POINT_BITS | code_points[starts + third]
        skipgrams.append(
            (char_to_word[starts], trigrams, np.full(len(starts), DECAY ** (third - 2)))
        )
    word_ids, trigrams, weights = map(np.concatenate, zip(*skipgrams, strict=True))

    codes, subsequences = pd.factorize(trigrams)
    entry_ids, entry_keys = pd.factorize(codes * len(words) + word_ids)
    codes, word_ids = np.divmod(entry_keys, max(1, len(words)))
    weights = np.bincount(entry_ids, weights)
    return (
        word_ids,
        subsequences[codes],
        weights / np.sqrt(np.bincount(word_ids, np.square(weights)))[word_ids],
    )
