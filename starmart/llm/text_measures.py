"""Lazily computed text statistics for a batch of documents."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm import ragged
from starmart.llm.words import split_lines, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


class Measures:
    """Text statistics as arrays with one integer per text. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self._texts = texts

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the measures of the texts selected by ``mask``, reusing cached words and counts."""
        if mask.all():
            return self
        subset = Measures(self._texts.filter(mask))
        cached = vars(self).items()
        vars(subset).update(
            (name, value[mask]) for name, value in cached if name[0] != "_"
        )
        if "_words" in vars(self):
            words, offsets = self._words
            sizes = np.diff(offsets)
            subset._words = words.filter(
                np.repeat(mask, sizes)
            ), ragged.offsets_from_sizes(sizes[mask])
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words[1])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return _sum_per_text(pc.utf8_length(self._words[0]), self._words[1])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        data, offsets = ragged.to_bytes(self._texts)
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
        )
        return np.diff(np.searchsorted(positions, offsets))

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing at least one letter."""
        return _sum_per_text(
            pc.match_substring_regex(self._words[0], r"\pL"), self._words[1]
        )

    @cached_property
    def n_capital_words(self) -> np.ndarray:
        """Number of words with at least one uppercase letter and no lowercase letters."""
        return _sum_per_text(pc.utf8_is_upper(self._words[0]), self._words[1])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words in n-grams of size :data:`REPEAT_WINDOW` that repeat within the text."""
        words, offsets = self._words
        text_ids = ragged.segment_ids(offsets)
        word_ids = words.dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(
            np.arange(len(word_ids)) + REPEAT_WINDOW <= offsets[text_ids + 1]
        )
        # An n-gram can repeat only if its prefix does, so each iteration prunes the candidates.
        ngram_ids = text_ids[starts]
        for position in range(REPEAT_WINDOW):
            ngram_ids = pd.factorize(
                ngram_ids * len(word_ids) + word_ids[starts + position]
            )[0]
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        is_covered = np.zeros(len(word_ids), bool)
        is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return ragged.segment_sums(is_covered, offsets)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.diff(self._lines[1])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the same text."""
        return ragged.segment_sums(self._is_dup_line, self._lines[1])

    @cached_property
    def dup_line_chars(self) -> np.ndarray:
        """Total length of the duplicate lines, in code points."""
        lines, offsets = self._lines
        return ragged.segment_sums(
            self._is_dup_line * pc.utf8_length(lines).to_numpy(), offsets
        )

    @cached_property
    def n_ellipsis_lines(self) -> np.ndarray:
        """Number of lines ending with an ellipsis."""
        ends_with_ellipsis = pc.match_substring_regex(self._lines[0], r"(\.\.\.|…)\s*$")
        return _sum_per_text(ends_with_ellipsis, self._lines[1])

    @cached_property
    def _words(self) -> tuple[pa.Array, np.ndarray]:
        return split_words(self._texts)

    @cached_property
    def _lines(self) -> tuple[pa.Array, np.ndarray]:
        lines, offsets = split_lines(self._texts)
        has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        return lines.filter(has_word), ragged.offsets_from_sizes(has_word)[offsets]

    @cached_property
    def _is_dup_line(self) -> np.ndarray:
        lines, offsets = self._lines
        line_keys = (
            ragged.segment_ids(offsets) * len(lines)
            + lines.dictionary_encode().indices.to_numpy()
        )
        return pd.Index(line_keys).duplicated()


def _sum_per_text(counts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    return ragged.segment_sums(counts.to_numpy(zero_copy_only=False), offsets)
