"""Count tokens in an Arrow function that returns only the lengths.

Tokenizers slow down on long texts and use many times the input size in memory. Texts are therefore
split into segments at points that cannot change the count, and encoded in batches of similar byte
size.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm import ragged
from starmart.llm.batches import annotate, slice_by_bytes, resident
from starmart.llm.token_ids import load_tokenizer

SEGMENT_BYTES = 256
ENCODER_BATCH_BYTES = 2**18

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Normalizers and pre-tokenizers that process space-separated words independently.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "BertNormalizer"}
_WORD_SPLITTERS = {"ByteLevel", "Whitespace", "WhitespaceSplit", "BertPreTokenizer"}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    segment_bytes: int = SEGMENT_BYTES,
    batch_bytes: int = ENCODER_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` using a sentencepiece ``.model`` or a tokenizers ``.json``.

    No special tokens are added and nothing is truncated. Null or empty texts count as 0. A text is
    encoded whole if it has no safe split point or the tokenizer is not known to split on spaces.
    All rows and other columns are preserved; existing output columns are overwritten.
    """
    definition = Path(tokenizer_path).read_bytes()
    load_counter = (
        _sentencepiece_counter
        if tokenizer_path.endswith(".model")
        else _tokenizers_counter
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counter = resident(load_counter, definition)
        segments, offsets = counter.segments(texts, segment_bytes)
        lengths = np.zeros(len(segments), np.int64)
        for batch in slice_by_bytes(segments, batch_bytes):
            lengths[batch] = counter.lengths(segments[batch].to_pylist())
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": ragged.segment_sums(lengths, offsets),
        }

    return annotate(docs, count_batch, "n_bytes bigint, n_tokens bigint")


@dataclass(frozen=True)
class _TokenCounter:
    """A token-counting function and its tokenizer's whitespace handling.

    ``respects_spaces`` means the input can safely be split on spaces. ``supplies_space`` means the
    tokenizer adds a prefix space to each text.
    """

    lengths: Callable[[list[str]], list[int]]
    respects_spaces: bool
    supplies_space: bool = False

    def segments(
        self, texts: pa.Array, segment_bytes: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return the flattened segments with per-text offsets."""
        if not self.respects_spaces:
            return texts, np.arange(len(texts) + 1)
        data, offsets = ragged.to_bytes(texts)
        split_points = _find_safe_split_points(data, offsets, segment_bytes)
        if self.supplies_space:
            data = np.delete(data, split_points)
            offsets = offsets - np.searchsorted(split_points, offsets)
            split_points = split_points - np.arange(len(split_points))
        starts = np.union1d(split_points, offsets)
        return ragged.to_binary(data, starts).cast(pa.string()), np.searchsorted(
            starts, offsets
        )


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, segment_bytes: int
) -> np.ndarray:
    """Find about one split point per ``segment_bytes``, each at a single space between two letters.

    ASCII, Latin, Greek and Cyrillic letters are detected by their UTF-8 lead byte.
    """
    is_two_byte_lead = ((data >= 0xC3) & (data <= 0xC9)) | (
        (data >= 0xCF) & (data <= 0xD1)
    )
    starts_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | is_two_byte_lead
    ends_letter = starts_letter | np.roll(is_two_byte_lead, 1)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-2] = ends_letter[:-2] & (data[1:-1] == ord(" ")) & starts_letter[2:]
    is_safe[offsets] = is_safe[offsets - 1] = False
    positions = np.flatnonzero(is_safe)
    return positions[np.diff(positions // segment_bytes, prepend=0) > 0]


def _sentencepiece_counter(definition: bytes) -> _TokenCounter:
    model = SentencePieceProcessor(model_proto=definition)
    spans_words = re.compile(f"[^{_WORD_START_MARKER}]{_WORD_START_MARKER}").search
    return _TokenCounter(
        lambda texts: list(map(len, model.encode(texts, num_threads=1))),
        respects_spaces=not any(
            map(spans_words, model.id_to_piece(list(range(len(model)))))
        ),
        supplies_space=model.normalize("a").startswith(_WORD_START_MARKER),
    )


def _tokenizers_counter(definition: bytes) -> _TokenCounter:
    tokenizer = load_tokenizer(definition)
    config = json.loads(definition)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return _TokenCounter(
        lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ),
        respects_spaces=all(step["type"] in _WORDWISE_NORMALIZERS for step in steps)
        and pre_tokenizer.get("type") in _WORD_SPLITTERS
        and pre_tokenizer.get("use_regex", True)
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        ),
    )
