"""Encode texts as token ids, packed as one binary value of little-endian uint32s per text."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.errors import SettingsError
from starmart.llm import ragged
from starmart.llm.words import MemoizedFunction

ID_TYPE = np.dtype("<u4")
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Pre-tokenization pattern for byte-level BPE. Bytes are merged only within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# First bytes of special tokens. The text before one is tokenized as if the input ended there.
_SPECIAL_TOKEN_LEAD_BYTES = b"<["
_IS_REGULAR_LEAD_BYTE = bytes(
    (0x20 < byte < 0x7F or byte >= 0xC0)
    and byte not in _WHITESPACE_LEAD_BYTES + _SPECIAL_TOKEN_LEAD_BYTES
    for byte in range(256)
)
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise SettingsError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return str(Path(folder, name))


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer from JSON without truncation or padding, single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(sequences: Iterable[Sequence[int]]) -> pa.Array:
    """Pack each sequence of token ids into a binary value."""
    sequences = list(sequences)
    offsets = ragged.offsets_from_sizes(np.fromiter(map(len, sequences), np.int64))
    return ragged.to_binary(
        np.fromiter(chain.from_iterable(sequences), ID_TYPE), offsets
    )


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into flattened token ids and per-value offsets."""
    data, offsets = ragged.to_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized fragments that :data:`SPLIT_PATTERN` treats independently.

    Splits fall before the last space or newline preceding other text, after such a newline, and
    between a letter or digit and a punctuation mark. Returns the fragments and per-text offsets.
    """
    data, offsets = ragged.to_bytes(texts)
    raw = data.tobytes()
    is_regular_lead, is_alphanumeric, is_punctuation = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_REGULAR_LEAD_BYTE, _IS_ALPHANUMERIC, _IS_PUNCTUATION)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    precedes_text = is_regular_lead[1:] & ~is_split[1:-1]
    newline_before_text = (data[:-1] == ord("\n")) & precedes_text
    is_split[:-2] |= newline_before_text | ((data[:-1] == ord(" ")) & precedes_text)
    is_split[1:-1] |= newline_before_text | (is_alphanumeric[:-1] & is_punctuation[1:])
    split_points = np.flatnonzero(is_split)
    return ragged.to_binary(data, split_points), np.searchsorted(split_points, offsets)


def with_fragment_cache(
    encode: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap an encoder with a per-fragment cache. The encoder must follow :data:`SPLIT_PATTERN`."""
    cached_encode = MemoizedFunction(encode)

    def encode_texts(texts: pa.Array) -> pa.Array:
        fragments, text_offsets = split_fragments(texts)
        ids, fragment_offsets = unpack_ids(cached_encode(fragments))
        return ragged.to_binary(ids, fragment_offsets[text_offsets])

    return encode_texts


class DocumentEncoder:
    """Encodes texts like the tokenizers library, adding no special tokens but a final ``end_id``."""

    def __init__(self, definition: bytes, end_id: int):
        self._tokenizer = load_tokenizer(definition)
        self._end_id = end_id
        self.greatest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._encode = (
            with_fragment_cache(self._whole)
            if _supports_fragment_encoding(definition)
            else self._whole
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        ids, offsets = unpack_ids(self._encode(texts))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pack_ids(encoding.ids for encoding in encodings)


def _supports_fragment_encoding(definition: bytes) -> bool:
    """Return whether encoding by fragment is guaranteed to match encoding the whole text."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_texts = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].encode()[0] in _SPECIAL_TOKEN_LEAD_BYTES
            for token in added_tokens
        )
        and not any(token["content"][-1].isspace() for token in added_tokens)
        and len(split_fragments(added_texts)[0]) == len(added_tokens)
    )
