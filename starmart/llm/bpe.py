"""Byte-level BPE using longest-match search with backtracking instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, that is, encoding the pair's bytes yields the same pair (Berglund and van der Merwe,
2023). Each prefix therefore has a unique valid sequence, the search enters each position at most
once, and encoding time is linear in the text length regardless of word length.
"""

from base64 import b64decode
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import annotate, slice_by_bytes, resident
from starmart.llm.token_ids import (
    SPLIT_PATTERN,
    with_fragment_cache,
    pack_ids,
    unpack_ids,
)
from starmart.tasks import distribute_package

PAIR_CACHE_SIZE = 2**18


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add an ``ids`` column of tiktoken-compatible token ids as little-endian 32-bit integers.

    Each match of ``pattern`` is encoded independently, without special tokens. Null or empty text
    yields no ids. Rows and other columns are preserved; an existing ``ids`` column is replaced.
    """
    ranks = Path(ranks_path).read_bytes()

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"ids": resident(Vocabulary, ranks, pattern).encode(texts)}

    return annotate(docs, encode_batch, "ids binary")


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    ranks = Path(ranks_path).read_bytes()

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        vocabulary = resident(Vocabulary, ranks, pattern)
        ids = vocabulary.encode(texts)
        return {"ids": ids, "decoded": vocabulary.decode(ids)}

    return annotate(docs, round_trip_batch, "ids binary, decoded binary")


def decode(df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, null if ``ids`` is null or contains unknown ids.

    The result is binary because a partial token sequence can end inside a multi-byte character.
    """
    distribute_package(df.sparkSession)
    ranks = Path(ranks_path).read_bytes()

    @F.arrow_udf("binary")
    def decode_udf(packed: pa.Array) -> pa.Array:
        vocabulary = resident(Vocabulary, ranks, pattern)
        chunks = [
            vocabulary.decode(packed[row_slice]) for row_slice in slice_by_bytes(packed)
        ]
        return pa.concat_arrays(chunks).cast(pa.binary())

    ids = F.col("ids")
    return df.withColumn(
        "decoded", F.when(ids.isNotNull(), decode_udf(F.nvl(ids, F.lit(b""))))
    )


class Vocabulary:
    """A BPE vocabulary parsed from a rank file with one base64 token and its rank (id) per line.

    Bytes are represented as Latin-1 characters so the Aho-Corasick automaton can match them.
    Every byte must be a token, and every longer token must be a merge of two lower-ranked tokens.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        tokens = dict(sorted((int(rank), b64decode(token)) for token, rank in lines))
        self._bytes = pa.array(
            map(tokens.get, range(max(tokens) + 2)), pa.large_binary()
        )
        self._text = {
            rank: token.decode("latin-1") for rank, token in tokens.items() if token
        }
        self._rank = {text: rank for rank, text in self._text.items()}
        if not all(chr(byte) in self._rank for byte in range(256)):
            raise ValueError("the vocabulary lacks a token for some byte")

        self._automaton = ahocorasick.Automaton()
        self._halves: dict[int, tuple[int, int]] = {}
        for rank, text in self._text.items():
            self._automaton.add_word(text, (rank, len(text)))
            if len(text) > 1:
                self._halves[rank] = self._last_merge(rank)
        self._automaton.make_automaton()
        self._shorter = {
            rank: self._longest_prefix(text[:-1]) for rank, text in self._text.items()
        }

        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._pieces = regex.compile(pattern).findall
        self.encode = (
            with_fragment_cache(self._encode)
            if pattern == SPLIT_PATTERN
            else self._encode
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each packed id sequence to bytes, or to null if it contains an unknown id."""
        ids, offsets = unpack_ids(packed)
        tokens = self._bytes.take(ids.clip(max=len(self._bytes) - 1))
        data, byte_offsets = ragged.to_bytes(
            tokens.fill_null(b"") if tokens.null_count else tokens
        )
        texts = ragged.to_binary(data, byte_offsets[offsets])
        if not tokens.null_count:
            return texts
        unknown = (
            ragged.segment_sums(
                tokens.is_null().to_numpy(zero_copy_only=False), offsets
            )
            > 0
        )
        return pa.array(texts.to_pylist(), texts.type, mask=unknown)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids that merging the bytes of ``piece`` in rank order would produce."""
        # The longest untried token starting at each position.
        candidates: list[int | None] = [None] * len(piece)
        for match_end, (token, length) in self._automaton.iter(piece.decode("latin-1")):
            candidates[match_end + 1 - length] = token

        tokens: list[int] = []
        position, end = 0, len(piece)
        while position < end:
            if (token := candidates[position]) is None:
                position -= len(self._text[tokens.pop()])
                continue
            candidates[position] = self._shorter[token]
            if not tokens or self._compatible(tokens[-1], token):
                tokens.append(token)
                position += len(self._text[token])
        return tokens

    def _encode(self, texts: pa.Array) -> pa.Array:
        return pack_ids(
            [
                token
                for piece in self._pieces(text)
                for token in self.encode_piece(piece.encode())
            ]
            for text in texts.to_pylist()
        )

    def _stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return whether no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse order and checks the two subtokens at the boundary.
        They would have merged if their merge ranked before the one just undone. Ties go to the
        leftmost merge.
        """
        while self._rank.get(self._text[left] + self._text[right], inf) >= until:
            left_merge_rank = left if left in self._halves else -1
            right_merge_rank = right if right in self._halves else -1
            if left_merge_rank > right_merge_rank:
                until, left = left, self._halves[left][1]
            elif right_merge_rank >= 0:
                until, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    def _longest_prefix(self, text: str) -> int | None:
        prefixes = (text[:length] for length in range(len(text), 0, -1))
        return next(
            (self._rank[prefix] for prefix in prefixes if prefix in self._rank), None
        )

    def _last_merge(self, rank: int) -> tuple[int, int]:
        text = self._text[rank]
        for split_index in range(1, len(text)):
            parts = text[:split_index], text[split_index:]
            if all(
                len(part) == 1 or self._rank.get(part, inf) < rank for part in parts
            ):
                left, right = map(self._rank.get, parts)
                if self._stay_apart(left, right, until=rank):
                    return left, right
        raise ValueError(f"token {rank} is not the merge of two earlier tokens")
