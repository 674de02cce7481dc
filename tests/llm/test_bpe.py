"""Test that backtracking BPE matches rank-based merging and that decoding restores the text."""

from base64 import b64decode, b64encode
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import bpe
from starmart.llm.token_ids import SPLIT_PATTERN, pack_ids
from tests.llm.support import ids_of, edge_case_documents, generate_fuzz_texts
from tests.support import sort_rows, collect_sorted_rows

ASSIGNED_CHARACTERS = st.characters(max_codepoint=0x052F) | st.characters(
    categories=["Zs", "Zl", "Zp", "So"]
)


def build_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def build_rank_file(*merged_tokens: bytes) -> bytes:
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    return b"\n".join(
        b"%s %d" % (b64encode(token), rank) for rank, token in enumerate(tokens)
    )


@pytest.fixture(scope="module")
def ranks_path(vocabulary):
    return vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def assert_same_ids(ranks_path):
    ranks = Path(ranks_path).read_bytes()
    vocab = bpe.Vocabulary(ranks)
    reference = build_tiktoken_encoding(ranks)

    def assert_matches_reference(texts: list[str]) -> None:
        encoded = vocab.encode(pa.array(texts, pa.string()))
        assert list(map(ids_of, encoded.to_pylist())) == list(
            map(reference.encode_ordinary, texts)
        )
        assert vocab.decode(encoded).to_pylist() == [text.encode() for text in texts]

    return assert_matches_reference


def test_encoding_matches_tiktoken_for_fuzzed_texts_and_long_words(assert_same_ids):
    assert_same_ids(
        [
            *generate_fuzz_texts(4000),
            "a" * 20_000,
            " " * 5000 + "x",
            "ab" * 5000,
            "=" * 9001,
        ]
    )


@settings(database=None, deadline=None)
@given(texts=st.lists(st.text(ASSIGNED_CHARACTERS)))
def test_encoding_matches_tiktoken_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_backtracks_when_longest_match_is_unreachable_by_merges():
    ranks = build_rank_file(
        b"bc", b"aa", b"ab", b"aab", b"aaaa", b"bca", b"abab", b"cc"
    )
    vocab = bpe.Vocabulary(ranks)
    reference = build_tiktoken_encoding(ranks)
    assert vocab.encode_piece(b"abc") == [ord("a"), 256]
    for word in map("".join, product("abc", repeat=8)):
        assert vocab.encode_piece(word.encode()) == reference.encode_ordinary(word)


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="token 256 is not the merge"):
        bpe.Vocabulary(build_rank_file(b"abc"))


def test_edge_case_documents_round_trip(odd_docs, no_docs, ranks_path):
    reference = build_tiktoken_encoding(Path(ranks_path).read_bytes())
    rows = bpe.decode(bpe.encode(odd_docs, ranks_path), ranks_path).collect()
    assert sort_rows(
        (r.doc_id, ids_of(r.ids), r.decoded, r["a.b"]) for r in rows
    ) == sort_rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in edge_case_documents()
    )
    round_trip_df = bpe.round_trip(odd_docs, ranks_path).select(
        "doc_id", "ids", "decoded"
    )
    assert collect_sorted_rows(round_trip_df) == sort_rows(
        (row.doc_id, row.ids, row.decoded) for row in rows
    )
    assert bpe.decode(bpe.encode(no_docs, ranks_path), ranks_path).collect() == []


def test_null_and_unknown_ids_decode_to_null(table, ranks_path):
    packed = [None, *pack_ids([[64], [64, 999_999], []]).to_pylist()]
    df = table("n int, ids binary", enumerate(packed)).coalesce(1)
    decoded = bpe.decode(df, ranks_path).collect()
    assert [row.decoded for row in sorted(decoded)] == [None, b"a", None, b""]
