"""Tests that batched, per-segment token counts match the reference tokenizers on full texts."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.token_counts import count_tokens
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_documents, generate_fuzz_texts
from tests.support import get_final_plan, sort_rows, collect_sorted_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def expected_counts(path: str, documents) -> list[tuple]:
    texts = [text or "" for _, text in documents]
    if path.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    rows = zip(documents, texts, encoded, strict=True)
    return sort_rows(
        (doc_id, len(text.encode()), len(ids)) for (doc_id, _), text, ids in rows
    )


def counts(docs, path: str, **size_options: int) -> list[tuple]:
    return collect_sorted_rows(
        count_tokens(docs, path, **size_options).select("doc_id", "n_bytes", "n_tokens")
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_every_safe_boundary_preserves_counts(table, vocabulary, name):
    documents = list(enumerate(generate_fuzz_texts(5000)))
    docs = table(DOCUMENTS_SCHEMA, documents).coalesce(1)
    path = vocabulary(name)
    assert counts(docs, path, segment_bytes=1, batch_bytes=500) == expected_counts(
        path, documents
    )


def test_edge_case_document_counts_match_reference_tokenizer(
    odd_docs, no_docs, vocabulary
):
    path = vocabulary(TOKENIZER_FILES[0])
    assert counts(odd_docs, path) == expected_counts(path, edge_case_documents())
    assert counts(no_docs, path) == []


def test_batch_of_null_and_empty_texts_has_zero_counts(table, vocabulary):
    docs = table(DOCUMENTS_SCHEMA, [(1, None), (2, "")]).coalesce(1)
    assert counts(docs, vocabulary(TOKENIZER_FILES[0])) == [(1, 0, 0), (2, 0, 0)]


def test_filter_on_token_count_evaluates_udf_once_without_shuffle(table, vocabulary):
    counts_df = count_tokens(
        table(DOCUMENTS_SCHEMA, [(1, "a b")]), vocabulary(TOKENIZER_FILES[0])
    )
    plan = get_final_plan(counts_df.filter("n_tokens > 1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
