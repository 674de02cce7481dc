"""Tests for array helpers, word memoization, document encoding and training data sampling."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import ragged
from starmart.llm.sampling import stratified_sample, join_sampled_labels
from starmart.llm.token_ids import DocumentEncoder, load_tokenizer
from starmart.llm.words import MemoizedFunction
from tests.llm.support import generate_fuzz_texts
from tests.support import collect_sorted_rows


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_cover_input_and_respect_limit(sizes, limit):
    parts = [
        sizes[part] for part in ragged.balanced_slices(np.array(sizes, int), limit)
    ]
    assert sum(parts, []) == sizes
    assert all(part and sum(part[:-1]) <= limit for part in parts)


def test_empty_segments_sum_to_zero():
    bounds = np.array([0, 0, 2, 2, 3, 3])
    assert ragged.segment_sums(np.array([1, 2, 3]), bounds).tolist() == [0, 3, 0, 3, 0]


@pytest.mark.parametrize(("max_bytes", "computed"), [(1000, "abc"), (1, "abca")])
def test_memoization_computes_each_word_once_unless_cache_is_full(max_bytes, computed):
    cache_misses = []

    def upper(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    memoized = MemoizedFunction(upper, max_bytes)
    for words in ("abab", "cb", "ca"):
        assert memoized(pa.array(list(words))).to_pylist() == list(words.upper())
    assert "".join(cache_misses) == computed


@pytest.mark.parametrize(
    "variant", ["as published", "prefix space", "token with a space"]
)
def test_document_encoder_matches_reference_tokenizer(tokenizer_path, variant):
    config = json.loads(Path(tokenizer_path).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = variant == "prefix space"
    if variant == "token with a space":
        config["added_tokens"].append(
            config["added_tokens"][0] | {"id": 50257, "content": "a a"}
        )
    definition = json.dumps(config).encode()
    texts = generate_fuzz_texts(3000)
    ids, bounds = DocumentEncoder(definition, 2)(pa.array(texts))
    expected = load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    assert [tokens.tolist() for tokens in np.split(ids, bounds[1:-1])] == [
        [*e.ids, 2] for e in expected
    ]


def test_sample_is_bounded_stratified_and_independent_of_partitioning(table):
    rows = [("common", f"text {n:04}") for n in range(2000)] + [
        ("common", "a copy")
    ] * 1000
    rows += [
        ("rare", "only"),
        ("rare", "x" * 500),
        ("rare", None),
        (None, "unlabelled"),
    ]
    labelled_df = table("kind string, text string", rows)
    sample = stratified_sample(labelled_df, "kind", max_texts=100, max_bytes=600)
    texts = sample.to_pandas().groupby("label")["text"].agg(list)
    assert texts["rare"] == ["only"] and list(texts.index) == ["common", "rare"]
    assert (
        280 < len("".join(texts["common"])) <= 300
        and texts["common"].count("a copy") <= 1
    )
    assert stratified_sample(labelled_df.repartition(3), "kind", 100, 600) == sample


def test_join_sampled_labels_limits_rows_per_label(table):
    docs = table("doc_id bigint, text string", [(n, str(n)) for n in range(50)])
    labels = table(
        "doc_id bigint, toxic int", [(0, 1), (1, None), *((n, 0) for n in range(2, 50))]
    )
    sampled_df = join_sampled_labels(docs, labels, "toxic", per_label=5)
    assert collect_sorted_rows(sampled_df.groupBy("toxic").count()) == [
        (False, 5),
        (True, 1),
    ]
