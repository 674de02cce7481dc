"""Tests for GRU gradients and language identification on unseen texts in synthetic languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import gru
from starmart.llm.language import fit_language_model
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    edge_case_documents,
    generate_prose,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"


def generate_labelled_texts(seed: int, n_words: int) -> list[tuple[str, str]]:
    rng = Random(seed)
    return [
        (language, generate_prose(rng, n_words, language))
        for language in list(SYLLABLES) * 60
    ]


@pytest.fixture(scope="module")
def model(table):
    rows = [
        *generate_labelled_texts(1, 40),
        (None, "unlabelled"),
        ("west", None),
        ("west", ""),
    ]
    return fit_language_model(table(LABELLED_SCHEMA, rows), steps=80)


@pytest.fixture
def network():
    weights = gru.Network.random(3, 4, np.random.default_rng(0)).weights
    return gru.Network(*(array.astype(float) for array in weights))


def test_backpropagation_matches_finite_differences(network):
    symbols, _ = gru.make_windows(pa.array(["héllo", "ab", "abcabc"]), 6)
    classes = np.array([2, 0, 1])
    rng = np.random.default_rng(1)

    def compute_loss() -> float:
        likelihoods = network.probabilities(symbols)[classes, :, np.arange(3)].T
        return -np.log(likelihoods[symbols != gru.PADDING]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(symbols, classes), strict=True
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
        weights += step


def test_network_uses_bidirectional_context_and_ignores_padding(network):
    def predict_prefix(text: str, width: int) -> np.ndarray:
        return network.probabilities(gru.make_windows(pa.array([text]), width)[0])[
            :, :3, 0
        ]

    assert predict_prefix("abc", 3) == pytest.approx(predict_prefix("abc", 40))
    for changed in ("xbc", "abx"):
        assert predict_prefix(changed, 3)[:, 1] != pytest.approx(
            predict_prefix("abc", 3)[:, 1]
        )


def test_predicts_language_of_unseen_short_texts(model, table):
    predictions = model.predict(
        table(LABELLED_SCHEMA, generate_labelled_texts(2, 6)).coalesce(2)
    ).collect()
    assert model.languages == ("east", "north", "south")
    assert np.mean([row.lang == row.lang_pred for row in predictions]) > 0.98


def test_mixed_text_reports_majority_language_and_share(model, table):
    rng = Random(3)
    text = f"{generate_prose(rng, 3000, 'south')} {generate_prose(rng, 7000, 'north')}"
    (row,) = model.predict(table(DOCUMENTS_SCHEMA, [(1, text)])).collect()
    assert row.lang_pred == "north" and row.lang_share == pytest.approx(0.7, abs=0.05)


def test_edge_case_documents_are_undetermined_iff_they_have_no_letters(
    model, odd_docs, no_docs
):
    predictions = model.predict(odd_docs).collect()
    assert len(predictions) == len(edge_case_documents())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == has_letter == (0 < row.score <= 1)
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)
    assert collect_sorted_rows(model.predict(no_docs)) == []


def test_language_filter_returns_matching_rows_unchanged(model, table, with_clashes):
    rng = Random(4)
    rows = [
        (1, generate_prose(rng, 30, "east")),
        (2, generate_prose(rng, 30)),
        (3, "12 34"),
        (4, None),
    ]
    docs = with_clashes(table(DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_rows(model.keep(docs)) == collect_sorted_rows(docs)[:2]
    assert (
        collect_sorted_rows(model.keep(docs, ["east"])) == collect_sorted_rows(docs)[:1]
    )


def test_model_trained_without_labels_predicts_undetermined(table):
    docs = table(LABELLED_SCHEMA, [(None, "some words")])
    assert collect_sorted_rows(fit_language_model(docs).predict(docs)) == [
        (None, "some words", "und", 0, 0)
    ]
