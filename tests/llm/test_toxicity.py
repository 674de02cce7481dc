"""Tests for the string kernel and toxicity classification, including obfuscated insults.

All texts and insults in this module are synthetic test data.
"""

from collections import Counter
from itertools import combinations
from math import sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.string_kernel import DECAY, MAX_GAP, Landmarks
from starmart.llm.toxicity import THRESHOLD, fit_toxicity_model
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_documents, generate_prose
from tests.support import collect_sorted_rows

INSULTS = ["blockhead", "nitwit", "dimbulb", "pestilent"]
LABELLED_SCHEMA = "toxic int, text string"


def generate_labelled_texts(
    seed: int, count: int, n_words: int
) -> list[tuple[int, str]]:
    rng, rows = Random(seed), []
    for i in range(count):
        words = generate_prose(rng, n_words).split(" ")
        for _ in range(rng.randint(1, 2) * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((int(i % 4 == 0), " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(table):
    rows = [
        *generate_labelled_texts(1, 400, 60),
        (None, "unlabelled"),
        (1, None),
        (0, ""),
        (0, " "),
    ]
    return fit_toxicity_model(table(LABELLED_SCHEMA, rows))


def test_kernel_counts_gapped_subsequences():
    def featurize(word: str) -> Counter:
        padded, features = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if (gap := c - a - 2) <= MAX_GAP:
                features[padded[a], padded[b], padded[c]] += DECAY**gap
        return features

    def kernel(x: str, y: str) -> float:
        return sum(weight * featurize(y)[key] for key, weight in featurize(x).items())

    words = ["nitwit", "nitxwit", "aaaaaaa", "a", "", "täter", "\U0001d4b3yz"]
    norms = {word: sqrt(kernel(word, word)) or 1 for word in words}
    expected = [[kernel(x, y) / norms[x] / norms[y] for y in words] for x in words]
    assert Landmarks(pa.array(words)).kernel(pa.array(words)) == pytest.approx(
        np.array(expected)
    )


def test_classifies_unseen_documents(model, table):
    scored = model.score(
        table(LABELLED_SCHEMA, generate_labelled_texts(2, 200, 80)).coalesce(2)
    ).collect()
    assert all((row.score >= THRESHOLD) == row.toxic for row in scored)


def test_supports_sentence_level_labels(table):
    model = fit_toxicity_model(
        table(LABELLED_SCHEMA, generate_labelled_texts(3, 400, 6))
    )
    scored = model.score(
        table(LABELLED_SCHEMA, generate_labelled_texts(4, 200, 6)).coalesce(2)
    ).collect()
    assert np.mean([(row.score >= THRESHOLD) == row.toxic for row in scored]) > 0.98


def test_flags_obfuscated_insults_but_not_benign_lookalikes(model, table):
    phrases = [
        (1, "NITWIT!!"),
        (1, "n.i.t.w.i.t"),
        (1, "b l o c k h e a d"),
        (1, "blocxkhead, dimmbulb"),
        (1, "pesstilent nitwiit"),
        (0, "block head"),
        (0, "knitted bulbs"),
        (0, "a b c d e f"),
    ]
    rng = Random(5)
    rows = [
        (toxic, f"{generate_prose(rng, 20)} {p} {generate_prose(rng, 20)}")
        for toxic, p in phrases
    ]
    scored = model.score(table(LABELLED_SCHEMA, rows).coalesce(1)).collect()
    assert [int(row.score >= THRESHOLD) for row in scored] == [
        row.toxic for row in scored
    ]


def test_flags_insults_at_end_of_long_text(model, table):
    text = generate_prose(Random(6), 30_000)
    rows = [(1, text), (2, text + " Nitwit." * 300)]
    clean, toxic = sorted(
        model.score(table(DOCUMENTS_SCHEMA, rows)).drop("text").collect()
    )
    assert clean.score < 0.3 and toxic.score > THRESHOLD


def test_edge_case_documents_are_non_toxic_and_pass_filter_unchanged(
    model, odd_docs, no_docs, table
):
    scores = [row.score for row in model.score(odd_docs).collect()]
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score < THRESHOLD for score in scores
    )
    assert collect_sorted_rows(model.keep(odd_docs)) == collect_sorted_rows(odd_docs)
    assert collect_sorted_rows(
        model.keep(table(DOCUMENTS_SCHEMA, [(1, None), (2, "nitwit")]))
    ) == [(1, None)]
    assert collect_sorted_rows(model.score(no_docs)) == []


@pytest.mark.parametrize("rows", [[], [(1, "nitwit")], [(0, "hello"), (1, " ")]])
def test_predicts_non_toxic_when_a_training_class_is_missing(table, rows):
    model = fit_toxicity_model(table(LABELLED_SCHEMA, rows))
    assert model.score(table(DOCUMENTS_SCHEMA, [(1, "nitwit")])).first().score < 0.01


@pytest.mark.parametrize("rows", [[(0, "same"), (1, "same")], [(0, "..."), (1, "!")]])
def test_conflicting_labels_produce_neutral_score(table, rows):
    labelled_df = table(LABELLED_SCHEMA, rows)
    assert fit_toxicity_model(labelled_df).score(
        labelled_df
    ).first().score == pytest.approx(0.5)
