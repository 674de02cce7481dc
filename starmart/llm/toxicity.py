"""Score toxicity with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences sums a power of the subsequence kernel over all pairs of their
distinct words. The Nyström method approximates it with features from a few hundred landmark
words, on which a linear SVM is trained. A sentence's margin is then a sum over its words, so
scoring evaluates the kernel only once per distinct word.

Labels may apply to single sentences or whole documents. Only some sentences in a toxic document are
toxic, so training alternates between fitting and selecting those sentences (multiple-instance
learning; Andrews et al., 2002). The positives are augmented by inserting a character into their
informative words. Finally, logistic regression maps a document's sentence margins to its score.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import ragged
from starmart.llm.batches import (
    annotate,
    slice_by_bytes,
    filter_by_annotations,
    release_memory,
    releasing_memory,
    resident,
)
from starmart.llm.sampling import stratified_sample
from starmart.llm.string_kernel import Landmarks
from starmart.llm.words import MemoizedFunction, split_lines, split_words
from starmart.tasks import Columns

THRESHOLD = 0.7

SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 6 * 2**20
LANDMARKS = 384

# Raising the kernel to a power shrinks the contribution of unrelated words to nearly zero.
KERNEL_POWER = 3
# Longer sentences and words are split into chunks of these sizes for scoring.
SENTENCE_WORDS = 32
WORD_CHARACTERS = 128
# Maximum number of sentences per class in each SVM fit, before augmentation.
WORKING_SENTENCES = 4000

# A word is informative if the log-likelihood ratio of its association with toxicity exceeds this.
_SIGNIFICANCE_THRESHOLD = 6.0
_MIN_INFORMATIVE_WORDS = 96
_REFITS = 2
_SVM_COST = 1.0
_NON_TOXIC_THRESHOLD = -0.75
_KERNEL_BATCH_BYTES = 2**14
_KERNEL_BATCH_WORDS = 2**12


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: landmark words and weights, SVM bias, and calibration coefficients."""

    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float
    calibration: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, computed independently for each text from all its sentences.

        Null or empty texts score the same as clearly non-toxic ones. All rows and other columns
        are preserved; an existing ``score`` column is overwritten.
        """
        return annotate(docs, self._scores, "score double")

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return filter_by_annotations(docs, self.score, F.col("score") < threshold)

    def _scores(self, texts: pa.Array) -> Columns:
        sentences = _Sentences.of(texts)
        contributions = resident(
            _make_contribution_cache, self.landmarks, self.weights
        )(sentences.vocabulary)
        margins = sentences.totals(contributions.to_numpy()) + self.bias
        return {"score": _sigmoid(sentences.evidence(margins) @ self.calibration)}


@releasing_memory()
def fit_toxicity_model(
    labelled: DataFrame,
    label: str = "toxic",
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Train on a sample capped at ``sample_texts`` texts and ``sample_bytes``, half per class.

    Any non-zero label means toxic. Rows with a missing label or text are ignored. If either class
    has no words in the sample, the returned model scores every text close to 0.
    """
    binary_df = labelled.select("text", F.col(label).cast("boolean").alias("toxic"))
    sample = stratified_sample(binary_df, "toxic", sample_texts, sample_bytes)
    is_toxic = sample["label"].to_numpy() == "true"
    sentences = _Sentences.of(sample["text"].combine_chunks())
    release_memory()
    return _fit(sentences, is_toxic, landmarks)


@dataclass(frozen=True)
class _Sentences:
    """Ragged arrays mapping texts to sentences, and sentences to distinct ``vocabulary`` indices."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        """Split texts into sentences of lowercase alphanumeric words, joining spelled-out words."""
        lines, text_line_offsets = split_lines(texts)
        raw_words, line_offsets = _split_bounded_words(lines)
        encoded = raw_words.dictionary_encode()
        surface_forms = encoded.dictionary
        form_ids = encoded.indices.to_numpy()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(surface_forms), r"[^\pL\pM\pN]+", ""
        )
        is_letter = (pc.utf8_length(normalized).to_numpy() == 1)[form_ids]
        ends_sentence = pc.match_substring_regex(surface_forms, "[.!?]$").to_numpy(
            zero_copy_only=False
        )[form_ids]

        starts_line = np.zeros(len(form_ids) + 1, bool)
        starts_line[line_offsets] = True
        continues_word, is_spelled_out = _find_spelled_out_words(
            is_letter, starts_line[:-1]
        )
        letters, letter_offsets = ragged.to_bytes(
            normalized.take(form_ids[is_spelled_out])
        )
        joined = ragged.to_binary(
            letters, letter_offsets[np.append(~continues_word[is_spelled_out], True)]
        )
        form_ids = form_ids.copy()
        form_ids[is_spelled_out & ~continues_word] = len(normalized) + np.arange(
            len(joined)
        )
        encoded_vocab = pa.concat_arrays(
            [normalized, joined.cast(normalized.type)]
        ).dictionary_encode()

        word_positions = ragged.offsets_from_sizes(~continues_word)
        boundaries = word_positions[
            (starts_line | np.append(False, ends_sentence))
            & np.append(~continues_word, True)
        ]
        n_chunks = -(-np.diff(boundaries) // SENTENCE_WORDS)
        starts = np.repeat(
            boundaries[:-1], n_chunks
        ) + SENTENCE_WORDS * ragged.concat_ranges(0, n_chunks)
        offsets = np.append(starts, word_positions[-1])
        text_offsets = np.searchsorted(
            offsets, word_positions[line_offsets[text_line_offsets]]
        )

        word_ids = encoded_vocab.indices.to_numpy()[form_ids[~continues_word]]
        vocab_size = len(encoded_vocab.dictionary)
        pair_keys = np.sort(ragged.segment_ids(offsets) * vocab_size + word_ids)
        is_first = np.diff(pair_keys, prepend=-1) > 0
        distinct_offsets = ragged.offsets_from_sizes(is_first)[offsets]
        return cls(
            encoded_vocab.dictionary,
            pair_keys[is_first] % vocab_size,
            distinct_offsets,
            text_offsets,
        )

    def disguised(self, mask: np.ndarray) -> "_Sentences":
        """Return a copy with an underscore inserted in the middle of each word selected by ``mask``."""
        words = self.vocabulary.filter(mask).to_pylist()
        obfuscated = [
            f"{word[: len(word) // 2]}_{word[len(word) // 2 :]}" for word in words
        ]
        vocabulary = pc.replace_with_mask(
            self.vocabulary, mask, pa.array(obfuscated, pa.string())
        )
        return replace(self, vocabulary=vocabulary)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per vocabulary word, over each sentence."""
        return ragged.segment_sums(word_values[self.words], self.bounds)

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text calibration features: an intercept, and total and per-word excess margin.

        Sentences near the non-toxic margin of -1 add nothing, so length alone cannot raise a score.
        """
        excess = (margins - _NON_TOXIC_THRESHOLD).clip(0) / (1 - _NON_TOXIC_THRESHOLD)
        total = ragged.segment_sums(excess * excess.clip(max=1), self.text_bounds)
        per_hundred_words = 100 * total / (np.diff(self.bounds[self.text_bounds]) + 100)
        return np.column_stack(
            [np.ones_like(total), *np.tanh([total / 2, per_hundred_words])]
        )


def _split_bounded_words(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(lines)
    too_long = pc.greater(pc.binary_length(words), WORD_CHARACTERS)
    if not too_long.true_count:
        return words, offsets
    spaced = pc.replace_substring_regex(
        words.filter(too_long), f".{{{WORD_CHARACTERS}}}", r"\0 "
    )
    chunks, word_offsets = split_words(pc.replace_with_mask(words, too_long, spaced))
    return chunks, word_offsets[offsets]


def _find_spelled_out_words(
    is_letter: np.ndarray, starts_line: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return continuation and membership masks for runs of three or more single letters."""
    follows_letter = is_letter & np.roll(is_letter, 1) & ~starts_line
    continues_word = follows_letter & (
        np.roll(follows_letter, 1) | np.roll(follows_letter, -1)
    )
    return continues_word, continues_word | np.roll(continues_word, -1)


def _polynomial_kernel(landmarks: Landmarks, words: pa.Array) -> np.ndarray:
    return reduce(
        np.multiply, [landmarks.kernel(words).astype(np.float32)] * KERNEL_POWER
    )


def _compute_word_contributions(
    landmarks: Landmarks, weights: np.ndarray, words: pa.Array
) -> pa.Array:
    contributions = np.zeros(len(words))
    for batch in slice_by_bytes(words, _KERNEL_BATCH_BYTES):
        contributions[batch] = _polynomial_kernel(landmarks, words[batch]) @ weights
    return pa.array(contributions)


def _make_contribution_cache(
    landmarks: tuple[str, ...], weights: tuple[float, ...]
) -> MemoizedFunction:
    """Build a memoized function that returns each word's contribution to the sentence margin."""
    return MemoizedFunction(
        partial(
            _compute_word_contributions,
            Landmarks(pa.array(landmarks, pa.string())),
            np.array(weights),
        )
    )


def _fit(
    sentences: _Sentences, is_toxic: np.ndarray, n_landmarks: int
) -> ToxicityModel:
    text_ids = ragged.segment_ids(sentences.text_bounds)
    in_toxic_text = is_toxic[text_ids]
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel((), (), -1.0, (-10.0, 0.0, 0.0))

    # Deduplicate sentences within each class. Hold out every third non-toxic text from SVM
    # training so that calibration also reflects errors on unseen text.
    rng = np.random.default_rng(0)
    sentence_hashes = sentences.totals(
        rng.integers(2**56, size=len(sentences.vocabulary))
    )
    is_held_out = ~is_toxic & (
        np.cumsum(~is_toxic & (np.diff(sentences.text_bounds) > 0)) % 3 == 0
    )
    train_mask = (
        ~pd.Index(2 * sentence_hashes + in_toxic_text).duplicated()
        & ~is_held_out[text_ids]
    )

    significance = _compute_word_significance(sentences, train_mask, is_toxic)
    landmark_words = _choose_landmarks(sentences, significance, n_landmarks)
    landmarks = Landmarks(landmark_words)
    eigenvalues, eigenvectors = np.linalg.eigh(
        _polynomial_kernel(landmarks, landmark_words).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    obfuscated = sentences.disguised(significance > _SIGNIFICANCE_THRESHOLD)

    # Initialise each sentence's margin from its most informative word.
    margins = np.maximum.reduceat(significance[sentences.words], sentences.bounds[:-1])
    margins -= _SIGNIFICANCE_THRESHOLD
    for _ in range(_REFITS):
        is_top_ranked = (
            pd.Series(margins)
            .groupby(text_ids)
            .rank("first", ascending=False)
            .to_numpy()
            == 1
        )
        positives = rng.permutation(
            np.flatnonzero(train_mask & in_toxic_text & (is_top_ranked | (margins > 0)))
        )
        negatives = np.flatnonzero(train_mask & ~in_toxic_text)
        negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        rng.shuffle(negatives[WORKING_SENTENCES // 2 :])
        examples = [
            _sentence_kernel(sentences, negatives[:WORKING_SENTENCES], landmarks),
            _sentence_kernel(sentences, positives[:WORKING_SENTENCES], landmarks),
            _sentence_kernel(
                obfuscated, positives[: WORKING_SENTENCES // 4], landmarks
            ),
        ]
        features = np.vstack(examples) @ whitening
        is_positive = np.arange(len(features)) >= len(examples[0])
        *coefficients, bias = _fit_svm(features, is_positive)
        weights = whitening @ coefficients
        contributions = _compute_word_contributions(
            landmarks, weights, sentences.vocabulary
        )
        margins = sentences.totals(contributions.to_numpy()) + bias

    calibration = _fit_logistic_regression(sentences.evidence(margins), is_toxic)
    return ToxicityModel(
        tuple(landmark_words.to_pylist()), tuple(weights), bias, tuple(calibration)
    )


def _compute_word_significance(
    sentences: _Sentences, train_mask: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio against at most a weak association with toxic texts."""
    vocab_size = len(sentences.vocabulary)
    text_ids = ragged.segment_ids(sentences.bounds[sentences.text_bounds])
    word_mask = np.repeat(train_mask, np.diff(sentences.bounds))
    text_ids, word_ids = np.divmod(
        pd.unique((text_ids * vocab_size + sentences.words)[word_mask]), vocab_size
    )
    counts = np.array(
        [
            np.bincount(word_ids, mask[text_ids], vocab_size)
            for mask in (is_toxic, ~is_toxic)
        ]
    )
    odds = counts.sum(axis=1, keepdims=True) * [[1.5], [1]]
    expected = counts.sum(axis=0) * odds / odds.sum()
    log_ratio = (counts * np.log(counts.clip(1e-9) / expected.clip(1e-9))).sum(axis=0)
    return log_ratio * (counts[0] * odds[1] > 3 * counts[1] * odds[0])


def _choose_landmarks(
    sentences: _Sentences, significance: np.ndarray, n_landmarks: int
) -> pa.Array:
    """Select the most informative words and equally many frequent, similar non-toxic words."""
    vocabulary = sentences.vocabulary
    n_per_class = min(
        -(-n_landmarks // 2),
        max(_MIN_INFORMATIVE_WORDS, (significance > _SIGNIFICANCE_THRESHOLD).sum()),
    )
    informative = np.argsort(-significance, kind="stable")[:n_per_class]
    similarity = _compute_word_contributions(
        Landmarks(vocabulary.take(informative)), np.ones(len(informative)), vocabulary
    )
    confusability = similarity.to_numpy() * np.log1p(
        np.bincount(sentences.words, None, len(vocabulary))
    )
    hard_negatives = np.argsort(-confusability * (significance == 0), kind="stable")[
        :n_per_class
    ]
    return vocabulary.take(np.union1d(informative, hard_negatives))


def _sentence_kernel(
    sentences: _Sentences, sentence_ids: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    sizes = np.diff(sentences.bounds)[sentence_ids]
    rows = []
    for batch in ragged.balanced_slices(sizes, _KERNEL_BATCH_WORDS):
        word_ids = sentences.words[
            ragged.concat_ranges(sentences.bounds[sentence_ids[batch]], sizes[batch])
        ]
        codes, unique_ids = pd.factorize(word_ids)
        word_kernel = _polynomial_kernel(
            landmarks, sentences.vocabulary.take(unique_ids)
        )[codes]
        rows.append(
            np.add.reduceat(word_kernel, ragged.offsets_from_sizes(sizes[batch])[:-1])
        )
    return np.vstack(rows)


def _fit_svm(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit weights and bias under squared hinge loss, using Newton steps on the support vectors."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    signs = np.where(is_positive, 1, -1)
    ridge = np.eye(design_matrix.shape[1]) / (2 * _SVM_COST)
    support_mask = np.ones(len(design_matrix), bool)
    for _ in range(30):
        vectors = design_matrix[support_mask]
        weights = np.linalg.solve(
            vectors.T @ vectors + ridge, vectors.T @ signs[support_mask]
        )
        support_mask, previous_mask = (
            signs * (design_matrix @ weights) < 1,
            support_mask,
        )
        if np.array_equal(support_mask, previous_mask):
            break
    return weights


def _fit_logistic_regression(
    features: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with balanced class weights, so scores assume equal class priors."""
    sample_weights = np.where(
        is_positive, 0.5 / is_positive.sum(), 0.5 / (~is_positive).sum()
    )
    weights = np.zeros(features.shape[1])
    ridge = 1e-4 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        gradient = (
            features.T @ (sample_weights * (probs - is_positive)) + ridge @ weights
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
