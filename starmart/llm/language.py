"""Identify languages with a recurrent network that labels every byte of a text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import gru, ragged
from starmart.llm.batches import annotate, filter_by_annotations, releasing_memory
from starmart.llm.sampling import stratified_sample
from starmart.tasks import Columns

UNDETERMINED = "und"

SAMPLE_TEXTS = 4000
SAMPLE_BYTES = 16 * 2**20
WINDOW_BYTES = 64
MIN_SCORE = 0.4

_WINDOW_BATCH_SIZE = 768
_SCHEMA = "lang_pred string, score double, lang_share double"

# ASCII letters and all non-ASCII bytes. Digits, punctuation and padding carry little signal.
_IS_INFORMATIVE_BYTE = np.array(
    [*(byte >= 128 or chr(byte).isalpha() for byte in range(256)), False]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. With no languages, it labels every text as undetermined."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_share``, based only on each row's full text.

        The score is the language's mean probability over the text's letters. The share is the
        fraction of letters where it ranks first, which is low for mixed-language text. Ties go to
        the language that sorts first. Null text or text without letters gets ``und`` and 0 for
        both. Rows and other columns are preserved; existing output columns are replaced.
        """
        return annotate(docs, self._pooled, _SCHEMA)

    def keep(
        self,
        docs: DataFrame,
        languages: list[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter ``docs`` to ``languages`` (default: all trained ones), leaving rows unchanged."""
        is_allowed = F.col("lang_pred").isin(
            list(self.languages) if languages is None else languages
        )
        return filter_by_annotations(
            docs, self.predict, is_allowed & (F.col("score") >= min_score)
        )

    def _pooled(self, texts: pa.Array) -> Columns:
        scores, shares = self._per_language(texts)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best = np.arange(len(texts)), scores.argmax(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(has_letters, best[1], len(self.languages))
            ),
            "score": scores[best].clip(0, 1) * has_letters,
            "lang_share": shares[best] * has_letters,
        }

    def _per_language(self, texts: pa.Array) -> np.ndarray:
        """Return mean probabilities and top-1 prediction shares, each as ``(text, language)``."""
        if self.network is None:
            return np.zeros((2, len(texts), 1))
        symbols, offsets = gru.make_windows(texts, WINDOW_BYTES)
        is_informative = _IS_INFORMATIVE_BYTE[symbols]
        totals = np.zeros((symbols.shape[1], 2, len(self.languages)))
        for start in range(0, len(totals), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            mask = np.ascontiguousarray(is_informative[:, batch])
            probabilities = self.network.probabilities(symbols[:, batch])
            is_top_class = probabilities == probabilities.max(axis=0)
            totals[batch, 0] = (probabilities * mask).sum(axis=1).T
            totals[batch, 1] = (is_top_class & mask).sum(axis=1, dtype=np.int16).T
        n_informative = np.maximum(
            1, ragged.segment_sums(is_informative.sum(axis=0), offsets)
        )
        return (
            ragged.segment_sums(totals, offsets).swapaxes(0, 1) / n_informative[:, None]
        )


@releasing_memory()
def fit_language_model(
    labelled: DataFrame,
    label: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    hidden: int = 8,
    steps: int = 300,
) -> LanguageModel:
    """Train on a language-stratified sample capped at ``sample_texts`` and ``sample_bytes`` total.

    Rows without a label or text are ignored. The result depends only on the texts and labels.
    ``hidden`` is the number of units per direction; increase it and ``steps`` for many languages.
    """
    sample = stratified_sample(labelled, label, sample_texts, sample_bytes)
    if not len(sample):
        return LanguageModel((), None)
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    symbols, offsets = gru.make_windows(sample["text"].combine_chunks(), WINDOW_BYTES)
    network = gru.train(symbols, class_ids[ragged.segment_ids(offsets)], hidden, steps)
    return LanguageModel(tuple(languages), network)
