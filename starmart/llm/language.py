"""Language identification using a string kernel and one-vs-rest kernel ridge regression."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starmart.llm import string_kernel
from starmart.llm.training import SampleSize, draw_sample
from starmart.llm.workers import decode_texts, apply_text_udf

UNDETERMINED = "und"
SAMPLE_SIZE = SampleSize(documents=2000, text_bytes=16 * 2**20)
NUM_LANDMARKS = 384
RIDGE_PENALTY = 0.05
MIN_SCORE = 0.25
# Long texts contain nearly every n-gram, so texts are scored in passages of this size.
PASSAGE_CHARS = 2048
MIN_EXCERPT_CHARS = 12


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one column of hashed n-gram weights per language."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_size: SampleSize = SAMPLE_SIZE,
        landmarks: int = NUM_LANDMARKS,
        ridge: float = RIDGE_PENALTY,
    ) -> Self:
        """Fit on ``text`` and ``lang`` from a language-balanced sample of at most ``sample_size``.

        Rows with no language or no letters are ignored. If no rows remain, the model predicts
        ``und`` for every text.
        """
        sample = draw_sample(
            documents, documents.select("doc_id", "lang"), "lang", sample_size
        )
        rng = np.random.default_rng(0)
        labelled_texts = zip(
            decode_texts(sample.texts), sample.labels["lang"].to_pylist(), strict=True
        )
        examples = [
            (passage, language)
            for text, language in labelled_texts
            for passage in [*split_passages(text), _random_excerpt(text, rng)]
            if _has_letter(passage)
        ]
        return cls.from_examples(examples, landmarks, ridge)

    @classmethod
    def from_examples(
        cls, examples: list[tuple[str, str]], landmarks: int, ridge: float
    ) -> Self:
        """Fit on (passage, language) pairs, using evenly spaced examples as landmarks."""
        if not examples:
            return cls(
                [UNDETERMINED],
                np.zeros((1 << string_kernel.COLUMN_BITS, 1), np.float32),
            )
        passages, labels = zip(*examples, strict=True)
        languages, label_indices = np.unique(labels, return_inverse=True)
        landmark_features = string_kernel.presence(
            passages[:: -(-len(passages) // landmarks)]
        )
        one_hot_labels = np.eye(len(languages))[label_indices]
        coefficients = string_kernel.fit_ridge(
            passages, one_hot_labels, landmark_features, ridge
        )
        # Scores are (presence @ landmark_features.T) @ coefficients. Precomputing the product of
        # the last two gives the same scores without computing every passage's kernel values.
        return cls(
            languages.tolist(), landmark_features.T @ coefficients.astype(np.float32)
        )

    def predictions(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's top language and its regression score, averaged over passages."""
        passages_by_text = [
            list(filter(_has_letter, split_passages(text)))
            for text in decode_texts(texts)
        ]
        counts = np.array([len(passages) for passages in passages_by_text])
        passage_scores = string_kernel.times(
            [p for passages in passages_by_text for p in passages], self.weights
        )
        sums = np.zeros((len(texts), len(self.languages)))
        np.add.at(sums, np.arange(len(texts)).repeat(counts), passage_scores)
        top_languages = np.where(
            counts, np.array(self.languages)[sums.argmax(axis=1)], UNDETERMINED
        )
        scores = np.clip(sums.max(axis=1) / np.maximum(counts, 1), 0, 1)
        return pa.StructArray.from_arrays(
            [top_languages.tolist(), scores], ["language", "score"]
        )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's full text.

    A text that is null or has no letters gets ``und`` and 0. A text in an unknown script gets a
    known language with a low score. Ties are broken alphabetically. Returns one row per input row
    without a shuffle; existing columns with those names are replaced.
    """
    prediction = _predict_language(documents, model)
    return documents.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in a ``wanted`` language (default: any known)."""
    prediction = _predict_language(documents, model)
    allowed = set(model.languages if wanted is None else wanted) - {UNDETERMINED}
    return documents.filter(
        prediction["language"].isin(*allowed) & (prediction["score"] >= min_score)
    )


def split_passages(text: str) -> list[str]:
    """Split the text into the fewest evenly sized passages of at most ``PASSAGE_CHARS``."""
    num_parts = max(-(-len(text) // PASSAGE_CHARS), 1)
    return [
        text[a:b]
        for a, b in pairwise(len(text) * n // num_parts for n in range(num_parts + 1))
    ]


def _random_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample a short substring so that the training data also covers short texts."""
    length = int(MIN_EXCERPT_CHARS * 2 ** rng.uniform(0, 5))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(
        documents.sparkSession, model.predictions, "language string, score double"
    )
