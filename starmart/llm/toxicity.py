"""Multi-label toxicity scoring with a classifier chain."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.classifier_chain import ClassifierChain
from starmart.llm.training import SampleSize, draw_sample
from starmart.llm.workers import decode_texts, apply_text_udf
from starmart.tables import RATIO, schema

SAMPLE_SIZE = SampleSize(documents=6000, text_bytes=16 * 2**20)
NUM_FOLDS = 4
THRESHOLD = 0.5

# Chain order: subcategories first, the overall toxicity label last.
CATEGORIES = ("insult", "contempt", "dehumanizing", "toxic")
# English keywords per subcategory, used to derive weak labels when a corpus has no labels for it.
SEED_WORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": ("disgrace", "loser", "pathetic", "useless", "worthless"),
    "dehumanizing": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "scum",
        "trash",
        "vermin",
    ),
}


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain and its toxicity categories, in prediction order."""

    categories: Sequence[str]
    chain: ClassifierChain

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = CATEGORIES,
        seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
        sample_size: SampleSize = SAMPLE_SIZE,
        folds: int = NUM_FOLDS,
    ) -> Self:
        """Fit on a sample capped at ``sample_size``. ``labels`` has ``doc_id`` and 0/1 columns.

        The last category is the overall label and must have a column. Any other category without
        one gets weak labels: positive for toxic texts that contain one of its ``seed_words``. The
        model never sees the seed lists. A null label excludes the text from training that
        category's classifier. With no toxic training examples, no text is classified as toxic.
        """
        overall_category = categories[-1]
        label_cols = [
            name
            for name in categories
            if name in labels.columns or name == overall_category
        ]
        if missing := set(categories) - set(label_cols) - set(seed_words):
            raise ValueError(
                f"There are neither labels nor seed words for {sorted(missing)}"
            )
        numeric_labels = labels.select(
            "doc_id", *(F.col(name).cast("double") for name in label_cols)
        )
        sample = draw_sample(documents, numeric_labels, overall_category, sample_size)
        texts = decode_texts(sample.texts)

        def get_labels(category: str) -> np.ndarray:
            if category in label_cols:
                return sample.labels[category].to_numpy()
            seeds = {word.casefold() for word in seed_words[category]}
            labelled = zip(texts, get_labels(overall_category), strict=True)
            return np.array(
                [toxic and _contains_any_word(text, seeds) for text, toxic in labelled],
                float,
            )

        targets = np.column_stack([get_labels(category) for category in categories])
        return cls(
            categories, ClassifierChain.fit(texts, targets, sample.weights, folds)
        )

    def scores(self, texts: list[bytes]) -> pa.StructArray:
        probs = self.chain.probabilities(decode_texts(texts))
        return pa.StructArray.from_arrays(list(probs.T), list(self.categories))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``<category>_score`` probability per category, and ``is_toxic`` based on the last one.

    Each score is the maximum over the full text and its passages, so benign text cannot dilute a
    toxic passage. Null and empty texts get the lowest scores. Returns one row per input row
    without a shuffle; existing columns with the same names are overwritten.
    """
    score_schema = schema(**dict.fromkeys(model.categories, RATIO))
    probs = apply_text_udf(documents.sparkSession, model.scores, score_schema)
    scores = {f"{category}_score": probs[category] for category in model.categories}
    return documents.withColumns(
        scores | {"is_toxic": probs[model.categories[-1]] >= threshold}
    )


def _contains_any_word(text: str, words: set[str]) -> bool:
    return not words.isdisjoint(re.findall(r"\w+", text.casefold()))
