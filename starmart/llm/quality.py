"""Text quality classification with a byte-level convolutional network."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starmart.llm.byte_network import ByteNetwork
from starmart.llm.training import SampleSize, draw_sample
from starmart.llm.workers import apply_text_udf

SAMPLE_SIZE = SampleSize(documents=4000, text_bytes=16 * 2**20)
TRAINING_STEPS = 400
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A fitted network, or a constant score if the training labels have fewer than two classes."""

    network: ByteNetwork | None
    constant: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: SampleSize = SAMPLE_SIZE,
        steps: int = TRAINING_STEPS,
    ) -> Self:
        """Train on a sample of at most ``sample_size``.

        ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null labels are ignored. If there is
        only one class, every text gets that label as its score. With no labels there is no evidence
        of low quality, so every text scores 1.
        """
        sample = draw_sample(
            documents, labels.select("doc_id", "quality"), "quality", sample_size
        )
        targets = sample.labels["quality"].to_numpy().astype(np.float64)
        if len(np.unique(targets)) < 2:
            return cls(None, targets.min(initial=1.0))
        return cls(ByteNetwork.fit(sample.texts, targets, sample.weights, steps))

    def scores(self, texts: list[bytes]) -> pa.Array:
        if self.network is None:
            return pa.array(np.full(len(texts), self.constant))
        return pa.array(self.network.probabilities(texts))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    The score uses every byte of the text and no other input. Null and empty texts are scored as one
    chunk of padding. Returns one row per input row without a shuffle. Existing ``score`` and
    ``predicted`` columns are overwritten.
    """
    score = _predict_quality(documents, model)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, unchanged."""
    return documents.filter(_predict_quality(documents, model) >= threshold)


def _predict_quality(documents: DataFrame, model: QualityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.scores, "double")
