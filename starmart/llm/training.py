"""Shared classifier training utilities: bounded stratified sampling and an Adam optimizer."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import uniform, utf8
from starmart.scratch import materialize, scratch_scope

# Texts above this fraction of the byte budget are excluded so they don't dominate the sample.
MAX_TEXT_FRACTION = 1 / 8


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on a training sample's document count and total text bytes."""

    documents: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Full texts and their labels. ``weights`` average 1 and restore the class distribution."""

    texts: list[bytes]
    labels: pa.Table
    weights: np.ndarray


@scratch_scope()
def draw_sample(
    documents: DataFrame, labels: DataFrame, stratum: str, size: SampleSize
) -> Sample:
    """Draw a stratified sample of labelled texts, balanced on ``stratum`` as far as possible.

    ``labels`` has a ``doc_id`` and the label columns. Rows with a null id or stratum are dropped,
    and the sample is deduplicated on text and labels. Sampling uses a hash of the id, so it is
    independent of partitioning. Texts are scanned once and only the sampled ones are shuffled.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    valid_labels = labels.dropna(subset=["doc_id", stratum])
    class_sizes = dict(valid_labels.groupBy(stratum).count().collect())
    if not class_sizes:
        return Sample([], valid_labels.select(label_cols).toArrow(), np.zeros(0))

    # Scaling by the class size makes every class equally frequent among the lowest ranks.
    class_size_map = F.create_map(
        *(F.lit(part) for item in class_sizes.items() for part in item)
    )
    rank = uniform("doc_id") * class_size_map[F.col(stratum)]
    ranked = valid_labels.select(
        "doc_id", F.struct(*label_cols).alias("labels"), rank.alias("rank")
    )
    candidates = ranked.distinct().orderBy("rank", "labels").limit(size.documents)
    texts = materialize(
        documents.select("doc_id", utf8().alias("text"))
        .join(F.broadcast(candidates), "doc_id")
        .filter(F.length("text") <= MAX_TEXT_FRACTION * size.text_bytes)
        .groupBy("text", "labels")
        .agg(F.min("rank").alias("rank"))
        .withColumn(
            "place", F.struct("rank", F.xxhash64("text", "labels").alias("tie"))
        )
    )
    top_rows = (
        texts.select("place", F.length("text")).orderBy("place").take(size.documents)
    )
    num_selected = np.searchsorted(
        np.cumsum([length for _, length in top_rows]), size.text_bytes, "right"
    )
    last_rank, last_tie = top_rows[num_selected - 1].place if num_selected else (0.0, 0)
    cutoff = F.struct(
        F.lit(last_rank).alias("rank"), F.lit(last_tie).cast("long").alias("tie")
    )
    sampled = (
        texts.filter(F.col("place") <= cutoff)
        .select("place.*", "text", "labels")
        .toArrow()
    )
    sampled = sampled.sort_by([("rank", "ascending"), ("tie", "ascending")])

    sampled_labels = pa.table(sampled["labels"].flatten(), names=label_cols)
    classes = sampled_labels[stratum].to_pylist()
    class_weights = {
        value: class_sizes[value] / classes.count(value) for value in set(classes)
    }
    weights = np.array([class_weights[value] for value in classes])
    return Sample(
        sampled["text"].to_pylist(),
        sampled_labels,
        weights * len(weights) / sum(weights, 0),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, parameters: Mapping[str, np.ndarray], lr: float, steps: int):
        self._parameters = parameters
        self._rate = lr
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(param) for name, param in parameters.items()}
        self._squares = {
            name: np.zeros_like(param) for name, param in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        lr = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        lr *= (1 - self.SQUARE_DECAY**self._taken) ** 0.5 / (
            1 - self.MEAN_DECAY**self._taken
        )
        for name, gradient in gradients.items():
            param = self._parameters[name]
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg += (1 - self.MEAN_DECAY) * (gradient - exp_avg)
            exp_avg_sq += (1 - self.SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
