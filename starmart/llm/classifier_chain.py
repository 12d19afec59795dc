"""A chain of sparse logistic regression models over hashed words, with one link per category.

Each link uses the text features and the predictions of all preceding links (Read et al.,
"Classifier chains for multi-label classification", 2011). A link is overconfident on its own
training data, so later links are trained on *out-of-fold* probabilities: each text is held out
from both feature selection and training of the model that scores it.

Length normalization reduces the weight of each word in a long text. Long texts are therefore also
scored in overlapping passages, and each category gets the maximum probability across the full
text and its passages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from starmart.llm.training import Adam, sigmoid
from starmart.llm.words import Words, mix64, segment_batches

FEATURE_BITS = 20
# Longer words also emit a prefix of this length as a stem, so inflected forms share a feature.
STEM_CHARS = 5
# Counts are normalized by sqrt(text length + this constant), which smooths very short texts.
LENGTH_SMOOTHING_WORDS = 100
# Roughly the length of a typical training text. Consecutive passages overlap by half.
PASSAGE_WORDS = 250

FEATURES_PER_LINK = 512
# Added to each word's negative document frequency during feature selection.
PRIOR_PSEUDOCOUNT = 8
FIT_STEPS, LEARNING_RATE = 200, 0.5
L1_PENALTY, L2_PENALTY = 0.05, 0.002


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    texts: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Self:
        """Compute log-scaled, length-normalized term frequencies for words and stems."""
        lengths = np.zeros(len(texts))
        cells = [np.zeros(0, np.int64)]
        counts = [np.zeros(0, np.float32)]
        for segments in segment_batches(texts):
            words = Words([segment.text for segment in segments])
            text_ids = np.array([segment.row for segment in segments])
            np.add.at(lengths, text_ids, words.counts)
            batch_cells, batch_counts = np.unique(
                _encode_cell_indices(words, text_ids[words.owners]), return_counts=True
            )
            if segments[0].offset:
                # This batch continues a long text, so merge in the previous batch's counts.
                batch_cells, inverse = np.unique(
                    np.append(cells.pop(), batch_cells), return_inverse=True
                )
                batch_counts = np.bincount(
                    inverse, np.append(counts.pop(), batch_counts)
                )
            cells.append(batch_cells)
            counts.append(batch_counts.astype(np.float32))
        return cls._of_counts(cells, counts, lengths)

    @classmethod
    def of_passages(
        cls, texts: Sequence[str], feature_mask: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Return selected features for full texts, then passages, plus each row's text index."""
        lengths = np.zeros(len(texts), np.int64)
        batches = [np.zeros(0, np.int64)]
        offset = 0
        for segments in segment_batches(texts):
            words = Words([segment.text for segment in segments])
            np.add.at(lengths, [segment.row for segment in segments], words.counts)
            batches.append(
                np.sort(
                    _encode_cell_indices(
                        words, offset + np.arange(len(words.owners)), feature_mask
                    )
                )
            )
            offset += len(words.owners)

        positions, columns = np.divmod(np.concatenate(batches), 2**FEATURE_BITS)
        text_ids, span_starts, sizes = _passage_spans(lengths)
        starts, stops = np.searchsorted(positions, [span_starts, span_starts + sizes])
        rows = np.repeat(np.arange(len(text_ids)), stops - starts)
        span_columns = columns[starts[rows] + _concat_ranges(stops - starts)]
        cells, counts = np.unique(
            rows << FEATURE_BITS | span_columns, return_counts=True
        )
        return cls._of_counts([cells], [counts.astype(np.float32)], sizes), text_ids

    @classmethod
    def _of_counts(
        cls, cells: list[np.ndarray], counts: list[np.ndarray], lengths: np.ndarray
    ) -> Self:
        rows = np.concatenate(
            [(batch >> FEATURE_BITS).astype(np.int32) for batch in cells]
        )
        columns = np.concatenate(
            [(batch % 2**FEATURE_BITS).astype(np.int32) for batch in cells]
        )
        scales = np.sqrt(
            2 * LENGTH_SMOOTHING_WORDS / (lengths + LENGTH_SMOOTHING_WORDS),
            dtype=np.float32,
        )
        return cls(
            len(lengths), rows, columns, np.log1p(np.concatenate(counts)) * scales[rows]
        )

    def only(self, columns: np.ndarray) -> Self:
        """Select the given columns and reindex them in that order."""
        column_map = np.full(2**FEATURE_BITS, -1, np.int16)
        column_map[columns] = np.arange(len(columns))
        new_columns = column_map[self.columns]
        indices = np.flatnonzero(new_columns >= 0)
        return type(self)(
            self.texts, self.rows[indices], new_columns[indices], self.values[indices]
        )

    def texts_per_column(self, row_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns[row_mask[self.rows]], minlength=2**FEATURE_BITS)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.texts)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


@dataclass(frozen=True)
class Link:
    """A logistic regression over selected word features and the preceding links' predictions."""

    columns: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        prev_probs: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
    ) -> Self:
        """Fit on the texts with a positive sample weight.

        Word weights are constrained to be non-negative, so benign words cannot offset abusive
        ones, and a text with no known words gets the lowest probability.
        """
        train_mask = sample_weight > 0
        columns = _select_features(
            features, train_mask & (labels == 1), train_mask & (labels == 0)
        )
        word_features = features.only(columns)
        link = cls(
            columns,
            np.zeros(len(columns)),
            np.zeros(prev_probs.shape[1]),
            np.full(1, -4.0),
        )
        weights = {
            "words": link.word_weights,
            "chain": link.chain_weights,
            "bias": link.bias,
        }
        optimizer = Adam(weights, LEARNING_RATE, FIT_STEPS)
        for _ in range(FIT_STEPS):
            errors = sample_weight * (link._apply(word_features, prev_probs) - labels)
            word_penalty = L1_PENALTY + L2_PENALTY * link.word_weights
            optimizer.step(
                {
                    "words": word_features.transposed_times(errors, len(columns))
                    + word_penalty,
                    "chain": errors @ prev_probs + L2_PENALTY * link.chain_weights,
                    "bias": errors.sum(keepdims=True),
                }
            )
            np.maximum(link.word_weights, 0, out=link.word_weights)
        return link

    def probabilities(self, features: Features, prev_probs: np.ndarray) -> np.ndarray:
        return self._apply(features.only(self.columns), prev_probs)

    def _apply(self, word_features: Features, prev_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            word_features.times(self.word_weights)
            + prev_probs @ self.chain_weights
            + self.bias
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier that applies its fitted links in order."""

    links: list[Link]

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: np.ndarray,
        sample_weight: np.ndarray,
        folds: int,
    ) -> Self:
        """Fit one link per column of ``labels``, whose values are 0, 1, or NaN if unknown."""
        features, links = Features.of(texts), []
        prev_probs = np.zeros((len(texts), 0))
        for link_number, targets in enumerate(labels.T, start=1):
            fit_args = (
                features,
                prev_probs,
                np.nan_to_num(targets),
                sample_weight * ~np.isnan(targets),
            )
            links.append(Link.fit(*fit_args))
            if link_number < labels.shape[1]:
                prev_probs = np.column_stack(
                    [prev_probs, predict_out_of_fold(*fit_args, folds)]
                )
        return cls(links)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return a (texts, links) matrix of the max probability over each text and its passages."""
        feature_mask = np.zeros(2**FEATURE_BITS, bool)
        feature_mask[np.concatenate([link.columns for link in self.links])] = True
        features, text_ids = Features.of_passages(texts, feature_mask)
        probs = np.zeros((features.texts, 0))
        for link in self.links:
            probs = np.column_stack([probs, link.probabilities(features, probs)])
        max_probs = np.zeros((len(texts), len(self.links)))
        np.maximum.at(max_probs, text_ids, probs)
        return max_probs


def predict_out_of_fold(
    features: Features,
    prev_probs: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    folds: int,
) -> np.ndarray:
    """Predict each text's probability using a link fitted on the other folds."""
    fold_ids = np.arange(features.texts) % folds
    probs = np.zeros(features.texts)
    for fold in range(folds):
        holdout_mask = fold_ids == fold
        link = Link.fit(features, prev_probs, labels, sample_weight * ~holdout_mask)
        probs[holdout_mask] = link.probabilities(features, prev_probs)[holdout_mask]
    return probs


def _passage_spans(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, word offsets and sizes for full texts, then passages of long texts.

    Word offsets are global across all texts. Each text's last passage is aligned with the end of
    the text so that it has the full size.
    """
    stride = PASSAGE_WORDS // 2
    max_offsets = lengths - PASSAGE_WORDS
    counts = np.where(max_offsets > 0, (max_offsets - 1) // stride + 2, 0)
    text_ids = np.arange(len(lengths))
    text_starts = np.cumsum(lengths) - lengths
    parent_ids = text_ids.repeat(counts)
    starts = text_starts[parent_ids] + np.minimum(
        stride * _concat_ranges(counts), max_offsets[parent_ids]
    )
    sizes = np.full(len(parent_ids), PASSAGE_WORDS)
    return (
        np.append(text_ids, parent_ids),
        np.append(text_starts, starts),
        np.append(lengths, sizes),
    )


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - (np.cumsum(counts) - counts).repeat(counts)


def _encode_cell_indices(
    words: Words, rows: np.ndarray, feature_mask: np.ndarray | None = None
) -> np.ndarray:
    """Pack the row and column index of each word or stem occurrence into a single integer."""
    is_long = words.stops - words.starts > STEM_CHARS
    stem_hashes = mix64(
        words.hash_spans(words.starts[is_long], words.starts[is_long] + STEM_CHARS)
    )
    columns = (np.append(words.hashes, stem_hashes) >> (64 - FEATURE_BITS)).astype(
        np.int64
    )
    cells = np.append(rows, rows[is_long]) << FEATURE_BITS | columns
    return cells if feature_mask is None else cells[feature_mask[columns]]


def _select_features(
    features: Features, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Select the columns with the highest precision, smoothed to penalize rare features."""
    pos_doc_freq = features.texts_per_column(is_positive)
    columns = np.flatnonzero(pos_doc_freq >= 2)
    pos_counts = pos_doc_freq[columns]
    neg_counts = features.texts_per_column(is_negative)[columns]
    precision = pos_counts / (pos_counts + neg_counts + PRIOR_PSEUDOCOUNT)
    top_k = np.argsort(-precision, kind="stable")[:FEATURES_PER_LINK]
    above_chance = (
        pos_counts[top_k] * is_negative.sum() > neg_counts[top_k] * is_positive.sum()
    )
    return columns[top_k[above_chance]]
