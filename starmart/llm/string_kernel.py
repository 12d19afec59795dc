"""Kernel ridge regression on a blended-spectrum presence kernel, with Nyström landmarks.

The kernel counts the character n-grams, up to a maximum length, that two passages share, normalized
so that self-similarity is 1 (Ionescu, Popescu and Cahill, "Can characters reveal your native
language?", 2014). Feature hashing maps n-grams to the columns of a presence matrix, so a block of
kernel values can be computed with a single matrix product.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np

from starmart.llm.words import LETTER, code_points, classify_characters

MAX_NGRAM_LENGTH = 4
COLUMN_BITS = 14
BLOCK_PASSAGES = 32
# Knuth's multiplier for hashing 32-bit values.
HASH_MULTIPLIER = np.uint32(2654435761)
# Landmark kernel eigenvalues below this fraction of the largest are discarded as noise.
MIN_EIGENVALUE = 1e-6


def presence(passages: Sequence[str]) -> np.ndarray:
    """Return one L2-normalized row of hashed n-gram presence features per passage.

    Passages are case-folded and padded with spaces at both ends. Non-letters are treated as spaces.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    char_flags, folded = classify_characters(
        code_points("".join(f" {passage}{padding}" for passage in passages))
    )
    letters = folded * (char_flags & LETTER)
    lengths = [len(passage) + MAX_NGRAM_LENGTH for passage in passages]
    row_starts = (np.arange(len(passages)) << COLUMN_BITS).repeat(lengths)

    present = np.zeros((len(passages), 1 << COLUMN_BITS), bool)
    ngram_hashes = np.ones(len(letters) + 1, np.uint32)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        ngram_hashes = (ngram_hashes[:-1] + letters[length - 1 :]) * HASH_MULTIPLIER
        flat_indices = row_starts[length - 1 :] + (ngram_hashes >> (32 - COLUMN_BITS))
        within_passage = row_starts[length - 1 :] == row_starts[: len(ngram_hashes)]
        present.ravel()[flat_indices[within_passage]] = True
    nonzero_counts = np.array([np.count_nonzero(row) for row in present], np.float32)
    return present * (nonzero_counts**-0.5)[:, None]


def times(passages: Sequence[str], matrix: np.ndarray) -> np.ndarray:
    """Compute ``presence(passages) @ matrix`` one block of rows at a time."""
    return np.vstack(
        [matrix[:0], *(block @ matrix for block in _iter_feature_blocks(passages))]
    )


def fit_ridge(
    passages: Sequence[str],
    targets: np.ndarray,
    landmarks: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit kernel ridge regression and return one coefficient per landmark and target column.

    ``landmarks`` are ``presence`` rows, and the coefficients apply to kernel values against them.
    The passages' kernel values are whitened by the inverse square root of the landmark kernel
    matrix to obtain Nyström features (Williams and Seeger, 2001). All target columns are then
    solved for at once.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    above_cutoff = eigenvalues > MIN_EIGENVALUE * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = times(passages, landmarks.T) @ whitening
    normal_matrix = features.T @ features + l2_penalty * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, features.T @ targets)


def _iter_feature_blocks(passages: Sequence[str]) -> Iterator[np.ndarray]:
    return map(presence, batched(passages, BLOCK_PASSAGES))
