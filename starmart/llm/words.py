"""Vectorized tokenization of texts into case-folded, hashed words, with no per-word Python loop."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

# Character class bit flags. Characters with no flag set are word separators.
LETTER, DIGIT, CAPITAL, IDEOGRAPH = 1, 2, 4, 8
# Kana and Han are written without spaces, so each of their characters counts as a word.
IDEOGRAPH_RANGES = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x33480),
)
# Unicode has no letters or digits at or above this code point.
TABLE_END = 0x34000

SEGMENT_CHARS = 2**17
# Hash multiplier: the fractional part of the golden ratio. It is odd, so invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Segment:
    """A substring of the text at index ``row``, starting at character ``offset``."""

    row: int
    offset: int
    text: str


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    category_flags = {"L": LETTER, "M": LETTER, "N": DIGIT}
    characters = list(map(chr, range(TABLE_END)))
    traits = np.array(
        [category_flags.get(unicodedata.category(c)[0], 0) for c in characters],
        dtype=np.uint8,
    )
    is_letter = traits == LETTER
    traits[is_letter & np.array([c.isupper() for c in characters])] |= CAPITAL
    for start, stop in IDEOGRAPH_RANGES:
        traits[start:stop][is_letter[start:stop]] |= IDEOGRAPH
    folded = np.array([ord(c.casefold()[0]) for c in characters], dtype=np.uint32)
    return traits, np.where(traits, folded, 0)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


def classify_characters(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class flags and case-folded code point (both 0 for separators)."""
    traits, folded = _character_tables()
    return traits.take(points, mode="clip"), folded.take(points, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


@cache
def _cached_powers(base: int) -> np.ndarray:
    return _powers(base, 4 * SEGMENT_CHARS)


class SpanHasher:
    """Computes the polynomial hash of any span of a sequence in constant time from prefix sums."""

    def __init__(self, values: np.ndarray):
        powers, self._backward = (
            (
                _cached_powers(base)
                if len(values) <= 4 * SEGMENT_CHARS
                else _powers(base, len(values))
            )
            for base in (BASE, pow(BASE, -1, 2**64))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[stops] - self._sums[starts]) * self._backward[starts])


class Words:
    """Tokenized texts, stored as parallel arrays. A word is a run of letters and digits.

    ``starts`` and ``stops`` are positions in the concatenated texts, which ``points`` and
    ``traits`` describe per character. ``owners`` holds the index of each word's source text.
    """

    def __init__(self, texts: Sequence[str]):
        points = code_points("\n".join(["", *texts, ""]))
        # "ß" uppercases to "SS", so expand it to two positions that each fold to "s".
        sharp_s = np.flatnonzero(points == ord("ß"))
        self.points = np.insert(points, sharp_s, ord("ß"))
        self._inserted = sharp_s + np.arange(len(sharp_s))
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])

        self.traits, folded = classify_characters(self.points)
        self.hash_spans = SpanHasher(folded)
        in_word = self.traits != 0
        is_ideograph = self.traits >= IDEOGRAPH
        is_boundary = (
            (in_word[:-1] != in_word[1:]) | is_ideograph[:-1] | is_ideograph[1:]
        )
        self.starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        self.stops = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        self.hashes = self.hash_spans(self.starts, self.stops)
        shifted_starts = self._text_starts + np.searchsorted(sharp_s, self._text_starts)
        self.counts = np.diff(np.searchsorted(self.starts, shifted_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def offsets_in_text(
        self, positions: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert start or stop positions to code point offsets within their source texts."""
        return (
            positions
            - np.searchsorted(self._inserted, positions)
            - self._text_starts[text_ids]
        )


def segment_batches(
    texts: Sequence[str], overlap_words: int = 0
) -> Iterator[list[Segment]]:
    """Yield size-bounded batches of text segments, splitting long texts at word boundaries.

    Each segment overlaps the next segment of the same text by ``overlap_words`` words.
    """
    rest_of_word = re.compile(r"\w*")
    overlap = re.compile(rf"(?:\W*+\w++){{0,{overlap_words}}}")
    batch, size = [], 0
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            stop = rest_of_word.match(text, min(start + SEGMENT_CHARS, len(text))).end()
            batch.append(
                Segment(row, start, text[start : overlap.match(text, stop).end()])
            )
            start, size = stop, size + len(batch[-1].text) + 1
            if size >= SEGMENT_CHARS:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch
