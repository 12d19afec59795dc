"""Normalize text into templates with typed placeholders for numbers, names, units and pronouns.

"Mary Ann walks 3.5 km to her school" and "Tom walks twelve miles to his school" both become
``<name> walks <number> <unit> to <pronoun> school``. Case and punctuation are ignored.
"""

from dataclasses import dataclass
from functools import cache, cached_property
from typing import Self

import numpy as np

from starmart.llm.words import CAPITAL, DIGIT, LETTER, SpanHasher, Words, mix64

PLAIN, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words. A word that starts with a digit is a number regardless of language.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
# Units of time, length, area, mass, volume and money with a regular "s" plural.
COUNTABLE_UNITS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre yard mile acre hectare milligram gram kilogram ton tonne ounce pound
    milliliter liter millilitre litre cup pint quart gallon cent dollar euro rupee degree""".split()
# Irregular units and abbreviations.
OTHER_UNITS = """
    inch inches foot feet penny pence yen percent ms sec min hr hrs mm cm km ft mph mg kg oz lb lbs
    ml usd eur gbp""".split()
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence-initial words that must not be classified as names when capitalized.
SENTENCE_OPENERS = """
    after all an and as at before but by calculate each every find for from given how if in it of on
    suppose that the then there these they this to we what when where which while who why with
    you""".split()
# Separators allowed within a single number or name, as in "1,200.50" and "Mary-Ann Lee".
JOINERS = [ord(character) for character in " ,.:/-'"]


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, as parallel arrays. ``values`` are hashes of the token text."""

    words: Words
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    @classmethod
    def literal(cls, words: Words) -> Self:
        """Build one literal token per word. Robust to case changes, which break name detection."""
        kinds = np.full(len(words.hashes), PLAIN, np.int8)
        return cls(words, words.owners, words.starts, words.stops, kinds, words.hashes)

    @classmethod
    def template(cls, words: Words) -> Self:
        """Tokenize numbers, names, units and pronouns as placeholders, merging multi-word spans."""
        kinds = _classify_words(words)
        same_kind = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != PLAIN))
        gaps = words.stops[same_kind]
        is_joined = (words.starts[same_kind + 1] == gaps + 1) & np.isin(
            words.points[gaps], JOINERS
        )
        merge_indices = same_kind[is_joined]
        first_indices = np.delete(np.arange(len(kinds)), merge_indices + 1)
        starts = words.starts[first_indices]
        stops = np.delete(words.stops, merge_indices)
        values = words.hash_spans(starts, stops)
        return cls(
            words,
            words.owners[first_indices],
            starts,
            stops,
            kinds[first_indices],
            values,
        )

    @cached_property
    def hash_windows(self) -> SpanHasher:
        """Hasher for token spans. Placeholders are hashed by kind only, ignoring their value."""
        placeholders = mix64(np.arange(PRONOUN + 1, dtype=np.uint64))
        return SpanHasher(
            np.where(self.kinds, placeholders.take(self.kinds), self.values)
        )


@cache
def _lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the lexicon words and their corresponding kinds."""
    words_by_kind = {
        NUMBER: NUMBER_WORDS,
        UNIT: [
            *COUNTABLE_UNITS,
            *(f"{unit}s" for unit in COUNTABLE_UNITS),
            *OTHER_UNITS,
        ],
        PRONOUN: PRONOUNS,
        PLAIN: SENTENCE_OPENERS,
    }
    words = Words([" ".join(entries) for entries in words_by_kind.values()])
    order = np.argsort(words.hashes)
    return (
        words.hashes[order],
        np.array(list(words_by_kind), np.int8)[words.owners[order]],
    )


def _classify_words(words: Words) -> np.ndarray:
    """Return the token kind of each word.

    A word outside the lexicon is a name if it starts with an uppercase then a lowercase letter.
    """
    first_flags = words.traits[words.starts]
    second_flags = words.traits[words.starts + 1]
    kinds = np.full(len(first_flags), PLAIN, np.int8)
    kinds[(first_flags == LETTER | CAPITAL) & (second_flags == LETTER)] = NAME
    kinds[first_flags == DIGIT] = NUMBER
    lexicon_hashes, lexicon_kinds = _lexicon()
    indices = np.minimum(
        np.searchsorted(lexicon_hashes, words.hashes), len(lexicon_hashes) - 1
    )
    return np.where(
        lexicon_hashes[indices] == words.hashes, lexicon_kinds[indices], kinds
    )
