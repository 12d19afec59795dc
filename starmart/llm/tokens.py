"""Tokenize texts with the ``tokenizers`` library, caching token ids per distinct word.

A byte-level BPE tokenizer never merges across pre-token boundaries. Texts are therefore split
into segments at guaranteed boundaries, only uncached segments are passed to the library, and the
token ids are assembled from the cache. The result is identical to encoding each full text, which
is the fallback for any other type of tokenizer.
"""

import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.words import SpanHasher
from starmart.llm.workers import decode_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TEXTS_PER_CALL = 64
# The cache is cleared once its segments and their token ids exceed this size.
CACHE_BYTES = 24 * 2**20
CACHE_SLOT_BITS = 21

# Byte classes used to find safe split points. The first three are never whitespace.
OTHER, ALPHANUMERIC, PUNCTUATION, SPACE, LINE_FEED, MAYBE_BLANK = range(6)
# ASCII control characters and the UTF-8 lead bytes of all non-ASCII whitespace.
MAYBE_BLANK_BYTES = bytes(range(32)) + b"\xc2\xe1\xe2\xe3"

# Matches single pre-token segments: an optional space, then Latin or Cyrillic letters. These are
# encoded in groups, joined by a separator that the vocabulary never merges with anything.
WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
WORDS_PER_TEXT = 32
SEPARATOR = "\0"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized with each task so executors don't need the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> Self:
        """Load a tokenizer definition, by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def encoder(self) -> "Encoder":
        """The process-wide encoder, whose cache is reused across tasks."""
        return _shared_encoder(self.definition)


class Encoder:
    """Encodes UTF-8 texts as token ids without adding special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.size = max(tokenizer.get_vocab().values()) + 1
        self._added = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._word_tokenizer = _without_pretokenization(tokenizer)
        self._cache = _PieceCache(self._encode_new)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return a uint32 array of token ids for each text."""
        if self._word_tokenizer is None:
            return list(_encode_in_batches(self._tokenizer, decode_texts(texts)))
        added_token_mask = [
            any(token in text for token in self._added) for text in texts
        ]
        flagged = list(zip(texts, added_token_mask, strict=True))
        cached_ids = self._encode_in_pieces(
            [text for text, has_added in flagged if not has_added]
        )
        fallback_ids = _encode_in_batches(
            self._tokenizer,
            decode_texts(text for text, has_added in flagged if has_added),
        )
        return [
            next(fallback_ids if has_added else cached_ids)
            for has_added in added_token_mask
        ]

    def _encode_in_pieces(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        boundaries = _pretoken_boundaries(content, text_offsets)
        segments = _binary_array(boundaries, content).dictionary_encode()
        offsets, ids = _buffers(
            self._cache.get(segments.dictionary).take(segments.indices)
        )
        starts = offsets[np.searchsorted(boundaries, text_offsets[1:-1])]
        yield from (part.view(np.uint32) for part in np.split(ids, starts))

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments, returning each one's token ids as bytes."""
        texts = np.array(decode_texts(segments.to_numpy(zero_copy_only=False)), object)
        is_word = np.array(pc.match_substring_regex(pa.array(texts, pa.string()), WORD))
        word_ids = self._encode_words(texts[is_word])
        other_ids = [
            ids.tobytes()
            for ids in _encode_in_batches(self._tokenizer, texts[~is_word])
        ]
        indices = (
            np.where(is_word, is_word.cumsum(), len(word_ids) + (~is_word).cumsum()) - 1
        )
        return pa.concat_arrays([word_ids, pa.array(other_ids, pa.binary())]).take(
            indices
        )

    def _encode_words(self, words: Iterable[str]) -> pa.Array:
        joined = (
            SEPARATOR.join(group) + SEPARATOR
            for group in batched(words, WORDS_PER_TEXT)
        )
        ids = np.concatenate(
            list(_encode_in_batches(self._word_tokenizer, [SEPARATOR, *joined]))
        )
        separator_indices = np.flatnonzero(ids == ids[0])
        starts = separator_indices - np.arange(len(separator_indices))
        return _binary_array(starts * ids.itemsize, np.delete(ids, separator_indices))


class _PieceCache:
    """Memoizes a bytes-to-bytes function, with vectorized lookups over Arrow arrays.

    Keys are compared byte for byte after the hash lookup, so a collision is just a cache miss.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._clear()

    def get(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > CACHE_BYTES:
            self._clear()
        offsets, content = _buffers(keys)
        slots = SpanHasher(content)(offsets[:-1], offsets[1:]) >> (64 - CACHE_SLOT_BITS)
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._keys.take(entries), keys))
        new_keys, entries[misses] = keys.take(misses), len(self._keys) + np.arange(
            len(misses)
        )
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._entries[slots[misses]] = entries[misses]
        return self._values.take(entries)

    def _clear(self) -> None:
        self._entries = np.zeros(2**CACHE_SLOT_BITS, np.int32)
        self._keys = self._values = pa.array([b""])


@lru_cache(maxsize=1)
def _shared_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _without_pretokenization(tokenizer: Tokenizer) -> Tokenizer | None:
    """Return an equivalent tokenizer for pre-split text, or None if pre-splitting is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_byte_bpe = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and isinstance(model, BPE)
    )
    if (
        not is_byte_bpe
        or tokenizer.normalizer is not None
        or pre_tokenizer.add_prefix_space
    ):
        return None
    affixes = model.continuing_subword_prefix or model.end_of_word_suffix
    if affixes or model.dropout or model.ignore_merges:
        return None
    word_tokenizer = Tokenizer(model)
    word_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    [(symbol, _)] = word_tokenizer.pre_tokenizer.pre_tokenize_str(SEPARATOR)
    return (
        word_tokenizer
        if [token for token in word_tokenizer.get_vocab() if symbol in token]
        == [symbol]
        else None
    )


def _encode_in_batches(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> Iterator[np.ndarray]:
    for batch in batched(texts, TEXTS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        yield from (np.array(encoding.ids, np.uint32) for encoding in encodings)


@cache
def _byte_class_table() -> bytes:
    classes = np.full(256, OTHER, np.uint8)
    classes[list((string.ascii_letters + string.digits).encode())] = ALPHANUMERIC
    classes[list(string.punctuation.encode())] = PUNCTUATION
    classes[list(MAYBE_BLANK_BYTES)] = MAYBE_BLANK
    classes[ord(" ")], classes[ord("\n")] = SPACE, LINE_FEED
    return classes.tobytes()


def _pretoken_boundaries(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the text boundaries and of guaranteed pre-token boundaries."""
    classes = np.frombuffer(content.translate(_byte_class_table()), np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = True
    is_newline = classes[:-1] == LINE_FEED
    before_nonspace = (classes[1:] < SPACE) & ~is_boundary[1:-1]
    # Letters and digits never share a pre-token with the punctuation that follows them.
    is_boundary[1:-1] |= (classes[:-1] == ALPHANUMERIC) & (classes[1:] == PUNCTUATION)
    # Whitespace before non-whitespace in the same text starts a pre-token; a newline also ends it.
    is_boundary[:-2] |= ((classes[:-1] == SPACE) | is_newline) & before_nonspace
    is_boundary[1:-1] |= is_newline & before_nonspace
    return np.flatnonzero(is_boundary)


def _binary_array(offsets: np.ndarray, content: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a binary array. The array must not be a slice."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    return offsets, np.frombuffer(content, np.uint8, offsets[-1])
