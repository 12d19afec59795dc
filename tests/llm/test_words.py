"""Tests for the helpers shared by all text operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import words
from starmart.llm.training import SampleSize, draw_sample
from starmart.llm.workers import ROW_BYTES, bounded_slices
from tests.llm.samples import create_df, prose


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAsSßéÉжЖ19 .\n_中", max_size=20), max_size=5))
def test_word_spans_and_hashes_match_regex_tokenization(texts):
    tokens = words.Words(texts)
    matches = [
        (n, m)
        for n, text in enumerate(texts)
        for m in re.finditer(r"中|[^\W_中]+", text)
    ]
    spans = (
        tokens.offsets_in_text(offsets, tokens.owners)
        for offsets in (tokens.starts, tokens.stops)
    )
    assert list(zip(tokens.owners, *spans, strict=True)) == [
        (n, *m.span()) for n, m in matches
    ]
    casefolded_words = [match[0].casefold() for _, match in matches]
    pairs = set(zip(casefolded_words, tokens.hashes, strict=True))
    assert len(pairs) == len(set(casefolded_words)) == len(set(tokens.hashes))


def test_segments_cover_long_texts_without_splitting_words(monkeypatch):
    monkeypatch.setattr(words, "SEGMENT_CHARS", 50)
    texts = ["short", "", prose(1), "x" * 200]
    segments = [segment for batch in words.segment_batches(texts) for segment in batch]
    for row, text in enumerate(texts):
        row_segments = [segment.text for segment in segments if segment.row == row]
        assert "".join(row_segments) == text
        assert re.findall(r"\w+", " ".join(row_segments)) == re.findall(r"\w+", text)


def test_slices_are_bounded_and_cover_all_rows():
    texts = [b"x" * size for size in (0, 0, 5000, 10, 700, 700, 0)] * 5
    batches = [texts[rows] for rows in bounded_slices(pa.array(texts), size=2000)]
    assert sum(batches, []) == texts
    assert all(
        sum(len(text) + ROW_BYTES for text in batch[1:]) <= 2000 for batch in batches
    )
    assert bounded_slices(pa.array([], pa.binary())) == []


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    texts = ("copy" if n % 3 == 1 else f"text {n:05}" for n in range(900))
    rows = [(n, text, "rare" if n < 30 else "usual") for n, text in enumerate(texts)]
    documents = create_df(spark, rows)
    labels = documents.select("doc_id", "lang")
    size = SampleSize(documents=50, text_bytes=300)
    sample = draw_sample(documents, labels, "lang", size)
    assert 290 < sum(map(len, sample.texts)) <= 300
    assert sample.texts.count(b"copy") <= 2
    is_rare = [label == "rare" for label in sample.labels["lang"].to_pylist()]
    assert 0.3 < sum(is_rare) / len(is_rare) < 0.7
    assert round(sample.weights[is_rare].sum() / sample.weights.sum() * 900) == 30
    resampled = draw_sample(
        documents.repartition(5), labels.repartition(3), "lang", size
    )
    assert resampled.texts == sample.texts
