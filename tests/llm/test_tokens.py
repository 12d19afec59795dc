"""Tests for encoding parity with `tokenizers`, and for Elias-Fano and token file round trips."""

import math
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starmart.llm import queries, tokens
from starmart.llm.corpus import read_table
from starmart.llm.elias_fano import EliasFano
from starmart.llm.token_file import TokenFile, TokenFileWriter
from starmart.llm.token_store import read_tokens, write_tokens
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, create_df, prose

TEXT_FRAGMENTS = [
    *"aZ9é×ж中 .'\n\r\t\0\x1c\x7f\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.Vocabulary.from_file()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
@example(texts=["\n\n", "0", "a  ", "b", ""])
def test_cached_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    actual = vocabulary.encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == list(map(plain_ids, texts))


def test_cache_collisions_and_evictions_do_not_change_token_ids(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 3)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 3000)
    encoder = tokens.Encoder(vocabulary.definition)
    for text in map(prose, range(10)):
        assert encoder.encode([text.encode()])[0].tolist() == plain_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  A\nTest."
    [actual] = tokens.Encoder(path.read_text()).encode([text.encode()])
    expected = Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False)
    assert actual.tolist() == expected.ids


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)), st.integers(1, 300))
def test_elias_fano_round_trips_sorted_values(values, repeats):
    values = np.sort(np.array(values * repeats, np.uint64))
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert np.array_equal(encoded.take(np.arange(len(values))[::-1]), values[::-1])


def test_elias_fano_overhead_is_under_one_bit_per_offset():
    offsets = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    encoded = EliasFano.encode(offsets)
    min_bits = math.log2(math.e * offsets[-1] / len(offsets))
    assert 8 * len(encoded.to_bytes()) / len(offsets) < min_bits + 1
    assert encoded[77_777] == offsets[77_777]
    with pytest.raises(IndexError):
        encoded[100_000]
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("size", [2**16, 2**16 + 1])
def test_token_file_supports_doc_id_lookup_and_max_token_id(size):
    sink = pa.BufferOutputStream()
    ids = [None, -(2**63), 7, 7, 2**63 - 1]
    writer = TokenFileWriter(sink, size)
    for length, doc_id in enumerate(ids):
        writer.add(doc_id, np.full(length, size - 1))
    writer.finish()
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids(range(5)) == ids
    assert [list(token_file.find(key)) for key in (7, 8, 2**63 - 1)] == [
        [2, 3],
        [],
        [4],
    ]
    assert [part.tolist() for part in token_file.read(range(2, 4))] == [
        [1, 3, 6],
        [size - 1] * 5,
    ]
    assert token_file.runs(tokens=3) == [range(3), range(3, 4), range(4, 5)]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd, vocabulary, plain_ids, tmp_path
):
    write_tokens(
        odd, str(tmp_path / "a folder"), vocabulary, end_id=70_000, file_tokens=200
    )
    rows = sorted(
        read_tokens(spark, str(tmp_path / "a folder")).collect(), key=lambda r: r.start
    )
    assert [(row.doc_id,) for row in rows] == collect_sorted_rows(odd, "doc_id")
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, [*plain_ids(text), 70_000]) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_read_ignores_orphaned_files_and_filters_by_doc_id(
    large_spark, vocabulary, tmp_path
):
    documents = create_df(large_spark, [(n, prose(n)) for n in range(90)])
    output_dir = str(tmp_path)
    assert (
        write_tokens(documents, output_dir, vocabulary, 2, file_tokens=2000).count() > 6
    )
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "00000-lost.tokens").write_bytes(b"half a file")
    stored = collect_sorted_rows(read_tokens(large_spark, output_dir))
    assert len(stored) == 90
    assert collect_sorted_rows(read_tokens(large_spark, output_dir, [71, 3, 404])) == [
        stored[3],
        stored[71],
    ]
    with pytest.raises(AnalysisException, match="exists"):
        write_tokens(documents, output_dir, vocabulary, 2)


def test_empty_input_writes_no_token_files(spark, empty, vocabulary, tmp_path):
    assert write_tokens(empty, str(tmp_path), vocabulary, 2).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_tokenizer(spark, corpus, plain_ids):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, corpus, "documents"), "doc_id", "text"
    ):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, corpus)) == expected
