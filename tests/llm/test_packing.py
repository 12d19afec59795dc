"""Tests for best-fit packing: agreement with brute force and packing constraints."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.best_fit import pack_best_fit
from starmart.llm.packing import assemble_sequences, pack_documents, pack_lengths
from starmart.llm.token_store import read_tokens, write_tokens
from starmart.llm.tokens import Vocabulary
from starmart.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, create_df, prose

LENGTH_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
LABEL_STRATEGY = st.sampled_from([None, "a", "b", "c"])


def collect_validated_bins(pieces, capacity, per_source):
    """Group pieces by bin, asserting contiguous offsets and capacity, source and cluster limits."""
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        assert 0 < piece.n_tokens <= capacity - piece.bin_offset
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        for column, limit in (("source", per_source), ("cluster", 1)):
            counts = Counter(
                piece[column] for piece in bin_pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return bins


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), LABEL_STRATEGY, LABEL_STRATEGY), max_size=40
    ),
    st.integers(1, 3),
)
def test_assigns_each_item_to_fullest_compatible_bin(items, per_source):
    bins = []
    for item, placement in zip(
        items, pack_best_fit(items, 12, per_source), strict=True
    ):
        size, source, cluster = item
        candidates = [
            (bin_id, used)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(other[0] for other in bin_items)) + size <= 12
            and (
                source is None
                or [other[1] for other in bin_items].count(source) < per_source
            )
            and (cluster is None or cluster not in [other[2] for other in bin_items])
        ]
        assert placement == max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins += [] if candidates else [[]]
        bins[placement[0]].append(item)


def test_skewed_source_packs_efficiently_regardless_of_partitioning(large_spark):
    rng = random.Random(0)
    rows = [
        (n, str(n % 3 and n % 20), n // 2, rng.randint(1, 130)) for n in range(3000)
    ]
    lengths = create_df(large_spark, rows, LENGTH_SCHEMA)
    pieces = pack_lengths(lengths, capacity=100, group_pieces=500).collect()
    bins = collect_validated_bins(pieces, capacity=100, per_source=2)
    assert sum(row[3] for row in rows) / (100 * len(bins)) > 0.97
    assert sorted((p.doc_id, p.piece, p.token_start, p.n_tokens) for p in pieces) == [
        (doc_id, start // 100, start, min(total - start, 100))
        for doc_id, _, _, total in rows
        for start in range(0, total, 100)
    ]
    repacked = pack_lengths(lengths.repartition(7), capacity=100, group_pieces=500)
    assert sorted(repacked.collect()) == sorted(pieces)


def test_separates_duplicates_and_skips_rows_without_tokens(spark):
    rows = [(1, None, 5, 1)] * 30 + [(2, "a", None, 0), (3, "a", None, None)]
    pieces = pack_lengths(create_df(spark, rows, LENGTH_SCHEMA), group_pieces=8)
    assert sorted(Counter(collect_sorted_rows(pieces, "bin_id")).values()) == [1] * 30
    with pytest.raises(ValueError, match="positive"):
        pack_lengths(pieces, capacity=0)


def test_packs_all_tokens_of_edge_case_rows(odd, empty):
    vocabulary = Vocabulary.from_file()
    expected = Counter()
    actual = Counter()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(tokenizer.encode(text or "").ids) + 1
    for bin_pieces in collect_validated_bins(
        pack_documents(odd, vocabulary).collect(), 2048, 2
    ).values():
        for piece in bin_pieces:
            actual[piece.doc_id] += piece.n_tokens
    assert actual == expected
    assert pack_documents(empty, vocabulary).isEmpty()


def test_accepts_custom_cluster_column(spark):
    documents = create_df(spark, [(n, f"text {n}", str(n % 2)) for n in range(6)])
    pieces = pack_documents(
        documents, Vocabulary.from_file(), cluster=F.col("lang")
    ).collect()
    assert [
        len(bin_pieces)
        for bin_pieces in collect_validated_bins(pieces, 2048, 2).values()
    ] == [2, 2, 2]


def test_assembled_sequences_decode_to_original_documents(spark, tmp_path):
    vocabulary = Vocabulary.from_file()
    texts = {n: prose(n, 3 * n) for n in range(20)}
    documents = create_df(spark, texts.items())
    write_tokens(documents, str(tmp_path), vocabulary, end_id=50256)
    pieces = materialize(pack_documents(documents, vocabulary, capacity=64))
    piece_tokens = {}
    for row in assemble_sequences(pieces, read_tokens(spark, str(tmp_path))).collect():
        segments = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        piece_tokens |= {
            (row.bin_id, doc_id): ids
            for doc_id, ids in zip(row.doc_ids, segments, strict=True)
        }
    doc_tokens = defaultdict(list)
    for _, bin_id, doc_id in collect_sorted_rows(pieces, "piece", "bin_id", "doc_id"):
        doc_tokens[doc_id] += piece_tokens[bin_id, doc_id].tolist()
    decode = Tokenizer.from_str(vocabulary.definition).decode
    assert {doc_id: decode(ids) for doc_id, ids in doc_tokens.items()} == texts


def test_query_packs_all_documents_with_little_padding(spark, corpus):
    pieces = queries.packed_sequences(spark, corpus).collect()
    assert len({piece.doc_id for piece in pieces}) == 1000
    assert sum(piece.n_tokens for piece in pieces) > 0.98 * 2048 * len(
        collect_validated_bins(pieces, 2048, 2)
    )
