"""Find and remove near-duplicates using SimHash fingerprints of word shingles (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import document_join_key, unique_column_name
from starmart.llm.hamming import BITS, build_similarity_edges
from starmart.llm.workers import apply_text_udf
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup
from starmart.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Chunk size used when splitting a long text into words.
STRETCH_BYTES = 2**20


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. Each window of ``shingle_words``
    words, including duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a
    single shingle. A bit is 1 if it is set in more than half the hashes, so a blank text gives 0.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for batch in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, batch, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest non-null document id, or null if it has none.
    Null and blank texts have fingerprint zero and are matched like any other text.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    members, groups = _group(fingerprints, max_distance)
    components = lookup(
        members.select("fingerprint", "group"), groups, "group", spread_by="fingerprint"
    )
    salted = fingerprints.withColumn(
        "spread", F.xxhash64("key", F.spark_partition_id())
    )
    return lookup(
        salted, components, "fingerprint", spread_by="spread", sample_from=fingerprints
    ).select(
        F.col("key.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.col("first.key.id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per ``find_near_duplicates`` component.

    Keeps the row with the smallest id, breaking ties by text hash. If both are equal, an arbitrary
    one of the tied rows is kept.
    """
    _, groups = _group(_compute_fingerprints(documents, shingle_words), max_distance)
    key_col = unique_column_name(documents, "key")
    canonical_keys = groups.select(F.col("first.key").alias(key_col))
    deduplicated = documents.withColumn(key_col, document_join_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield a batch of shingles per text chunk, carrying trailing words over to the next chunk."""
    words, partial_word, num_words = [], b"", 0
    for start in range(0, len(text), STRETCH_BYTES):
        chunk = partial_word + text[start : start + STRETCH_BYTES].lower()
        new_words = chunk.split()
        ends_mid_word = start + STRETCH_BYTES < len(text) and not chunk[-1:].isspace()
        partial_word = new_words.pop() if ends_mid_word else b""
        words, num_words = words[
            max(len(words) - size + 1, 0) :
        ] + new_words, num_words + len(new_words)
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(size)), strict=False)
        )
    if 0 < num_words < size:
        yield iter([b" ".join(words)])


def _simhash_batch(texts: list[bytes], shingle_words: int) -> pa.Array:
    return pa.array([simhash(text, shingle_words) for text in texts], pa.int64())


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    hash_batch = partial(_simhash_batch, shingle_words=shingle_words)
    fingerprint = apply_text_udf(documents.sparkSession, hash_batch, "long").alias(
        "fingerprint"
    )
    return materialize(documents.select(document_join_key().alias("key"), fingerprint))


def _group(fingerprints: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Return each distinct fingerprint's ``group``, and each group's ``first`` document and ``size``.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the similarity search.
    """
    nulls_last = F.struct(F.col("key.id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), F.count("*").alias("size")
        )
    )
    components = connected_components(build_similarity_edges(distinct, max_distance))
    group = F.coalesce("component", "fingerprint").alias("group")
    joined = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    members = materialize(joined.select(*distinct.columns, group))
    aggregations = F.min("first").alias("first"), F.sum("size").alias("size")
    return members, members.groupBy("group").agg(*aggregations)
