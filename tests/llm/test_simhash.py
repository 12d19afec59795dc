"""Tests for SimHash fingerprints and near-duplicate search against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import hamming, queries, simhash
from starmart.llm.corpus import read_table
from starmart.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_connected_components,
    create_df,
    prose,
)


def reference_simhash(text, shingle_size=4):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def expected_components(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    component_ids = {}
    for group in find_near_duplicate_groups([value for _, value in fingerprints], 4):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return sorted(
        (
            (doc_id, f"{value:016x}", component_ids[value])
            for doc_id, value in fingerprints
        ),
        key=str,
    )


def collect_components(df):
    return sorted(
        collect_sorted_rows(df, "doc_id", "fingerprint", "component_id"), key=str
    )


def flip_bits(value, bits):
    unsigned = value % 2**64 ^ sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> 63 << 64)


@settings(deadline=None, database=None)
@given(
    st.text("aBÉ \t\n\x0b\x1c\xa0", max_size=40), st.integers(1, 5), st.integers(1, 50)
)
def test_fingerprints_match_reference_for_any_chunk_size(
    text, shingle_size, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "STRETCH_BYTES", chunk_bytes)
        assert simhash.simhash(
            text.encode(), shingle_size
        ) % 2**64 == reference_simhash(text, shingle_size)


@pytest.mark.parametrize("distance", range(6))
def test_components_match_brute_force_at_each_hamming_distance(spark, distance):
    rng = random.Random(distance)
    values = {0, -1, -(2**63), 2**63 - 1}
    for bits in [range(64), range(54, 64), range(10)] * 12:
        value = flip_bits(rng.getrandbits(64), [])
        for _ in range(4):
            values.add(
                value := flip_bits(
                    value, rng.sample(bits, distance + rng.randint(0, 1))
                )
            )
    edges = hamming.build_similarity_edges(
        create_df(spark, zip(values), "fingerprint long"), distance
    )
    assert find_connected_components(
        values, edges.collect()
    ) == find_near_duplicate_groups(values, distance)


def test_splitting_dense_cluster_across_buckets_preserves_connectivity(large_spark):
    rng = random.Random(0)
    values = {
        flip_bits(-12345, rng.sample(range(64), rng.randint(1, 5))) for _ in range(300)
    }
    fingerprints = materialize(create_df(large_spark, zip(values), "fingerprint long"))
    buckets = hamming.assign_buckets(fingerprints, radius=2, bucket_variants=50_000)
    assert len(collect_sorted_rows(buckets.select("free_bits").distinct())) > 2
    edges = hamming.build_similarity_edges(
        fingerprints, 4, bucket_variants=50_000
    ).collect()
    assert find_connected_components(values, edges) == find_near_duplicate_groups(
        values, 4
    )


def test_groups_frequent_duplicates_and_transitive_near_duplicates(large_spark):
    words, rows = prose(1, 1500).split(), []
    for doc_id in range(0, 300, 3):
        words[5 * doc_id] = "edited"
        rows += [
            (doc_id, " ".join(words)),
            (doc_id + 1, prose(0)),
            (doc_id + 2, prose(doc_id + 2)),
        ]
    documents = materialize(create_df(large_spark, rows))
    assert collect_components(
        simhash.find_near_duplicates(documents)
    ) == expected_components(rows)


def test_deduplicates_edge_cases_to_one_row_per_component(odd, empty):
    assert collect_components(simhash.find_near_duplicates(odd)) == expected_components(
        EDGE_CASE_ROWS
    )
    deduplicated = simhash.drop_near_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "key") == [
        (doc_id, "theirs") for doc_id in (None, -(2**63), 1, 4, 5, 6, 7, 7, 8)
    ]
    assert simhash.find_near_duplicates(empty).isEmpty()


def test_query_matches_brute_force(spark, corpus):
    expected = expected_components(read_table(spark, corpus, "documents").collect())
    assert (
        collect_components(queries.near_duplicate_components(spark, corpus)) == expected
    )
