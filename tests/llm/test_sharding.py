"""Tests for rendezvous hashing: agreement with a reference and minimal movement on rebalance."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.corpus import read_table
from starmart.llm.sharding import (
    assign_shards,
    equal_shards,
    plan_rebalance,
    shard_for_key,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS

NUM_RECORDS = 30_000
WEIGHTS = {0: 1.0, 1: 1.0, 5: 3.0, 9: 0.5}


def reference_shard(key, shard_weights):
    def score_shard(shard):
        seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
        hash_value = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed)
        return shard_weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(shard_weights, key=score_shard)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_slots_follow_key_order(any_spark):
    rows = (
        assign_shards(any_spark.range(NUM_RECORDS), "id", WEIGHTS)
        .orderBy("id")
        .collect()
    )
    sizes = Counter()
    for row in rows:
        assert (row.shard, row.slot) == (
            reference_shard(row.id, WEIGHTS),
            sizes[row.shard],
        )
        sizes[row.shard] += 1
    for shard, weight in WEIGHTS.items():
        assert sizes[shard] / NUM_RECORDS == pytest.approx(weight / 5.5, abs=0.01)


@pytest.mark.parametrize(
    ("after", "end", "shard", "share"),
    [
        (WEIGHTS | {2: 1.5}, "to_shard", 2, 1.5 / 7),
        (WEIGHTS | {9: 1.0}, "to_shard", 9, 1 / 6 - 0.5 / 5.5),
        ({0: 1.0, 5: 3.0, 9: 0.5}, "from_shard", 1, 1 / 5.5),
    ],
)
def test_rebalance_moves_records_only_to_or_from_changed_shard(
    spark, after, end, shard, share
):
    [moved] = (
        plan_rebalance(spark.range(NUM_RECORDS), "id", WEIGHTS, after)
        .groupBy(end)
        .count()
        .collect()
    )
    assert tuple(moved) == (shard, pytest.approx(share * NUM_RECORDS, rel=0.05))


def test_hot_key_is_distributed_across_tasks(large_spark):
    records = large_spark.range(9000, numPartitions=12).selectExpr("'hot' AS name")
    sharded = assign_shards(records, "name", WEIGHTS)
    assert_contiguous_slots(sharded.collect())
    assert len(sharded.inputFiles()) > 1


def test_assigns_slots_to_all_edge_case_rows(odd, empty, capsys):
    sharded = assign_shards(odd, "doc_id", WEIGHTS)
    rows = sharded.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.shard == reference_shard(row.doc_id, WEIGHTS) for row in rows)
    assert {(row.first, row.position, row.row, row["a.b"]) for row in rows} == {
        ("theirs",) * 4
    }
    assert_contiguous_slots(rows)
    assert assign_shards(empty, "doc_id", WEIGHTS).isEmpty()
    sharded.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("shards", [{}, {0: 0.0}, {0: 1.0, 1: math.nan}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weight"):
        shard_for_key(F.col("id"), shards)


def test_writes_records_to_assigned_shards(spark, tmp_path):
    write_shards(spark.range(200), "id", WEIGHTS, str(tmp_path / "shards"))
    stored = collect_sorted_rows(spark.read.parquet(str(tmp_path / "shards")))
    assert stored == [(key, reference_shard(key, WEIGHTS)) for key in range(200)]


def test_query_matches_reference(spark, corpus):
    result = queries.document_shards(spark, corpus)
    documents = collect_sorted_rows(
        read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        result, "doc_id", "size", "text_crc32", "shard", "grown_shard"
    ) == [
        (key, len(text.encode()) + 8, zlib.crc32(text.encode()))
        + tuple(
            reference_shard(key, equal_shards(num_shards)) for num_shards in (24, 25)
        )
        for key, text in documents
    ]
    assert_contiguous_slots(result.collect())
