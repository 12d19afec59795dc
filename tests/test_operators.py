"""Tests comparing operators with brute-force results, for both small- and large-input plans."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.operators import conform, graphs, history, joins, skew, updates, windows
from starmart.operators.constraints import (
    Constraints,
    Violations,
    count_violations,
    find_dangling_references,
)
from starmart.operators.dimensions import Dimension, scd2_upserts
from starmart.operators.reconcile import reconcile
from starmart.scratch import materialize
from starmart.tables import INT, TEXT, TIMESTAMP, Table, schema
from tests.compare import collect_sorted_rows

HOT_KEY = 7


def create_file_backed_df(spark, rows, schema_ddl):
    """Create a file-backed DataFrame so that its size is known, as it is for real tables."""
    return materialize(spark.createDataFrame(rows, schema_ddl))


def generate_skewed_rows(num_rows=900):
    """Generate (id, key, value) rows. HOT_KEY and the null key each make up about a third."""
    rng = random.Random(num_rows)
    return [
        (
            row_id,
            rng.choice([HOT_KEY, None, rng.randrange(50)]),
            rng.choice([None] * 30 + [row_id]),
        )
        for row_id in rng.sample(range(-num_rows, 10 * num_rows), num_rows)
    ]


@pytest.fixture
def skewed(any_spark):
    return create_file_backed_df(
        any_spark, generate_skewed_rows(), "id bigint, key bigint, value bigint"
    )


def test_hot_keys_are_detected_only_in_large_inputs(spark, large_spark):
    schema_ddl = "id bigint, key bigint, value bigint"
    assert (
        skew.hot_values(
            create_file_backed_df(spark, generate_skewed_rows(), schema_ddl), "key"
        )
        == []
    )
    large_df = create_file_backed_df(large_spark, generate_skewed_rows(), schema_ddl)
    assert set(skew.hot_values(large_df, "key")) == {HOT_KEY, None}
    assert skew.hot_values(large_df, "id") == []
    assert skew.hot_values(large_df.filter("id IS NULL"), "key") == []


def test_hundreds_of_hot_keys_are_all_detected(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    session.conf.set(skew.HOT_KEY_BYTES_CONF, "0")
    df = session.range(12_000_000).selectExpr("id % 300 AS key")
    assert sorted(skew.hot_values(df, "key")) == list(range(300))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(skewed, how):
    lookup_rows = [(key, f"name {key}") for key in [None, *range(1, 50, 2)]]
    lookup_df = create_file_backed_df(
        skewed.sparkSession, lookup_rows, "key bigint, name string"
    )
    result_df = joins.lookup(skewed, lookup_df, "key", how, spread_by="id")
    expected_df = skewed.join(lookup_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_find_new_rows_excludes_existing_keys_and_deduplicates(any_spark):
    stored_df = create_file_backed_df(any_spark, [1, 5, 9, 100], "bigint")
    batch_df = create_file_backed_df(any_spark, [5, 6, 6, 9, 10], "bigint")
    assert collect_sorted_rows(joins.find_new_rows(batch_df, stored_df, "value")) == [
        (6,),
        (10,),
    ]
    assert (
        collect_sorted_rows(
            joins.find_new_rows(batch_df.filter("value < 0"), stored_df, "value")
        )
        == []
    )


def test_prune_to_batch_drops_null_keys(any_spark):
    stored_df = create_file_backed_df(any_spark, [(None,), (1,)], "id bigint")
    assert collect_sorted_rows(joins.prune_to_batch(stored_df, stored_df, "id")) == [
        (1,)
    ]


def test_prune_to_batch_stays_selective_with_outlier_id(large_spark):
    stored_df = materialize(large_spark.range(-(2**62), 2**62, 2**52))
    batch_df = create_file_backed_df(
        large_spark, [(-(2**62),), (2**61,), (2**61 + 1,), (None,)], "id bigint"
    )
    assert collect_sorted_rows(joins.prune_to_batch(stored_df, batch_df, "id")) == [
        (-(2**62),),
        (2**61,),
    ]
    strings_df = create_file_backed_df(large_spark, list("abcde"), "string")
    string_batch_df = strings_df.filter("value IN ('b', 'd')")
    assert collect_sorted_rows(
        joins.prune_to_batch(strings_df, string_batch_df, "value")
    ) == [("b",), ("c",), ("d",)]


@pytest.mark.parametrize("partitions", [1, 11])
def test_row_numbers_do_not_depend_on_partitioning(skewed, partitions):
    numbered_df = windows.number_rows(
        skewed.repartition(partitions), ["key", "id"], "n"
    )
    expected = [
        (*row, n)
        for n, row in enumerate(collect_sorted_rows(skewed, "key", "id"), start=1)
    ]
    assert collect_sorted_rows(numbered_df, "key", "id", "n") == expected


def test_group_row_numbers_and_totals_include_null_group(skewed):
    ids_by_key = defaultdict(list)
    for key, row_id in collect_sorted_rows(skewed, "key", "id"):
        ids_by_key[key].append(row_id)
    numbered_df = windows.number_within_group(skewed, "key", ["id"])
    result_df = windows.with_group_totals(numbered_df, "key", {"id_sum": F.sum("id")})
    assert collect_sorted_rows(
        result_df, "key", "id", "position", "group_size", "id_sum"
    ) == [
        (key, row_id, position, len(ids), sum(ids))
        for key, ids in ids_by_key.items()
        for position, row_id in enumerate(ids, start=1)
    ]


@pytest.mark.parametrize("following", [False, True])
def test_nearest_non_null_fills_across_nulls_and_range_boundaries(skewed, following):
    last_value_by_key, expected = {}, {}
    for row_id, key, value in sorted(generate_skewed_rows(), reverse=following):
        expected[row_id] = last_value_by_key.get(key)
        if value is not None:
            last_value_by_key[key] = value
    result_df = windows.with_neighbour(
        skewed, "key", ["id"], F.col("value"), "v", following=following
    )
    assert collect_sorted_rows(result_df, "id", "v") == sorted(expected.items())


def test_as_of_join_matches_latest_state_at_or_before_timestamp(skewed):
    states = [(key, timestamp) for key in (HOT_KEY, 1, 2) for timestamp in (2, 3, 7)]
    result_df = history.as_of_join(
        skewed.withColumn("time", F.pmod("id", F.lit(10))),
        create_file_backed_df(skewed.sparkSession, states, "key bigint, stamp bigint"),
        "key",
        time="time",
        stamp="stamp",
        row_id="id",
    )
    assert collect_sorted_rows(result_df, "id", "stamp") == sorted(
        (
            row_id,
            max(
                (ts for k, ts in states if k == key and ts <= row_id % 10), default=None
            ),
        )
        for row_id, key, _ in generate_skewed_rows()
    )


def test_round_robin_assigns_evenly_and_returns_no_rows_for_empty_pool(skewed):
    pool_df = create_file_backed_df(
        skewed.sparkSession, [(n * n,) for n in range(7)], "member bigint"
    )
    assignments = collect_sorted_rows(
        windows.assign_round_robin(skewed, "id", pool_df, "member"), "id", "member"
    )
    assert [member for _, member in assignments] == [(n % 7) ** 2 for n in range(900)]
    assert windows.assign_round_robin(
        skewed, "id", pool_df.limit(0), "member"
    ).isEmpty()


def test_ancestor_paths_of_any_depth_stop_at_roots_missing_parents_and_cycles(
    any_spark,
):
    parents = {0: None} | {n: n - 1 for n in range(1, 40)}
    parents |= {50: 999, 51: 50, 60: 60, 70: 71, 71: 72, 72: 70, 73: 72, 74: 73}
    expected = []
    for start in parents:
        path = [start]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        status = "rooted" if parent is None else "loop" if parent in path else "broken"
        expected.append((start, path, status))
    nodes_df = create_file_backed_df(
        any_spark, list(parents.items()), "id bigint, parent bigint"
    )
    paths_df = graphs.ancestor_paths(nodes_df, "id", "parent")
    assert collect_sorted_rows(paths_df, "id", "path.id", "status") == expected


def test_connected_components_handles_long_chain_hub_and_pairs(any_spark):
    nodes = random.Random(0).sample(range(10_000), 700)
    chain = nodes[:300]
    hub = nodes[300:600]
    pair_nodes = nodes[600:]
    edges = [*zip(chain, chain[1:], strict=False), *((hub[0], node) for node in hub)]
    pair_edges = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    nodes_by_component = defaultdict(set)
    edges_df = create_file_backed_df(
        any_spark, edges + pair_edges + pair_edges, "a bigint, b bigint"
    )
    for node, component in graphs.connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    expected = [chain, hub, *pair_edges]
    assert Counter(map(frozenset, nodes_by_component.values())) == Counter(
        map(frozenset, expected)
    )
    assert graphs.connected_components(edges_df.limit(0)).isEmpty()


def test_each_input_row_counts_once_per_violation_type(any_spark):
    schema_ddl = "id bigint, a bigint, b bigint"
    stored_df = create_file_backed_df(any_spark, [(1, 1, 1), (99, 1, 1)], schema_ddl)
    rows = [(1, 1, 1), (2, 1, 1), (2, 1, 1), (3, None, 8), (4, 8, 9), (5, 1, None)]
    parent_df = create_file_backed_df(any_spark, [1, 1], "bigint")
    constraints = Constraints(
        key=["id"], required=["a"], references={"a": parent_df, "b": parent_df}
    )
    batch_df = create_file_backed_df(any_spark, rows, schema_ddl)
    assert count_violations(batch_df, stored_df, constraints) == Violations(
        rows_offered=6, null_rows=1, duplicate_rows=3, dangling_rows=2
    )
    assert not count_violations(batch_df.filter("id = 5"), stored_df, constraints)


def test_dangling_reference_check_supports_string_keys(spark):
    child_df = create_file_backed_df(spark, ["a", "b", "b", None], "string")
    parent_df = create_file_backed_df(spark, ["a", "z"], "string")
    assert collect_sorted_rows(
        find_dangling_references(child_df, {"value": parent_df})
    ) == [("value", "b", 2)]


def test_strict_nulls_creates_version_when_empty_string_becomes_null(spark):
    start_time = datetime(2020, 1, 1)
    change_time = datetime(2021, 1, 1)
    schema_ddl = "k bigint, id int, color string, effective_start timestamp_ntz"
    versions_df = create_file_backed_df(
        spark,
        [(1, 5, "", start_time, None)],
        f"{schema_ddl}, effective_end timestamp_ntz",
    )
    changes_df = create_file_backed_df(spark, [(5, None)], "id int, color string")
    dimension = Dimension("id", "k", tracked=["color"])
    assert scd2_upserts(versions_df, changes_df, dimension, change_time).isEmpty()
    assert collect_sorted_rows(
        scd2_upserts(versions_df, changes_df, dimension, change_time, strict_nulls=True)
    ) == [
        (1, 5, "", start_time, change_time),
        (2, 5, None, change_time, None),
    ]


def test_reconcile_matches_null_keys_and_applies_tolerance_only_to_doubles(spark):
    schema_ddl = "key string, n int, x double"
    old_rows = [
        (None, 1, 1.0),
        ("a", 1, None),
        ("b", 1, 1.0),
        ("c", None, 1.0),
        ("d", None, None),
    ]
    new_rows = [
        (None, 1, 1.05),
        ("a", 1, None),
        ("b", 2, 1.2),
        ("c", 1, None),
        ("D", 1, 1.0),
    ]
    datasets = {
        "old": create_file_backed_df(spark, old_rows, schema_ddl),
        "new": create_file_backed_df(spark, new_rows, schema_ddl),
    }
    assert collect_sorted_rows(
        reconcile(datasets, ["key"], 0.1), "key", "status", "differing_measures"
    ) == [
        (None, "equal", 0),
        ("D", "new_only", None),
        ("a", "equal", 0),
        ("b", "different", 2),
        ("c", "different", 2),
        ("d", "old_only", None),
    ]


def test_update_where_reads_original_values_and_skips_null_conditions(spark):
    df = create_file_backed_df(spark, [(1, 2), (5, 3), (None, 4)], "a int, b int")
    swapped_df = updates.update_where(
        df, F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swapped_df) == [
        (None, 4, False),
        (2, 1, True),
        (5, 3, False),
    ]


def test_conform_to_schema_fills_defaults_and_fails_on_overflow(spark):
    epoch = datetime(1900, 1, 1)
    table = Table(
        "t", schema(n=INT, note=TEXT, at=TIMESTAMP), defaults={"note": "-", "at": epoch}
    )
    df = create_file_backed_df(
        spark, [("x", 1, 0), (None, 2, 0)], "note string, n bigint, unused int"
    )
    assert collect_sorted_rows(conform.conform_to_schema(df, table)) == [
        (1, "x", epoch),
        (2, "-", epoch),
    ]
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        conform.conform_to_schema(
            df.withColumn("n", F.col("n") * 2**40), table
        ).collect()
