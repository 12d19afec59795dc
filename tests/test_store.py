"""Tests for the table store and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmart.scratch import CHECKPOINT_DIR, scratch_folder, scratch_scope
from starmart.session import run_concurrently
from starmart.sources import store as store_module
from starmart.sources.store import ConcurrentWriteError, TableStore
from starmart.sources.upkeep import compact_table, obsolete_files
from starmart.tables import BIGINT, INT, Table, schema
from tests.compare import collect_sorted_rows

PLAIN_TABLE = Table("plain", schema(id=BIGINT))
PARTITIONED_TABLE = Table("yearly", schema(year=INT, id=BIGINT), partition_by=("year",))
KEYED_TABLE = Table("keyed", schema(id=BIGINT, value=INT), key=("id",))


def test_unwritten_and_truncated_tables_preserve_schema(spark, store):
    with store.transaction() as txn:
        txn.append(PLAIN_TABLE, spark.range(3))
        txn.truncate(PLAIN_TABLE)
    for table in (PLAIN_TABLE, PARTITIONED_TABLE):
        assert store.read(table).schema == table.schema
        assert store.read(table).isEmpty()


def test_writes_become_visible_atomically_on_commit(spark, store):
    txn = store.transaction()
    txn.append(PLAIN_TABLE, spark.range(2))
    txn.append(PARTITIONED_TABLE, txn.read(PLAIN_TABLE).withColumn("year", F.lit(2020)))
    assert store.read(PLAIN_TABLE).isEmpty()
    txn.commit()
    reopened_store = TableStore(spark, store.root.path)
    assert collect_sorted_rows(reopened_store.read(PARTITIONED_TABLE)) == [
        (2020, 0),
        (2020, 1),
    ]


def test_failed_transaction_commits_nothing(spark, store):
    with pytest.raises(KeyError), store.transaction() as txn:
        txn.append(PLAIN_TABLE, spark.range(2))
        raise KeyError
    assert store.snapshot().version == 0


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, store):
    with store.transaction() as txn:
        txn.append(PLAIN_TABLE, spark.range(2))
    with store.transaction() as txn:
        txn.overwrite(PLAIN_TABLE, txn.read(PLAIN_TABLE).selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(store.read(PLAIN_TABLE)) == [(10,), (11,)]
    assert collect_sorted_rows(store.snapshot(1).read(PLAIN_TABLE)) == [(0,), (1,)]


def test_second_concurrent_commit_is_rejected(spark, store):
    first_txn = store.transaction()
    second_txn = store.transaction()
    first_txn.append(PLAIN_TABLE, spark.range(1))
    second_txn.append(PLAIN_TABLE, spark.range(5))
    first_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        second_txn.commit()
    assert store.read(PLAIN_TABLE).count() == 1


def test_replace_partitions_does_not_rewrite_other_partitions(spark, store):
    with store.transaction() as txn:
        rows = [(1, 1), (11, 2), (2, 3), (None, 4)]
        txn.append(
            PARTITIONED_TABLE, spark.createDataFrame(rows, PARTITIONED_TABLE.schema)
        )
    before = store.snapshot()
    with store.transaction() as txn:
        replacement_df = spark.createDataFrame([(1, 9)], PARTITIONED_TABLE.schema)
        txn.replace_partitions(PARTITIONED_TABLE, replacement_df, [(1,), (None,)])
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == [
        (1, 9),
        (2, 3),
        (11, 2),
    ]
    assert (
        len(
            set(before.read(PARTITIONED_TABLE).inputFiles())
            & set(store.read(PARTITIONED_TABLE).inputFiles())
        )
        == 2
    )
    assert store.snapshot().appended_since(PARTITIONED_TABLE, before) is None


def test_append_where_returns_rejected_rows_with_all_columns(spark, store):
    df = spark.createDataFrame(
        [(1, 1, True), (1, 2, False), (2, 3, None)], ["year", "id", "ok"]
    )
    with store.transaction() as txn:
        accepted_df, rejected_df = txn.append_where(PARTITIONED_TABLE, df, F.col("ok"))
    assert (
        collect_sorted_rows(accepted_df)
        == collect_sorted_rows(store.read(PARTITIONED_TABLE))
        == [(1, 1)]
    )
    assert collect_sorted_rows(rejected_df) == [(1, 2, False), (2, 3, None)]


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    with store.transaction() as txn:
        for _ in range(2):
            txn.append(
                PARTITIONED_TABLE, spark.range(40).selectExpr("id % 2 AS year", "id")
            )
    original_rows = collect_sorted_rows(store.read(PARTITIONED_TABLE))
    for _ in range(2):
        store.transact(lambda txn: compact_table(txn, PARTITIONED_TABLE))
        assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == original_rows
        assert len(store.read(PARTITIONED_TABLE).inputFiles()) == 2
    assert store.snapshot().folders(PARTITIONED_TABLE) == store.snapshot(2).folders(
        PARTITIONED_TABLE
    )


def test_compaction_skips_large_files(spark, store):
    with store.transaction() as txn:
        large_files = txn.append(
            PLAIN_TABLE, spark.range(50_000, numPartitions=1)
        ).inputFiles()
        txn.append(PLAIN_TABLE, spark.range(8, numPartitions=4))
        compact_table(txn, PLAIN_TABLE, file_bytes=100_000)
    assert len(set(store.read(PLAIN_TABLE).inputFiles()) - set(large_files)) == 1
    assert store.read(PLAIN_TABLE).count() == 50_008


def test_upserts_update_delete_and_reinsert_keys_across_merges(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_UPSERTS", 2)
    initial_values = dict.fromkeys([1, 2, 3, None], 0)
    batches = [
        (initial_values, []),
        ({1: 1}, [2]),
        ({None: 2, 4: 2}, [3]),
        ({2: 3}, [4]),
    ]
    for values, deleted_ids in batches:
        updates_df = spark.createDataFrame(list(values.items()), KEYED_TABLE.schema)
        with store.transaction() as txn:
            txn.upsert(
                KEYED_TABLE,
                updates_df,
                spark.range(5).filter(F.col("id").isin(deleted_ids)),
            )
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [(None, 2), (1, 1), (2, 3)]
    assert len(store.snapshot().folders(KEYED_TABLE)) == 3
    store.transact(lambda txn: compact_table(txn, KEYED_TABLE))
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [(None, 2), (1, 1), (2, 3)]
    assert len(store.read(KEYED_TABLE).inputFiles()) == 1


def test_obsolete_files_exclude_retained_versions_and_open_transactions(spark, store):
    single_row_df = spark.range(1, numPartitions=1)
    for _ in range(3):
        with store.transaction() as txn:
            txn.overwrite(PLAIN_TABLE, single_row_df)
            txn.append(PARTITIONED_TABLE, single_row_df.withColumn("year", F.lit(None)))
    store.transaction().append(PLAIN_TABLE, single_row_df)

    def get_versions(files_df):
        return [
            Path(path).parts[-3].partition("-")[0]
            for (path,) in collect_sorted_rows(files_df, "path")
        ]

    assert get_versions(obsolete_files(store)) == ["write=v1", "write=v2"]
    assert get_versions(obsolete_files(store, keep_versions=2)) == ["write=v1"]


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = Path(scratch_folder(spark, "test"))
    with scratch_scope():
        scoped_folders = [scratch_folder(spark, "test")]
        scoped_folders += run_concurrently(spark, lambda: scratch_folder(spark, "test"))
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert unscoped_folder.is_dir()
    assert str(unscoped_folder.parent) == spark.conf.get(CHECKPOINT_DIR)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "test")
